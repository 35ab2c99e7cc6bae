"""The scheduled cycle: marts of the grown tables, by name, computed once."""

import pytest

from tickwise.operators import prices as P
from tickwise.plans import jobs, warehouse
from tickwise.sources import tables


@pytest.fixture
def stored(spark, tmp_path):
    """A session with a warehouse folder and a namespace of its own."""
    spark.conf.set("tickwise.warehouse", str(tmp_path / "store"))
    spark.conf.set("tickwise.namespace", "cycle_test")
    yield tmp_path
    spark.sql("DROP DATABASE IF EXISTS cycle_test CASCADE")
    for name in ("tickwise.warehouse", "tickwise.namespace"):
        spark.conf.unset(name)


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def rounded(df):
    """Averages may be added up in another order."""
    from pyspark.sql import functions as F

    return df.select(*(F.format_string("%.9e", c).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes))


def whole_mart(spark, root, out):
    return P.hourly_performance(P.clean_prices(jobs.stored_prices(spark, root, out)))


def test_constraints_append_valid_rows_once(spark, data_root, stored):
    root = f"{data_root}/sf0.01"
    out = warehouse.store_of(spark, root)
    jobs.enforce_constraints_job(spark, root).collect()
    once = jobs.stored_prices(spark, root, out).count()
    jobs.enforce_constraints_job(spark, root).collect()
    assert jobs.stored_prices(spark, root, out).count() == once > tables.price_ticks(spark, root).count()


def test_reports_read_the_marts_of_their_own_tables(spark, data_root, stored):
    jobs.build_marts_job(spark, f"{data_root}/sf0.001").collect()
    scans = lambda folder: "current_price" in jobs.recent_hourly_df(spark, f"{data_root}/{folder}")._jdf.queryExecution().executedPlan().toString()
    assert not scans("sf0.001") and scans("sf0.01")
