"""Stored models: replaced at a fixed place, readable without rows, few files."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tickwise.operators import audit
from tickwise.plans import jobs, warehouse
from tickwise.sources import tables


@pytest.fixture
def stored(spark, tmp_path):
    """A session with a warehouse folder."""
    spark.conf.set("tickwise.warehouse", str(tmp_path))
    yield tmp_path
    spark.conf.unset("tickwise.warehouse")


def test_second_run_replaces_the_mart_and_reports_read_it(spark, data_root, stored):
    root = f"{data_root}/sf0.01"
    fresh = jobs.recent_hourly_df(spark, root).toPandas()  # no mart yet: from the ticks
    jobs.hourly_performance_job(spark, f"{data_root}/sf0.001")
    jobs.hourly_performance_job(spark, root)
    report = jobs.recent_hourly_df(spark, root)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "price_ticks" not in plan and "PartitionFilters: [isnotnull(extraction_date" in plan
    key = ["symbol", "extraction_hour", "crypto_name"]
    got, want = (t.sort_values(key).reset_index(drop=True) for t in (report.toPandas(), fresh))
    assert got.equals(want) and len(got)


def test_files_follow_the_size_of_a_partition(spark, data_root, stored):
    ticks = tables.price_ticks(spark, f"{data_root}/sf0.01").repartition(40)
    dated = ticks.withColumn("extraction_date", F.to_date("extracted_at"))
    path = warehouse.replace_table(dated, str(stored), "ticks", partition_by=["extraction_date"])
    files = Counter(f.parent.name for f in Path(path).glob("*/*.parquet"))
    assert len(files) > 30 and max(files.values()) <= 2


def test_checks_that_all_pass_store_no_failures(spark, data_root, tmp_path):
    """Clean rows, made up by keeping only those that no check can object to."""
    for name in ("price_ticks", "pipeline_runs"):
        good = "current_price > 0 and market_cap > 0 and total_volume > 0 and extracted_at < timestamp'2026-03-31'"
        table = tables.read_table(spark, f"{data_root}/sf0.001", name).where(good if name == "price_ticks" else "false")
        table.dropDuplicates(["id"]).write.parquet(f"{tmp_path}/{name}.parquet")
    assert jobs.store_check_failures_job(spark, str(tmp_path)).collect() == []


def test_outliers_do_not_move_the_volatility(spark):
    """Invented ticks; one price is scaled by 1,000."""
    rows = [(f"t{k}", "AAA", 10.0 + k % 3, k) for k in range(30)] + [("x", "AAA", 10_000.0, 15)]
    ticks = spark.createDataFrame(rows, "price_id string, symbol string, price_usd double, k int")
    moment = F.timestamp_seconds(F.lit(1_772_445_600) + F.col("k") * 60)
    ticks = ticks.withColumn("extracted_at", moment).withColumn("extraction_date", F.to_date(moment))
    kept = audit.without_outliers(ticks)
    assert kept.count() == 30 and kept.where("price_usd > 100").isEmpty()


@pytest.mark.parametrize(
    ("prices", "kept"),
    [
        ([1.0, 1.0, 300.0, 300.0], [300.0, 300.0]),  # the median is the mean of the middle two, 150.5
        ([1.0, 2.0, 201.0], [1.0, 2.0]),
        ([1.0, 2.0, 200.0], [1.0, 2.0, 200.0]),
        ([1.0, 500.0], [1.0, 500.0]),
        ([2.0, 2.0, None, 500.0], [None, 2.0, 2.0]),
    ],
)
def test_outliers_are_a_hundred_times_off_the_median(spark, prices, kept):
    """Invented ticks of one day."""
    rows = [(f"t{k}", "AAA", p, k) for k, p in enumerate(prices)]
    ticks = spark.createDataFrame(rows, "price_id string, symbol string, price_usd double, k int")
    moment = F.timestamp_seconds(F.lit(1_772_445_600) + F.col("k") * 60)
    ticks = ticks.withColumn("extracted_at", moment).withColumn("extraction_date", F.to_date(moment))
    assert [r.price_usd for r in audit.without_outliers(ticks).orderBy("price_usd").collect()] == kept
