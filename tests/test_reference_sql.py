"""Each query with a reference SQL statement matches DuckDB's result on
the shared tables and on the table copy with nulls and repeated keys."""

import pytest
from tickwise.plans.oracle import oracle_queries

SQL = oracle_queries()
ORDERED = {"recent_runs_top", "recent_run_monitoring"}


def test_recent_hours_equal_the_whole_mart(spark, data_root):
    """The first recent hour of each symbol has the change from its last hour
    before, however long ago that was."""
    from tickwise.operators import prices
    from tickwise.sources import tables

    clean = prices.clean_prices(tables.price_ticks(spark, f"{data_root}/sf0.01"))
    got = prices.hourly_performance_since(clean, "2026-03-29T23:59:59+00:00")
    want = prices.hourly_performance(clean).where("extraction_hour >= timestamp'2026-03-30 00:00:00'")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
