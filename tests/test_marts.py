"""The transform run stores every model with the rows of its query."""

from tickwise.operators import prices as P
from tickwise.plans import jobs, warehouse
from tickwise.sources import tables

AS_OF = jobs.DEFAULT_AS_OF


def test_current_day_read_prunes_date_partitions(spark, data_root):
    root = f"{data_root}/sf0.01"
    out = warehouse.new_root(spark, "test-prune")
    warehouse.replace_table(P.stage_prices(tables.price_ticks(spark, root)), out, "staged_prices",
                            partition_by=["extraction_date"])
    staged = warehouse.read_table(spark, out, "staged_prices")
    plan = P.latest_prices(staged, AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(extraction_date" in plan and "2026-03-31" in plan
