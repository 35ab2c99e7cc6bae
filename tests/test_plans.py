"""Physical plans of the batch queries: no Python evaluation, no exchange into
a single partition, and time filters pushed into the Parquet scan."""

import re

import pytest

from tickwise.plans import jobs

BATCH_QUERIES = [
    "hourly_performance_query", "hourly_aggregates_job", "raw_quality_score_job", "daily_ohlc_job",
    "latest_tick_per_symbol_job", "dedup_price_ticks_job", "rank_changes_job", "stage_runs_job",
    "run_performance_job", "run_monitoring_fan_out_job", "run_overview_job", "duration_degradation_job",
    "success_rate_by_stage_job", "daily_records_processed_job", "run_status_counts_24h_job",
    "freshness_24h_job", "price_validity_1h_job", "ingest_stats_1h_job", "failed_runs_1h_job",
    "system_status_job", "alert_feed_job", "hourly_change_quartiles_approx_job", "latest_prices_ranked_job",
    "price_direction_job", "run_checks_job", "check_not_null_job", "check_accepted_range_job",
    "market_dominance_job", "top_movers_job", "top_assets_job", "top_asset_history_job", "volume_spikes_job",
    "normalize_snapshots_job", "snapshot_parse_failures_job", "ingest_latency_job", "collection_gaps_job",
    "missing_coins_job", "price_outliers_job",
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df):
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _single_partition_only_above_partial_global_aggregates(plan: str) -> bool:
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = lines[i + 1] if i + 1 < len(lines) else ""
            if not re.search(r"(Hash|ObjectHash|Sort)Aggregate\(keys?=\[\], functions=\[.*(partial_|merge_)", below):
                return False
    return True


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_batch_plan_stays_in_the_jvm_and_partitioned(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.01"))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert not re.search(r"Window \[.*\], \[\], \[", plan), plan
    assert _single_partition_only_above_partial_global_aggregates(plan), plan


@pytest.mark.parametrize("name", ["freshness_24h_job", "price_validity_1h_job", "failed_runs_1h_job",
                                  "run_status_counts_24h_job"])
def test_time_windows_reach_the_scan(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.01"))
    assert "PushedFilters: [IsNotNull(" in plan and "GreaterThanOrEqual(" in plan, plan


def test_latest_prices_reads_one_day_at_the_scan(spark, data_root):
    plan = _plan(jobs.latest_prices_df(spark, f"{data_root}/sf0.01"))
    assert "GreaterThanOrEqual(extracted_at" in plan and "LessThan(extracted_at" in plan, plan
