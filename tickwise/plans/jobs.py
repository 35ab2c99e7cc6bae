"""Jobs: each reads the base tables from a folder and returns one result.

Every function here takes ``(spark, root)``, where ``root`` is the folder
holding the base tables (``price_ticks``, ``pipeline_runs``, ``run_events``,
``market_snapshots``, ``assets``), and returns a DataFrame. Jobs whose
purpose includes storing a model write it to a fresh folder under the
session's shared checkpoint folder and return what was stored, read back.

Queries that look back from "now" evaluate at ``as_of``: the session setting
``tickwise.as_of`` when present, else ``DEFAULT_AS_OF``, the close of the
reporting period the jobs are run for. Pass ``as_of`` to evaluate at
another instant.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import clock
from tickwise.operators import alerts as A
from tickwise.operators import audit
from tickwise.operators import conform, constraints, failures, forecast, market_index, runlog
from tickwise.operators import health as H
from tickwise.operators import market as M
from tickwise.operators import prices as P
from tickwise.operators import quality as Q
from tickwise.operators import reports as RP
from tickwise.operators import risk, signals
from tickwise.operators import runs as R
from tickwise.plans import ingest, marts, warehouse
from tickwise.sources import snapshots, tables

# Close of the reporting period: the evaluation instant used when none is given.
DEFAULT_AS_OF = "2026-03-31T23:59:59+00:00"

AsOf = str | datetime | int | None


def prepare(spark: SparkSession) -> None:
    """Session settings the jobs rely on: UTC dates and hours, and adaptive
    execution (runtime broadcast choice, partition coalescing, skew splits)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")


def resolve_as_of(spark: SparkSession, as_of: AsOf) -> AsOf:
    """The evaluation instant: ``as_of`` if given, else the session setting
    ``tickwise.as_of``, else ``DEFAULT_AS_OF``."""
    if as_of is not None:
        return as_of
    return spark.conf.get("tickwise.as_of", None) or DEFAULT_AS_OF


def _raw(spark: SparkSession, root: str) -> DataFrame:
    """The raw price table under ``root``, with the session prepared."""
    prepare(spark)
    return tables.price_ticks(spark, root)


# --- price staging and marts -------------------------------------------------


def stage_prices_job(spark: SparkSession, root: str) -> DataFrame:
    """Stage the raw price table and store it partitioned by extraction date."""
    prepare(spark)
    out = warehouse.store_of(spark, root)
    marts.store_staged_prices(stored_prices(spark, root, out), out)
    return warehouse.read_table(spark, out, "staged_prices").select(*P.STAGED_COLUMNS)


def hourly_performance_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the hourly performance mart over all history and store it in full."""
    prepare(spark)
    out = warehouse.store_of(spark, root)
    marts.store_hourly_mart(P.hourly_performance(P.clean_prices(stored_prices(spark, root, out))), out)
    return marts.read_hourly_mart(spark, out).select(*P.HOURLY_PERFORMANCE_COLUMNS)


def hourly_performance_query(spark: SparkSession, root: str) -> DataFrame:
    """The hourly performance mart, computed without storing it."""
    return P.hourly_performance(P.clean_prices(_raw(spark, root)))


def hourly_aggregates_job(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol, name and hour: tick counts and price, volume and cap statistics of the staged ticks."""
    return P.hourly_aggregates(P.clean_prices(_raw(spark, root)))


def raw_quality_score_job(spark: SparkSession, root: str) -> DataFrame:
    """Hourly quality score on the raw ticks, invalid prices counted, with its class."""
    return P.raw_quality_score(_raw(spark, root))


def daily_ohlc_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily open, high, low and close per symbol and name from the staged ticks."""
    return P.daily_ohlc(P.clean_prices(_raw(spark, root)))


def latest_prices_df(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Latest staged price of each symbol seen on the evaluation day."""
    raw = _raw(spark, root)
    return P.latest_prices(P.clean_prices(raw), resolve_as_of(spark, as_of))


def latest_prices_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the latest-prices mart for the evaluation day and store it in full."""
    prepare(spark)
    out = warehouse.store_of(spark, root)
    mart = P.latest_prices(P.clean_prices(stored_prices(spark, root, out)), resolve_as_of(spark, None))
    warehouse.replace_table(mart, out, "latest_prices")
    return warehouse.read_table(spark, out, "latest_prices")


def latest_tick_per_symbol_job(spark: SparkSession, root: str) -> DataFrame:
    """Newest staged tick of every symbol over all history."""
    return P.latest_tick_per_symbol(P.clean_prices(_raw(spark, root)))


def dedup_price_ticks_job(spark: SparkSession, root: str) -> DataFrame:
    """The raw table with one row per ``(symbol, extracted_at)``, the first written."""
    return P.dedup_price_ticks(_raw(spark, root))


def rank_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Ticks whose market-cap rank differs from the symbol's previous tick."""
    return P.rank_changes(P.clean_prices(_raw(spark, root)))


# --- run log --------------------------------------------------------------------


def _runs(spark: SparkSession, root: str) -> DataFrame:
    """The stored run log under ``root``, with the session prepared."""
    prepare(spark)
    return tables.pipeline_runs(spark, root)


def stage_runs_job(spark: SparkSession, root: str) -> DataFrame:
    """The staged run log: renamed ids and fractional durations."""
    return R.stage_runs(_runs(spark, root))


def run_performance_job(spark: SparkSession, root: str) -> DataFrame:
    """Every stage run classified by speed, with a success flag."""
    return R.run_performance(_runs(spark, root))


def run_monitoring_df(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """The 30-day run monitoring mart, not stored."""
    return R.run_monitoring(_runs(spark, root), resolve_as_of(spark, as_of))


def run_monitoring_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the 30-day run monitoring mart and store it in full."""
    prepare(spark)
    out = warehouse.store_of(spark, root)
    mart = R.run_monitoring(stored_run_log(spark, root, out), resolve_as_of(spark, None))
    warehouse.replace_table(mart, out, "run_monitoring")
    return warehouse.read_table(spark, out, "run_monitoring")


def run_monitoring_fan_out_job(spark: SparkSession, root: str) -> DataFrame:
    """Monitoring rows repeated once per run of their stage and date."""
    return R.run_monitoring_fan_out(_runs(spark, root), resolve_as_of(spark, None))


def run_overview_job(spark: SparkSession, root: str) -> DataFrame:
    """One-line overview of the whole run log."""
    return R.run_overview(R.stage_runs(_runs(spark, root)))


def duration_degradation_job(spark: SparkSession, root: str) -> DataFrame:
    """Stage-days slower than 1.5 times the stage's mean over the preceding week."""
    return R.duration_degradation(run_monitoring_df(spark, root))


def _recent_runs(spark: SparkSession, root: str) -> DataFrame:
    """Monitoring of the evaluation date and the seven dates before."""
    as_of = resolve_as_of(spark, None)
    return RP.recent_run_monitoring(run_monitoring_df(spark, root, as_of), as_of)


def recent_run_monitoring_job(spark: SparkSession, root: str) -> DataFrame:
    """Monitoring of the evaluation date and the seven dates before, newest first."""
    return _recent_runs(spark, root).orderBy(F.col("run_date").desc(), F.col("stage").asc())


def recent_runs_top_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten most recent daily stage rows of the monitoring."""
    return RP.recent_runs_top(_recent_runs(spark, root))


def success_rate_by_stage_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily success rate per stage over the recent monitoring window."""
    return RP.success_rate_by_stage(_recent_runs(spark, root))


def daily_records_processed_job(spark: SparkSession, root: str) -> DataFrame:
    """Records processed per date across stages over the recent window."""
    return RP.daily_records_processed(_recent_runs(spark, root))


# --- health and alerts ----------------------------------------------------------


def run_status_counts_24h_job(spark: SparkSession, root: str) -> DataFrame:
    """Stage runs of the last 24 hours counted by stage and status."""
    return H.run_status_counts_24h(_runs(spark, root), resolve_as_of(spark, None))


def freshness_24h_job(spark: SparkSession, root: str) -> DataFrame:
    """Newest extraction and row count of the last 24 hours."""
    return H.freshness_24h(_raw(spark, root), resolve_as_of(spark, None))


def price_validity_1h_job(spark: SparkSession, root: str) -> DataFrame:
    """Last-hour price rows: count, positive prices, mean price."""
    return H.price_validity_1h(_raw(spark, root), resolve_as_of(spark, None))


def latest_extraction_job(spark: SparkSession, root: str) -> DataFrame:
    """Newest extraction time over all history."""
    return H.latest_extraction(_raw(spark, root))


def ingest_stats_1h_job(spark: SparkSession, root: str) -> DataFrame:
    """Last-hour rows, distinct raw symbol spellings and mean price."""
    return H.ingest_stats_1h(_raw(spark, root), resolve_as_of(spark, None))


def failed_runs_1h_job(spark: SparkSession, root: str) -> DataFrame:
    """Failed stage runs started in the last hour."""
    return H.failed_runs_1h(_runs(spark, root), resolve_as_of(spark, None))


def ingest_health_job(spark: SparkSession, root: str) -> DataFrame:
    """The health report. Its single row is computed eagerly so that a
    failure of any part becomes a report with status ``error``."""
    as_of = resolve_as_of(spark, None)
    try:
        report = H.ingest_health(_raw(spark, root), _runs(spark, root), as_of)
        rows = report.collect()
        return spark.createDataFrame(rows, H.HEALTH_SCHEMA)
    except Exception as exc:  # the report carries the failure instead of raising
        return H.failed_health(spark, as_of, str(exc).splitlines()[0] if str(exc) else type(exc).__name__)


def system_status_job(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard system status judged Healthy or Unhealthy."""
    return H.system_status(_raw(spark, root), resolve_as_of(spark, None))


def freshness_alert_job(spark: SparkSession, root: str) -> DataFrame:
    """High alert when nothing was extracted for over two hours."""
    return A.freshness_alert(_raw(spark, root), resolve_as_of(spark, None))


def failure_alert_job(spark: SparkSession, root: str) -> DataFrame:
    """High alert when a stage run of the last hour failed."""
    return A.failure_alert(_runs(spark, root), resolve_as_of(spark, None))


def price_anomaly_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    """Medium alert per latest price moving over 20 percent in 24 hours."""
    as_of = resolve_as_of(spark, None)
    return A.price_anomaly_alerts(latest_prices_df(spark, root, as_of), as_of)


def alert_feed_job(spark: SparkSession, root: str) -> DataFrame:
    """Freshness, failure and price-anomaly alerts in that order."""
    as_of = resolve_as_of(spark, None)
    return A.alert_feed(_raw(spark, root), _runs(spark, root), latest_prices_df(spark, root, as_of), as_of)


# --- dashboard reports ----------------------------------------------------------


def stored_hourly_mart(spark: SparkSession, root: str) -> DataFrame | None:
    """The hourly mart of the tables under ``root`` in the session's warehouse,
    in folders by date; None without a warehouse or before the mart was first
    built."""
    if not spark.conf.get("tickwise.warehouse", None):
        return None
    return warehouse.read_table(spark, warehouse.store_of(spark, root), "hourly_performance")


def recent_hourly_df(spark: SparkSession, root: str, as_of: AsOf = None, hours: int = 48) -> DataFrame:
    """Recent hourly performance: from the stored hourly mart if there is one,
    else from the ticks (see ``hourly_performance_since``)."""
    prepare(spark)
    as_of = resolve_as_of(spark, as_of)
    hourly = stored_hourly_mart(spark, root)
    if hourly is None:
        start = clock.to_micros(as_of) - hours * H.HOUR
        hourly = P.hourly_performance_since(P.clean_prices(_raw(spark, root)), start)
    return RP.recent_hourly_performance(hourly, as_of, hours)


def recent_hourly_performance_job(spark: SparkSession, root: str) -> DataFrame:
    """Hourly performance of the last 48 hours, newest first."""
    return recent_hourly_df(spark, root).orderBy(F.col("extraction_hour").desc())


def _watched_recent(spark: SparkSession, root: str) -> DataFrame:
    """Recent hourly performance of the watch list's symbols, written once
    because the reports read it several times."""
    watch = RP.watch_list(tables.assets(spark, root))
    warehouse.shared_dir(spark)
    return RP.filter_symbols(recent_hourly_df(spark, root), watch).checkpoint()


def avg_volatility_by_symbol_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean hourly volatility per watched symbol over the recent window."""
    return RP.avg_volatility_by_symbol(_watched_recent(spark, root))


def hourly_change_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of recent hourly changes per watched symbol on shared bins."""
    return RP.hourly_change_histogram(_watched_recent(spark, root))


def hourly_change_box_job(spark: SparkSession, root: str) -> DataFrame:
    """Box summary of recent hourly changes per watched symbol."""
    return RP.hourly_change_box(_watched_recent(spark, root))


def hourly_change_quartiles_approx_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of hourly changes per symbol over all history."""
    return RP.hourly_change_quartiles_approx(hourly_performance_query(spark, root))


def recent_quality_df(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Hourly quality scores of the last seven days with their class."""
    as_of = resolve_as_of(spark, as_of)
    first_hour = clock.hour_ceiling_micros(clock.to_micros(as_of) - 7 * 24 * H.HOUR)
    ticks = P.clean_prices(_raw(spark, root)).where(F.col("extracted_at") >= F.timestamp_micros(F.lit(first_hour)))
    return RP.recent_quality_metrics(P.hourly_performance(ticks), as_of)


def recent_quality_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """Hourly quality scores of the last seven days, newest first."""
    return recent_quality_df(spark, root).orderBy(F.col("extraction_hour").desc())


def quality_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean score, share of Excellent hours and total records of the last seven days."""
    return RP.quality_kpis(recent_quality_df(spark, root))


def daily_quality_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean hourly quality score per date of the last seven days."""
    return RP.daily_quality_trend(recent_quality_df(spark, root))


def quality_by_symbol_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean hourly quality score per symbol of the last seven days."""
    return RP.quality_by_symbol(recent_quality_df(spark, root))


def latest_prices_ranked_job(spark: SparkSession, root: str) -> DataFrame:
    """Latest prices ordered by market-cap rank, unranked last."""
    return RP.latest_prices_ranked(latest_prices_df(spark, root))


def filter_tracked_symbols_job(spark: SparkSession, root: str) -> DataFrame:
    """Latest prices of the watch list's symbols (all when the list is empty)."""
    watch = RP.watch_list(tables.assets(spark, root))
    return RP.filter_symbols(latest_prices_df(spark, root), watch)


def price_direction_job(spark: SparkSession, root: str) -> DataFrame:
    """Direction of each latest 24-hour change."""
    return RP.price_direction(latest_prices_df(spark, root))


# --- data tests -----------------------------------------------------------------


def _staged(spark: SparkSession, root: str) -> DataFrame:
    """Staged ticks without the tick change (enough for the checks and marts)."""
    return P.clean_prices(_raw(spark, root))


def run_checks_job(spark: SparkSession, root: str) -> DataFrame:
    """The fourteen declared data tests with failure counts and verdicts."""
    as_of = resolve_as_of(spark, None)
    return Q.run_checks(_staged(spark, root), R.stage_runs(_runs(spark, root)), as_of)


def check_unique_price_id_job(spark: SparkSession, root: str) -> DataFrame:
    """Staged price ids occurring more than once."""
    return Q.check_unique_price_id(_staged(spark, root))


def check_not_null_job(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows with a null in a column declared not null."""
    return Q.check_not_null(_staged(spark, root), R.stage_runs(_runs(spark, root)))


def check_accepted_range_job(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows with a negative price, market cap or volume."""
    return Q.check_accepted_range(_staged(spark, root))


def check_future_extraction_job(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows stamped after the evaluation instant."""
    return Q.check_future_extraction(_staged(spark, root), resolve_as_of(spark, None))


def stale_row_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows older than the two-hour freshness limit."""
    return Q.stale_row_count(_staged(spark, root), resolve_as_of(spark, None))


def store_check_failures_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the offending rows of every failing check, one stored table per
    check (a ``check_name=`` folder each), and return them."""
    as_of = resolve_as_of(spark, None)
    failures = Q.check_failures(_staged(spark, root), R.stage_runs(_runs(spark, root)), as_of)
    out = warehouse.store_of(spark, root)
    warehouse.replace_table(failures, out, "check_failures", partition_by=["check_name"])
    return warehouse.read_table(spark, out, "check_failures").select("check_name", "model", "record_id")


# --- market metrics -------------------------------------------------------------


def market_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Total market cap and 24-hour volume of the latest prices."""
    return M.market_totals(latest_prices_df(spark, root))


def market_dominance_job(spark: SparkSession, root: str) -> DataFrame:
    """Each latest asset's share of the total market cap."""
    return M.market_dominance(latest_prices_df(spark, root))


def top_movers_job(spark: SparkSession, root: str) -> DataFrame:
    """The five largest 24-hour gainers and losers."""
    return M.top_movers(latest_prices_df(spark, root))


def top_assets_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-ranked assets by market-cap rank."""
    return M.top_assets(latest_prices_df(spark, root))


def top_asset_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Hourly average prices over all history of the ten best-ranked assets."""
    top = M.top_assets(latest_prices_df(spark, root))
    return M.top_asset_history(hourly_performance_query(spark, root), top)


def volume_spikes_job(spark: SparkSession, root: str) -> DataFrame:
    """Hours whose volume exceeds twice the preceding day's mean."""
    return M.volume_spikes(hourly_performance_query(spark, root))


# --- ingest ---------------------------------------------------------------------


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The landed API responses under ``root``, with the session prepared."""
    prepare(spark)
    return tables.market_snapshots(spark, root)


def normalize_snapshots_job(spark: SparkSession, root: str) -> DataFrame:
    """One typed price row per coin object of every usable landed response."""
    return snapshots.normalize_snapshots(_snapshots(spark, root))


def snapshot_parse_failures_job(spark: SparkSession, root: str) -> DataFrame:
    """Landed responses that cannot yield price rows, with the reason."""
    return snapshots.snapshot_parse_failures(_snapshots(spark, root))


def stored_prices(spark: SparkSession, root: str, out: str | None) -> DataFrame:
    """The price table as stored: the base table plus rows appended by
    ingest runs under ``out``."""
    base = tables.price_ticks(spark, root)
    if out is None:
        return base
    added = warehouse.read_table(spark, out, "price_ticks_appended", schema=base.schema)
    return base if added is None else base.unionByName(added.select(*base.columns))


def stored_run_log(spark: SparkSession, root: str, out: str | None) -> DataFrame:
    """The run log as stored: the newest version under ``out`` if an ingest
    run wrote one, else the base table."""
    if out is not None:
        current = warehouse.read_table(spark, out, "pipeline_runs")
        if current is not None:
            return current
    return tables.pipeline_runs(spark, root)


def append_prices(rows: DataFrame, out: str) -> None:
    """Append raw price rows under ``out``, in a folder per extraction date."""
    dated = rows.select(*P.RAW_COLUMNS).withColumn("extraction_date", F.to_date("extracted_at"))
    warehouse.append_table(dated, out, "price_ticks_appended", partition_by=["extraction_date"])


def ingest_landings(spark: SparkSession, root: str, landings: DataFrame, out: str, job_time=None, job_token=None):
    """Run the audited ingest of ``landings`` against the stores under ``out``:
    append accepted rows (partitioned by extraction date), publish the new
    run log, and return the per-landing results."""
    job_time = clock.to_micros(job_time)
    token = job_token if job_token is not None else str(job_time)
    plan = ingest.ingest(landings, stored_prices(spark, root, out), job_time, token)
    results = plan.results
    append_prices(plan.appended, out)
    run_log = ingest.apply_run_events(stored_run_log(spark, root, out), plan.run_events)
    warehouse.replace_table(run_log, out, "pipeline_runs")
    return results


def ingest_snapshots_job(spark: SparkSession, root: str) -> DataFrame:
    """Audited ingest of every landed response into a fresh store."""
    out = warehouse.store_of(spark, root)
    return ingest_landings(spark, root, _snapshots(spark, root), out)


def load_prices(
    batch: DataFrame, stored: DataFrame, out: str, on_violation: str = "fail", job_time: AsOf = None
) -> DataFrame:
    """Validate a batch of normalized price rows against the price table's
    constraints and append it under ``out``; return the violation counts.

    ``on_violation="fail"`` (the default) raises ``ConstraintViolation`` and
    appends nothing when any row breaks a constraint; ``"quarantine"`` stores
    the violating rows in a quarantine table and appends the others. Appended
    rows get an id made from their landing and key, and ``job_time`` (by
    default now) as ``created_at``."""
    annotated = constraints.annotate(batch, stored).checkpoint()
    valid = (
        constraints.valid_rows(annotated)
        .withColumn("id", ingest.key_uuid("landing_id", "symbol", "extracted_at"))
        .withColumn("created_at", clock.ts_lit(job_time))
    )
    counts = constraints.violation_counts(annotated)
    if on_violation == "fail":
        first = counts.limit(1).collect()
        if first:
            raise constraints.ConstraintViolation(
                f"landing {first[0].landing_id}: {first[0].violating_rows} row(s) break {first[0].violation}"
            )
        append_prices(valid, out)
    elif on_violation == "quarantine":
        warehouse.replace_table(constraints.violating_rows(annotated), out, "quarantine")
        append_prices(valid, out)
    else:
        raise ValueError(f"on_violation must be 'fail' or 'quarantine', not {on_violation!r}")
    return counts


def enforce_constraints_job(spark: SparkSession, root: str) -> DataFrame:
    """Validate all normalized landings as one batch; quarantine violating
    rows and append the rest to the store; return violation counts. Rows that
    an earlier run appended are violations the next time."""
    batch = snapshots.normalize_snapshots(_snapshots(spark, root))
    out = warehouse.store_of(spark, root)
    return load_prices(batch, stored_prices(spark, root, out), out, on_violation="quarantine")


def upsert_run_log_job(spark: SparkSession, root: str) -> DataFrame:
    """Apply all run-log writes to the stored run log and store the result."""
    prepare(spark)
    out = warehouse.store_of(spark, root)
    merged = runlog.upsert_run_log(stored_run_log(spark, root, out), tables.run_events(spark, root))
    warehouse.replace_table(merged, out, "pipeline_runs")
    return warehouse.read_table(spark, out, "pipeline_runs")


def build_marts_job(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild staged tables and marts from the base tables into a fresh store."""
    prepare(spark)
    out = warehouse.store_of(spark, root)
    return marts.build_marts(
        spark, stored_prices(spark, root, out), stored_run_log(spark, root, out), out, resolve_as_of(spark, None)
    )


def replace_from_seed(spark: SparkSession, seed: DataFrame, out: str, table: str) -> DataFrame:
    """Replace ``table`` under ``out`` with a loaded seed and return it as stored."""
    warehouse.replace_table(seed, out, table)
    return warehouse.read_table(spark, out, table)


# --- ingest audits --------------------------------------------------------------


def ingest_latency_job(spark: SparkSession, root: str) -> DataFrame:
    """Landing delays of the price table per extraction date."""
    return audit.ingest_latency(_raw(spark, root))


def symbol_spellings_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw spellings per standardized symbol."""
    return audit.symbol_spellings(_raw(spark, root))


def unknown_symbols_job(spark: SparkSession, root: str) -> DataFrame:
    """Staged symbols that no configured asset carries."""
    return audit.unknown_symbols(_staged(spark, root), tables.assets(spark, root))


def stale_assets_job(spark: SparkSession, root: str) -> DataFrame:
    """Tracked assets without a tick in the last two hours before the evaluation instant."""
    return audit.stale_assets(_staged(spark, root), tables.assets(spark, root), resolve_as_of(spark, None))


def collection_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    """Hours without any tick between two observed hours, per symbol."""
    return audit.collection_gaps(_staged(spark, root))


def missing_coins_job(spark: SparkSession, root: str) -> DataFrame:
    """Requested asset ids missing from usable responses, per landing."""
    return snapshots.missing_coins(_snapshots(spark, root))


def outlier_free_hourly_performance_job(spark: SparkSession, root: str) -> DataFrame:
    """The hourly performance mart without the ticks that ``price_outliers`` finds."""
    return P.hourly_performance(audit.without_outliers(P.clean_prices(_raw(spark, root))))


def day_prices_df(spark: SparkSession, root: str) -> DataFrame:
    """Price of each symbol at the end of each day, without outliers. Written
    once, because the risk figures read the few rows several times."""
    warehouse.shared_dir(spark)
    return risk.day_prices(outlier_free_hourly_performance_job(spark, root)).checkpoint()


def risk_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """Value at risk, expected shortfall and maximum drawdown per symbol."""
    return risk.risk_metrics(day_prices_df(spark, root))


def price_correlations_job(spark: SparkSession, root: str) -> DataFrame:
    """How closely the daily returns of every two symbols move together."""
    return risk.price_correlations(day_prices_df(spark, root))


def price_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """Forecast of each symbol's price on the last seven dates, with its error.
    The mean error of each date is stored as ``forecast_accuracy``."""
    out = warehouse.store_of(spark, root)
    warehouse.shared_dir(spark)
    hourly = outlier_free_hourly_performance_job(spark, root).select("symbol", "extraction_hour", "avg_price_usd").checkpoint()
    found = forecast.price_forecast(hourly, risk.day_prices(hourly), resolve_as_of(spark, None)).checkpoint()
    warehouse.replace_table(forecast.forecast_accuracy(found), out, "forecast_accuracy")
    return found


def price_outliers_job(spark: SparkSession, root: str) -> DataFrame:
    """Staged ticks priced over 100 times above or below their symbol's daily median."""
    return audit.price_outliers(_staged(spark, root))


# --- conformed price history ------------------------------------------------------


def conform_prices_job(spark: SparkSession, root: str) -> DataFrame:
    """Store every tick as ``conformed_prices``, those set aside in folders by
    reason, and return the price history: the rows that are not set aside."""
    raw = _raw(spark, root)
    out = warehouse.store_of(spark, root)
    rows = conform.conform_prices(raw, tables.assets(spark, root), resolve_as_of(spark, None))
    warehouse.replace_table(rows, out, "conformed_prices", partition_by=["set_aside"])
    return warehouse.read_table(spark, out, "conformed_prices").where("set_aside is null").select(*conform.CONFORMED_COLUMNS)


def market_index_job(spark: SparkSession, root: str) -> DataFrame:
    """Chained market-cap index of the whole market and of each category."""
    return market_index.market_index(conform_prices_job(spark, root))


def stress_test_job(spark: SparkSession, root: str) -> DataFrame:
    """What each asset would lose if the whole market fell by 10, 20 or 40 percent."""
    prices = conform_prices_job(spark, root)
    return market_index.stress_test(prices, market_index.market_index(prices))


def signal_backtest_job(spark: SparkSession, root: str) -> DataFrame:
    """Return of a trend-following signal beside that of holding each asset."""
    return signals.signal_backtest(conform_prices_job(spark, root))


def failure_causes_job(spark: SparkSession, root: str) -> DataFrame:
    """Causes of failed run stages, with how often and how fast they recovered."""
    return failures.failure_causes(_runs(spark, root))
