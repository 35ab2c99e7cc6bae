"""Alerts: freshness, run failures and price anomalies, and the feed that
combines them. Each alert is ``(type, severity, message, timestamp)``; an
empty feed means all is well."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise import clock
from tickwise.functions import one_decimal
from tickwise.operators.health import failed_runs_1h, latest_extraction

ALERT_COLUMNS = ["type", "severity", "message", "timestamp"]


def freshness_alert(
    raw: DataFrame, as_of: str | datetime | int | None = None, max_age_hours: float = 2
) -> DataFrame:
    """High alert when the newest extraction is over ``max_age_hours`` old,
    or when the price table is empty."""
    now = clock.ts_lit(as_of)
    latest = F.col("latest_extraction")
    seconds = (F.unix_micros(now) - F.unix_micros(latest)) / 1_000_000.0
    hours = seconds / 3600.0
    message = F.when(latest.isNull(), F.lit("No data extracted yet")).otherwise(
        F.concat(F.lit("No data extracted in the last "), one_decimal(hours), F.lit(" hours"))
    )
    return (
        latest_extraction(raw)
        .where(latest.isNull() | (hours > max_age_hours))
        .select(
            F.lit("Data Freshness").alias("type"),
            F.lit("High").alias("severity"),
            message.alias("message"),
            now.alias("timestamp"),
        )
    )


def failure_alert(runs: DataFrame, as_of: str | datetime | int | None = None) -> DataFrame:
    """High alert when any stage run started in the last hour failed."""
    n = F.col("failed_runs")
    return (
        failed_runs_1h(runs, as_of)
        .where(n > 0)
        .select(
            F.lit("Pipeline Failure").alias("type"),
            F.lit("High").alias("severity"),
            F.concat(n.cast("string"), F.lit(" pipeline run(s) failed in the last hour")).alias("message"),
            clock.ts_lit(as_of).alias("timestamp"),
        )
    )


def price_anomaly_alerts(
    latest: DataFrame, as_of: str | datetime | int | None = None, threshold: float = 20
) -> DataFrame:
    """Medium alert per latest price whose 24-hour change exceeds
    ``threshold`` percent either way; null changes never alert."""
    pct = F.col("price_change_pct_24h")
    return latest.where(F.abs(pct) > threshold).select(
        F.lit("Price Anomaly").alias("type"),
        F.lit("Medium").alias("severity"),
        F.concat(F.col("symbol"), F.lit(" changed "), one_decimal(pct), F.lit("% in 24h")).alias("message"),
        clock.ts_lit(as_of).alias("timestamp"),
    )


def alert_feed(
    raw: DataFrame,
    runs: DataFrame,
    latest: DataFrame,
    as_of: str | datetime | int | None = None,
    threshold: float = 20,
) -> DataFrame:
    """Freshness, failure and price-anomaly alerts in that order."""
    return (
        freshness_alert(raw, as_of)
        .unionByName(failure_alert(runs, as_of))
        .unionByName(price_anomaly_alerts(latest, as_of, threshold))
    )
