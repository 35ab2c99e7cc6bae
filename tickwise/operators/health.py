"""Ingest health: recent run counts, freshness, price validity and the
one-row health report and dashboard status built from them.

Every window here has an inclusive lower bound ``as_of - span`` and no upper
bound, so rows stamped after ``as_of`` count. All results are global
aggregates of one row, combined with one-row cross joins.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tickwise import clock

HOUR = 3_600_000_000

HEALTH_SCHEMA = StructType(
    [
        StructField("timestamp", TimestampType()),
        StructField("status", StringType()),
        StructField(
            "pipeline_runs",
            ArrayType(
                StructType(
                    [
                        StructField("stage", StringType()),
                        StructField("status", StringType()),
                        StructField("count", LongType()),
                    ]
                )
            ),
        ),
        StructField(
            "data_freshness",
            StructType(
                [
                    StructField("latest_extraction", TimestampType()),
                    StructField("records_last_24h", LongType()),
                ]
            ),
        ),
        StructField(
            "data_quality",
            StructType(
                [
                    StructField("total_records_last_hour", LongType()),
                    StructField("valid_price_records", LongType()),
                    StructField("average_price", DoubleType()),
                ]
            ),
        ),
        StructField("issues", ArrayType(StringType())),
        StructField("error", StringType()),
    ]
)


def since(df: DataFrame, col: str, as_of: str | datetime | int | None, hours: float) -> DataFrame:
    """Rows with ``col >= as_of - hours``, no upper bound."""
    start = clock.to_micros(as_of) - int(hours * HOUR)
    return df.where(F.col(col) >= F.timestamp_micros(F.lit(start)))


def run_status_counts_24h(runs: DataFrame, as_of: str | datetime | int | None = None) -> DataFrame:
    """Stage runs started in the last 24 hours, counted by stage and status."""
    return since(runs, "started_at", as_of, 24).groupBy("stage", "status").agg(
        F.count(F.lit(1)).alias("count")
    )


def freshness_24h(raw: DataFrame, as_of: str | datetime | int | None = None) -> DataFrame:
    """Newest ``extracted_at`` and row count over the last 24 hours (one row)."""
    return since(raw, "extracted_at", as_of, 24).agg(
        F.max("extracted_at").alias("latest_extraction"),
        F.count(F.lit(1)).alias("total_records"),
    )


def price_validity_1h(raw: DataFrame, as_of: str | datetime | int | None = None) -> DataFrame:
    """Last-hour rows: count, positive prices, and the mean over all prices."""
    return since(raw, "extracted_at", as_of, 1).agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("current_price") > 0).alias("valid_prices"),
        F.avg("current_price").alias("avg_price"),
    )


def latest_extraction(raw: DataFrame) -> DataFrame:
    """Newest ``extracted_at`` over all history (one row, null when empty)."""
    return raw.agg(F.max("extracted_at").alias("latest_extraction"))


def ingest_stats_1h(raw: DataFrame, as_of: str | datetime | int | None = None) -> DataFrame:
    """Last-hour rows, distinct raw symbol spellings and mean price."""
    return since(raw, "extracted_at", as_of, 1).agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("symbol").alias("unique_symbols"),
        F.avg("current_price").alias("avg_price"),
    )


def failed_runs_1h(runs: DataFrame, as_of: str | datetime | int | None = None) -> DataFrame:
    """Stage runs with status ``failed`` started in the last hour (one row)."""
    return since(runs, "started_at", as_of, 1).agg(
        F.count_if(F.col("status") == "failed").alias("failed_runs")
    )


def ingest_health(
    raw: DataFrame,
    runs: DataFrame,
    as_of: str | datetime | int | None = None,
    max_age_hours: float = 2,
) -> DataFrame:
    """The health report: unhealthy when the newest extraction of the last
    24 hours is over ``max_age_hours`` old, else warning when no run started
    in the last 24 hours, else healthy. Data older than 24 hours, or none,
    is never unhealthy."""
    now = clock.ts_lit(as_of)
    counts = run_status_counts_24h(runs, as_of).agg(
        F.sort_array(F.collect_list(F.struct("stage", "status", "count"))).alias("pipeline_runs")
    )
    fresh = freshness_24h(raw, as_of).withColumnRenamed("total_records", "records_last_24h")
    valid = price_validity_1h(raw, as_of).withColumnRenamed("total_records", "total_records_last_hour")
    latest = F.col("latest_extraction")
    stale = latest.isNotNull() & (
        F.unix_micros(now) - F.unix_micros(latest) > F.lit(int(max_age_hours * HOUR))
    )
    no_runs = F.size("pipeline_runs") == 0
    status = F.when(stale, "unhealthy").when(no_runs, "warning").otherwise("healthy")
    issues = (
        F.when(stale, F.array(F.lit("Data is stale - no recent extractions")))
        .when(no_runs, F.array(F.lit("No pipeline run data available")))
    )
    return (
        counts.crossJoin(fresh)
        .crossJoin(valid)
        .select(
            now.alias("timestamp"),
            status.alias("status"),
            "pipeline_runs",
            F.struct(
                latest.alias("latest_extraction"),
                F.col("records_last_24h"),
            ).alias("data_freshness"),
            F.struct(
                F.col("total_records_last_hour"),
                F.col("valid_prices").alias("valid_price_records"),
                F.coalesce(F.col("avg_price"), F.lit(0.0)).alias("average_price"),
            ).alias("data_quality"),
            issues.alias("issues"),
            F.lit(None).cast("string").alias("error"),
        )
    )


def failed_health(spark, as_of: str | datetime | int | None, message: str) -> DataFrame:
    """The report of a health check whose computation failed."""
    row = (clock.to_datetime(as_of), "error", None, None, None, None, message)
    return spark.createDataFrame([row], HEALTH_SCHEMA)


def system_status(
    raw: DataFrame, as_of: str | datetime | int | None = None, max_minutes: float = 120
) -> DataFrame:
    """Dashboard status: last-hour volume, symbols and mean price, and minutes
    since the newest tick of all history (9999 when there is none)."""
    now = clock.ts_lit(as_of)
    stats = ingest_stats_1h(raw, as_of)
    latest = latest_extraction(raw)
    minutes = F.coalesce(
        (F.unix_micros(now) - F.unix_micros("latest_extraction")) / 60_000_000.0, F.lit(9999.0)
    )
    return stats.crossJoin(latest).select(
        "total_records",
        "unique_symbols",
        F.coalesce("avg_price", F.lit(0.0)).alias("avg_price"),
        "latest_extraction",
        minutes.alias("minutes_since_last"),
        F.when(minutes <= max_minutes, "Healthy").otherwise("Unhealthy").alias("status"),
    )
