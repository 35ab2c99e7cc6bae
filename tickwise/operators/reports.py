"""Dashboard reports over the marts: recent windows, watch-list filters,
distributions of hourly changes, run and quality summaries."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise import clock
from tickwise.functions import direction, quality_category
from tickwise.operators.health import HOUR


def recent_hourly_performance(
    hourly: DataFrame, as_of: str | datetime | int | None = None, hours: int = 48
) -> DataFrame:
    """Hourly performance rows of the last ``hours`` hours."""
    start = clock.to_micros(as_of) - hours * HOUR
    recent = hourly.where(F.col("extraction_hour") >= F.timestamp_micros(F.lit(start)))
    if "extraction_date" in hourly.columns:  # a stored mart: prune date folders too
        recent = recent.where(F.col("extraction_date") >= F.lit(clock.to_datetime(start).date()))
    return (
        recent
        .select(
            "symbol",
            "crypto_name",
            "extraction_hour",
            "avg_price_usd",
            "hourly_change_pct",
            "price_volatility",
            "volatility_category",
            "data_quality_score",
        )
    )


def watch_list(assets: DataFrame) -> DataFrame:
    """Symbols of the configured watch list (assets flagged ``tracked``)."""
    return assets.where(F.col("tracked")).select("symbol").distinct()


def filter_symbols(df: DataFrame, symbols: DataFrame | list[str] | None) -> DataFrame:
    """Keep rows whose ``symbol`` equals a listed symbol exactly; an empty or
    missing list keeps everything."""
    if symbols is None:
        return df
    if isinstance(symbols, (list, tuple, set)):
        return df.where(F.col("symbol").isin(list(symbols))) if symbols else df
    listed = symbols.select(F.col(symbols.columns[0]).alias("symbol")).distinct()
    if listed.isEmpty():
        return df
    return df.join(listed, "symbol", "left_semi")


def avg_volatility_by_symbol(recent_hourly: DataFrame) -> DataFrame:
    """Mean hourly price volatility per symbol, nulls skipped."""
    return recent_hourly.groupBy("symbol").agg(F.avg("price_volatility").alias("avg_volatility"))


def hourly_change_histogram(recent_hourly: DataFrame, bins: int = 20) -> DataFrame:
    """Counts of hourly changes per symbol on ``bins`` equal-width bins
    spanning all symbols' values; the maximum falls in the last bin."""
    values = recent_hourly.where(F.col("hourly_change_pct").isNotNull()).select(
        "symbol", F.col("hourly_change_pct").alias("v")
    )
    bounds = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    raw_bin = F.floor(F.try_divide(F.col("v") - F.col("lo"), width)) + 1
    bin_col = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins))).cast("int")
    binned = values.crossJoin(bounds).select("symbol", bin_col.alias("bin"), "lo", "hi")
    return (
        binned.groupBy("symbol", "bin", "lo", "hi")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(
            "symbol",
            "bin",
            (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_low"),
            (F.col("lo") + F.col("bin") * width).alias("bin_high"),
            "count",
        )
    )


def hourly_change_box(recent_hourly: DataFrame) -> DataFrame:
    """Box summary of hourly changes per symbol: interpolated quartiles,
    whiskers at the last values within 1.5 IQR of the box, outlier count.

    Quartiles come from the exact ``percentile`` aggregate (per-symbol value
    counts, merged partially); the per-symbol fences are joined back to the
    values for a second aggregate."""
    values = recent_hourly.where(F.col("hourly_change_pct").isNotNull()).select(
        "symbol", F.col("hourly_change_pct").alias("v")
    )
    quartiles = values.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("v", [0.25, 0.5, 0.75]).alias("q"),
    ).select(
        "symbol",
        "n",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    lo_fence = F.col("q1") - iqr * 1.5
    hi_fence = F.col("q3") + iqr * 1.5
    fenced = values.join(quartiles, "symbol").select(
        "symbol",
        "n",
        "q1",
        "median",
        "q3",
        F.when(F.col("v") >= lo_fence, F.col("v")).alias("in_lo"),
        F.when(F.col("v") <= hi_fence, F.col("v")).alias("in_hi"),
        ((F.col("v") < lo_fence) | (F.col("v") > hi_fence)).alias("out"),
    )
    return fenced.groupBy("symbol", "n", "q1", "median", "q3").agg(
        F.min("in_lo").alias("lower_whisker"),
        F.max("in_hi").alias("upper_whisker"),
        F.count_if("out").alias("outliers"),
    )


def hourly_change_quartiles_approx(hourly: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of hourly changes per symbol over all history.

    ``percentile_approx`` keeps a bounded sketch per symbol, merged across
    partitions, so a symbol with very many hours costs no more memory than
    the sketch; the rank error is at most ``n / accuracy``."""
    values = hourly.where(F.col("hourly_change_pct").isNotNull())
    return values.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("hourly_change_pct", [0.25, 0.5, 0.75], accuracy).alias("q"),
    ).select(
        "symbol",
        "n",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
    )


def recent_run_monitoring(monitoring: DataFrame, as_of: str | datetime | int | None = None) -> DataFrame:
    """Monitoring rows of ``as_of``'s date and the seven dates before."""
    first = clock.utc_date(as_of) - timedelta(days=7)
    return (
        monitoring.where(F.col("run_date") >= F.lit(first))
        .select(
            "stage",
            "run_date",
            "total_runs",
            "successful_runs",
            "total_records_processed",
            "avg_duration_seconds",
            "success_rate_pct",
            "latest_run_status",
        )
    )


def recent_runs_top(recent_monitoring: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of the recent monitoring, without record totals."""
    return (
        recent_monitoring.orderBy(F.col("run_date").desc(), F.col("stage").asc())
        .limit(n)
        .select(
            "stage",
            "run_date",
            "total_runs",
            "successful_runs",
            "avg_duration_seconds",
            "success_rate_pct",
            "latest_run_status",
        )
    )


def success_rate_by_stage(recent_monitoring: DataFrame) -> DataFrame:
    """Unweighted mean of the daily success rates per stage."""
    return recent_monitoring.groupBy("stage").agg(F.avg("success_rate_pct").alias("avg_success_rate_pct"))


def daily_records_processed(recent_monitoring: DataFrame) -> DataFrame:
    """Records summed per date across stages."""
    return recent_monitoring.groupBy("run_date").agg(
        F.sum("total_records_processed").cast("long").alias("records")
    )


def recent_quality_metrics(hourly: DataFrame, as_of: str | datetime | int | None = None) -> DataFrame:
    """Hourly quality scores of the last seven days with their class."""
    start = clock.to_micros(as_of) - 7 * 24 * HOUR
    return (
        hourly.where(F.col("extraction_hour") >= F.timestamp_micros(F.lit(start)))
        .select(
            "symbol",
            "crypto_name",
            "extraction_hour",
            "data_quality_score",
            "total_records",
            quality_category("data_quality_score").alias("quality_category"),
        )
    )


def quality_kpis(quality: DataFrame) -> DataFrame:
    """Mean score, percentage of Excellent hours and total records (one row)."""
    return quality.agg(
        F.avg("data_quality_score").alias("avg_score"),
        (F.avg((F.col("quality_category") == "Excellent").cast("double")) * 100.0).alias("excellent_pct"),
        F.sum("total_records").cast("long").alias("total_records"),
    )


def daily_quality_trend(quality: DataFrame) -> DataFrame:
    """Unweighted mean hourly score per UTC date."""
    return quality.groupBy(F.to_date("extraction_hour").alias("score_date")).agg(
        F.avg("data_quality_score").alias("avg_score")
    )


def quality_by_symbol(quality: DataFrame) -> DataFrame:
    """Unweighted mean hourly score per symbol."""
    return quality.groupBy("symbol").agg(F.avg("data_quality_score").alias("avg_score"))


def latest_prices_ranked(latest: DataFrame) -> DataFrame:
    """Latest prices by market-cap rank, unranked last."""
    return latest.drop("price_change_24h").orderBy(F.col("market_cap_rank").asc_nulls_last())


def price_direction(latest: DataFrame) -> DataFrame:
    """Direction of each latest 24-hour change."""
    return latest.select("symbol", "price_change_pct_24h", direction("price_change_pct_24h").alias("direction"))


def top_n(df: DataFrame, order: list, n: int, partition: str | None = None) -> DataFrame:
    """First ``n`` rows by ``order`` (per ``partition`` if given) with a
    1-based ``position``. The ``row_number`` filter plans as a group limit
    that is applied before the shuffle, so each task sends at most ``n``
    rows per partition key."""
    key = F.col(partition) if partition else F.lit(0)
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)
