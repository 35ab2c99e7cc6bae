"""Ingest audits on the raw price table: how late ticks land, how many raw
spellings each symbol arrives under, and which symbols no asset lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions import seconds_between, standard_symbol


def ingest_latency(raw: DataFrame, late_seconds: float = 3600.0, accuracy: int = 10_000) -> DataFrame:
    """Per UTC extraction date: rows, mean and approximate median and 95th
    percentile of the landing delay (``created_at - extracted_at``, seconds),
    and rows landed more than ``late_seconds`` after their snapshot."""
    delay = raw.select(F.to_date("extracted_at").alias("extraction_date"),
                       seconds_between("extracted_at", "created_at").alias("d"))
    return delay.groupBy("extraction_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("d").alias("avg_delay_seconds"),
        F.percentile_approx("d", 0.5, accuracy).alias("median_delay_seconds"),
        F.percentile_approx("d", 0.95, accuracy).alias("p95_delay_seconds"),
        F.count_if(F.col("d") > late_seconds).alias("late_rows"),
    )


def symbol_spellings(raw: DataFrame) -> DataFrame:
    """Per standardized symbol: rows and distinct raw spellings it arrives
    under (case, padding), so spelling drift in the feed is visible."""
    return (
        raw.select(standard_symbol("symbol").alias("symbol"), F.col("symbol").alias("raw_symbol"))
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("raw_symbol").alias("raw_spellings"))
    )


def unknown_symbols(stg: DataFrame, assets: DataFrame) -> DataFrame:
    """Staged symbols that no configured asset carries: rows, first and last tick."""
    known = assets.select("symbol").distinct()
    return (
        stg.join(known, "symbol", "left_anti")
        .groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("extracted_at").alias("first_seen"),
            F.max("extracted_at").alias("last_seen"),
        )
    )


def stale_assets(
    stg: DataFrame, assets: DataFrame, as_of=None, max_age_hours: float = 2.0
) -> DataFrame:
    """Tracked assets whose newest staged tick is older than ``max_age_hours``
    before ``as_of``, or that have no tick at all: ``symbol, name,
    last_tick, hours_since`` (null for never seen). The watch list is a
    configuration table, joined to one aggregated row per symbol."""
    from tickwise import clock

    newest = stg.groupBy("symbol").agg(F.max("extracted_at").alias("last_tick"))
    tracked = assets.where(F.col("tracked")).select("symbol", "name")
    hours = (F.unix_micros(clock.ts_lit(as_of)) - F.unix_micros("last_tick")) / 3_600_000_000.0
    return (
        tracked.join(newest, "symbol", "left")
        .select("symbol", "name", "last_tick", hours.alias("hours_since"))
        .where(F.col("last_tick").isNull() | (F.col("hours_since") > max_age_hours))
    )


def collection_gaps(stg: DataFrame, min_missing_hours: int = 1) -> DataFrame:
    """Outages per symbol: runs of at least ``min_missing_hours`` whole hours
    without a staged tick between two observed hours - ``symbol,
    gap_start, gap_end`` (first and last missing hour) and
    ``missing_hours``. The window runs over one row per symbol and hour, so a
    symbol's partition holds its hours, not its ticks."""
    from pyspark.sql import Window

    hours = stg.select("symbol", "extraction_hour").distinct()
    previous = F.lag("extraction_hour").over(Window.partitionBy("symbol").orderBy("extraction_hour"))
    step = (F.unix_seconds("extraction_hour") - F.unix_seconds("__prev")) / 3600
    return (
        hours.withColumn("__prev", previous)
        .withColumn("missing_hours", (step - 1).cast("long"))
        .where(F.col("missing_hours") >= min_missing_hours)
        .select(
            "symbol",
            (F.col("__prev") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
            (F.col("extraction_hour") - F.expr("INTERVAL 1 HOUR")).alias("gap_end"),
            "missing_hours",
        )
    )


def price_outliers(stg: DataFrame, factor: float = 100.0, min_ticks: int = 3) -> DataFrame:
    """Staged ticks whose price is more than ``factor`` times above or below
    their symbol's median price of the same UTC day, for symbol-days with at
    least ``min_ticks`` priced ticks: ``price_id, symbol, extracted_at,
    price_usd, median_price, ratio``. Catches prices scaled by orders of
    magnitude. The median is exact (of an even number, the mean of the middle
    two); Spark keeps the counts of a symbol-day's distinct prices for it."""
    daily = (
        stg.where(F.col("price_usd").isNotNull())
        .groupBy("symbol", "extraction_date")
        .agg(F.count(F.lit(1)).alias("__n"), F.median("price_usd").alias("median_price"))
        .where(F.col("__n") >= min_ticks)
        .drop("__n")
    )
    price, median = F.col("price_usd"), F.col("median_price")
    return (
        stg.join(daily, ["symbol", "extraction_date"])
        .where((price > factor * median) | (price < median / factor))
        .select("price_id", "symbol", "extracted_at", "price_usd", "median_price", (price / median).alias("ratio"))
    )


def without_outliers(stg: DataFrame) -> DataFrame:
    """Staged ticks without those that ``price_outliers`` finds."""
    key = ["symbol", "extracted_at", "price_id"]
    return stg.join(price_outliers(stg).select(*key), key, "left_anti")
