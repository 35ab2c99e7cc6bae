"""Price staging and the price marts.

``stage_prices`` cleans the raw table; ``hourly_aggregates``,
``hourly_performance``, ``daily_ohlc`` and ``latest_prices`` build on its
output. Per-group "first/last row" logic uses ``min_by``/``max_by`` with a
struct ordering key, which Spark evaluates as a partial aggregate before the
shuffle, so a large asset never has to be sorted in one task.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise import clock
from tickwise.functions import (
    market_cap_category,
    price_trend_category,
    quality_category,
    quality_score,
    standard_name,
    standard_symbol,
    volatility_category,
)
from tickwise.operators.sequence import with_previous

STAGED_COLUMNS = [
    "price_id",
    "price_usd",
    "market_cap",
    "volume_24h",
    "price_change_24h",
    "price_change_pct_24h",
    "market_cap_rank",
    "extracted_at",
    "created_at",
    "symbol",
    "crypto_name",
    "is_invalid_price",
    "is_invalid_market_cap",
    "is_invalid_volume",
    "extraction_date",
    "extraction_hour",
    "price_change_pct_from_previous",
]

LATEST_COLUMNS = [
    "symbol",
    "crypto_name",
    "current_price",
    "market_cap",
    "volume_24h",
    "price_change_24h",
    "price_change_pct_24h",
    "market_cap_rank",
    "last_updated",
    "price_trend_category",
    "market_cap_category",
]

HOURLY_PERFORMANCE_COLUMNS = [
    "symbol",
    "crypto_name",
    "extraction_hour",
    "avg_price_usd",
    "min_price_usd",
    "max_price_usd",
    "price_volatility",
    "avg_volume_24h",
    "avg_market_cap",
    "total_records",
    "previous_hour_price",
    "data_quality_score",
    "hourly_change_pct",
    "volatility_category",
]

RAW_COLUMNS = [
    "id",
    "symbol",
    "name",
    "current_price",
    "market_cap",
    "total_volume",
    "price_change_24h",
    "price_change_percentage_24h",
    "market_cap_rank",
    "extracted_at",
    "created_at",
    "price_change_percentage_1h",
    "price_change_percentage_7d",
    "circulating_supply",
    "total_supply",
    "max_supply",
    "ath",
    "atl",
    "last_updated",
]


def _not_true(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def standardize_prices(raw: DataFrame) -> DataFrame:
    """Rename and standardize raw columns, flag invalid values and add the
    UTC date and hour buckets. Nothing is dropped."""
    return raw.select(
        F.col("id").alias("price_id"),
        F.col("current_price").alias("price_usd"),
        "market_cap",
        F.col("total_volume").alias("volume_24h"),
        "price_change_24h",
        F.col("price_change_percentage_24h").alias("price_change_pct_24h"),
        "market_cap_rank",
        "extracted_at",
        "created_at",
        standard_symbol("symbol").alias("symbol"),
        standard_name("name").alias("crypto_name"),
        _not_true(F.col("current_price") <= 0).alias("is_invalid_price"),
        _not_true(F.col("market_cap") <= 0).alias("is_invalid_market_cap"),
        _not_true(F.col("total_volume") < 0).alias("is_invalid_volume"),
        F.to_date("extracted_at").alias("extraction_date"),
        F.date_trunc("hour", "extracted_at").alias("extraction_hour"),
    )


def clean_prices(raw: DataFrame) -> DataFrame:
    """Staged rows without the tick change: standardized, with invalid prices
    (``<= 0``) and volumes (``< 0``) dropped. Nulls are not invalid.

    Marts that do not need the previous-tick change start here, so filters
    on ``extracted_at`` still reach the Parquet scan."""
    return standardize_prices(raw).where(~F.col("is_invalid_price") & ~F.col("is_invalid_volume"))


def _with_lag_bucket(clean: DataFrame) -> DataFrame:
    """Hours, within which the previous tick is looked up first: even the
    busiest symbol is spread over as many tasks as it has hours."""
    return clean.withColumn("__lag_bucket", F.date_trunc("hour", "extracted_at"))


def with_tick_change(clean: DataFrame) -> DataFrame:
    """Add ``price_change_pct_from_previous``: percentage change from the
    same symbol's preceding kept tick ordered by ``extracted_at`` then
    ``price_id``, across days; null for the first tick or a null price."""
    prev = with_previous(
        _with_lag_bucket(clean),
        keys=["symbol"],
        bucket="__lag_bucket",
        order=["extracted_at", "price_id"],
        values=["price_usd"],
        prefix="__prev_",
    )
    p = F.col("__prev_price_usd")
    change = F.try_divide(F.col("price_usd") - p, p) * 100.0
    return prev.withColumn("price_change_pct_from_previous", change).drop("__prev_price_usd", "__lag_bucket")


def stage_prices(raw: DataFrame) -> DataFrame:
    """Raw price table to staged ticks, one row per kept raw row (repeats
    included)."""
    return with_tick_change(clean_prices(raw)).select(*STAGED_COLUMNS)


def _hourly_stats() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("price_usd") <= 0).alias("invalid_price_records"),
        F.avg("price_usd").alias("avg_price_usd"),
        F.min("price_usd").alias("min_price_usd"),
        F.max("price_usd").alias("max_price_usd"),
        F.stddev_samp("price_usd").alias("price_volatility"),
        F.avg("volume_24h").alias("avg_volume_24h"),
        F.avg("market_cap").alias("avg_market_cap"),
    ]


def hourly_aggregates(stg: DataFrame) -> DataFrame:
    """Per symbol, name and hour: counts and price, volume and cap statistics."""
    return stg.groupBy("symbol", "crypto_name", "extraction_hour").agg(*_hourly_stats())


def _performance(hourly: DataFrame) -> DataFrame:
    by_symbol = Window.partitionBy("symbol").orderBy(
        F.col("extraction_hour").asc(), F.col("crypto_name").asc_nulls_first()
    )
    prev = F.lag("avg_price_usd").over(by_symbol)
    return (
        hourly.withColumn("previous_hour_price", prev)
        .withColumn("data_quality_score", quality_score("invalid_price_records", "total_records"))
        .withColumn(
            "hourly_change_pct",
            F.when(
                F.col("previous_hour_price") > 0,
                (F.col("avg_price_usd") - F.col("previous_hour_price"))
                / F.col("previous_hour_price")
                * 100.0,
            ),
        )
        .withColumn("volatility_category", volatility_category("price_volatility", "avg_price_usd"))
        .select(*HOURLY_PERFORMANCE_COLUMNS)
    )


def hourly_performance(stg: DataFrame) -> DataFrame:
    """The hourly performance mart: hourly aggregates, the change from the
    previous observed hour (gaps are not filled), quality score and
    volatility class.

    The ``lag`` runs over hourly aggregates, one row per symbol, name and
    hour, so a symbol's partition holds its hours, not its ticks."""
    return _performance(hourly_aggregates(stg))


def hourly_performance_refreshed(mart: DataFrame, stg: DataFrame, dates: list[date]) -> DataFrame:
    """``hourly_performance(stg)`` after rows of ``dates`` came in since ``mart`` was
    computed. Only the ticks of these dates are read and aggregated; the other
    hours come from the mart, and the changes from the previous hour are
    computed anew, since they may reach into the days after."""
    touched = F.col("extraction_date").isin(dates)
    # Staging leaves no invalid price, which the mart would have to tell.
    kept = mart.where(~touched).withColumn("invalid_price_records", F.lit(0).cast("long"))
    new = hourly_aggregates(stg.where(touched))
    return _performance(kept.select(new.columns).unionByName(new))


def hourly_performance_since(stg: DataFrame, start: str | datetime | int) -> DataFrame:
    """``hourly_performance(stg)`` restricted to hours at or after ``start``.

    Only ticks from the first whole hour at or after ``start`` are
    aggregated, plus those of each symbol's last hour before it, which
    supplies the first ``previous_hour_price``. A symbol may have been silent
    for long, so that hour is looked for in all history, of which only the
    symbols and times are read; a stored hourly mart spares the search."""
    first_hour = clock.hour_ceiling_micros(clock.to_micros(start))
    start_lit = F.timestamp_micros(F.lit(first_hour))
    recent = stg.where(F.col("extracted_at") >= start_lit)
    older = stg.where(F.col("extracted_at") < start_lit)
    last = older.groupBy("symbol").agg(F.date_trunc("hour", F.max("extracted_at")).alias("extraction_hour"))
    last = last.join(recent.select("symbol").distinct(), "symbol", "left_semi")
    needed = recent.unionByName(older.join(last, ["symbol", "extraction_hour"], "left_semi").select(recent.columns))
    hourly = hourly_aggregates(needed)
    return _performance(hourly).where(F.col("extraction_hour") >= start_lit)


def raw_quality_score(raw: DataFrame) -> DataFrame:
    """Hourly quality score on the raw ticks, before invalid prices are dropped."""
    std = standardize_prices(raw)
    return (
        std.groupBy("symbol", "crypto_name", "extraction_hour")
        .agg(
            F.count(F.lit(1)).alias("total_records"),
            F.count_if(F.col("price_usd") <= 0).alias("invalid_price_records"),
        )
        .withColumn("data_quality_score", quality_score("invalid_price_records", "total_records"))
        .withColumn("quality_category", quality_category("data_quality_score"))
    )


def daily_ohlc(stg: DataFrame) -> DataFrame:
    """Daily open, high, low and close per symbol and name.

    Open is the price of the earliest tick (ties to the smallest price id),
    close of the latest (ties to the greatest), both found with ``min_by`` /
    ``max_by`` in the same aggregate as the other statistics."""
    order = F.struct("extracted_at", "price_id")
    return (
        stg.groupBy("symbol", "crypto_name", "extraction_date")
        .agg(
            F.min_by("price_usd", order).alias("open_price"),
            F.max("price_usd").alias("high_price"),
            F.min("price_usd").alias("low_price"),
            F.max_by("price_usd", order).alias("close_price"),
            F.avg("volume_24h").alias("avg_volume_24h"),
            F.avg("market_cap").alias("avg_market_cap"),
            F.avg("market_cap_rank").alias("avg_market_cap_rank"),
            F.stddev_samp("price_usd").alias("daily_volatility"),
            F.avg("price_usd").alias("__avg_price"),
            F.count(F.lit(1)).alias("total_records"),
            F.min("extracted_at").alias("first_extraction"),
            F.max("extracted_at").alias("last_extraction"),
        )
        .withColumn(
            "daily_range_pct",
            F.try_divide(F.col("high_price") - F.col("low_price"), F.col("__avg_price")) * 100.0,
        )
        .select(
            "symbol",
            "crypto_name",
            "extraction_date",
            "open_price",
            "high_price",
            "low_price",
            "close_price",
            "avg_volume_24h",
            "avg_market_cap",
            "avg_market_cap_rank",
            "daily_volatility",
            "daily_range_pct",
            "total_records",
            "first_extraction",
            "last_extraction",
        )
    )


def latest_tick_per_symbol(stg: DataFrame) -> DataFrame:
    """Newest staged tick per symbol (latest ``extracted_at``, ties to the
    greatest ``price_id``) with its trend and market-cap classes."""
    row = F.struct(
        "crypto_name",
        "price_usd",
        "market_cap",
        "volume_24h",
        "price_change_24h",
        "price_change_pct_24h",
        "market_cap_rank",
        "extracted_at",
    )
    latest = stg.groupBy("symbol").agg(
        F.max_by(row, F.struct("extracted_at", "price_id")).alias("r")
    )
    return latest.select(
        "symbol",
        F.col("r.crypto_name").alias("crypto_name"),
        F.col("r.price_usd").alias("current_price"),
        F.col("r.market_cap").alias("market_cap"),
        F.col("r.volume_24h").alias("volume_24h"),
        F.col("r.price_change_24h").alias("price_change_24h"),
        F.col("r.price_change_pct_24h").alias("price_change_pct_24h"),
        F.col("r.market_cap_rank").alias("market_cap_rank"),
        F.col("r.extracted_at").alias("last_updated"),
        price_trend_category("r.price_change_pct_24h").alias("price_trend_category"),
        market_cap_category("r.market_cap_rank").alias("market_cap_category"),
    )


def current_day(stg: DataFrame, as_of: str | datetime | int | None) -> DataFrame:
    """Staged rows whose UTC extraction date is ``as_of``'s date.

    Written as a half-open ``extracted_at`` range (pushed to the scan) plus
    the equivalent ``extraction_date`` test (prunes date partitions of a
    stored staged table)."""
    start = clock.day_start_micros(as_of)
    end = start + 86_400_000_000
    return stg.where(
        (F.col("extracted_at") >= F.timestamp_micros(F.lit(start)))
        & (F.col("extracted_at") < F.timestamp_micros(F.lit(end)))
        & (F.col("extraction_date") == F.lit(clock.utc_date(as_of)))
    )


def latest_prices(stg: DataFrame, as_of: str | datetime | int | None = None) -> DataFrame:
    """Latest price of each symbol seen on ``as_of``'s UTC date."""
    return latest_tick_per_symbol(current_day(stg, as_of))


def dedup_price_ticks(raw: DataFrame) -> DataFrame:
    """One row per ``(symbol, extracted_at)`` as stored: the first-written
    (earliest ``created_at``, ties to the smallest ``id``)."""
    row = F.struct(*RAW_COLUMNS)
    kept = raw.groupBy("symbol", "extracted_at").agg(
        F.min_by(row, F.struct("created_at", "id")).alias("r")
    )
    return kept.select(*[F.col(f"r.{c}").alias(c) for c in RAW_COLUMNS])


def rank_changes(stg: DataFrame) -> DataFrame:
    """Ticks whose market-cap rank differs from the symbol's preceding tick
    (ordered by ``extracted_at``, ``price_id``); null ranks never match but
    still count as the preceding tick."""
    prev = with_previous(
        _with_lag_bucket(stg.select("price_id", "symbol", "extracted_at", "market_cap_rank")),
        keys=["symbol"],
        bucket="__lag_bucket",
        order=["extracted_at", "price_id"],
        values=["market_cap_rank"],
        prefix="previous_",
    )
    return prev.where(F.col("previous_market_cap_rank") != F.col("market_cap_rank")).select(
        "price_id",
        "symbol",
        "extracted_at",
        F.col("previous_market_cap_rank").alias("previous_rank"),
        "market_cap_rank",
    )
