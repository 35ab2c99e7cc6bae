"""Streaming forms of the price models.

* ``stream_dedup``, ``stream_hourly_aggregates`` and ``stream_daily_ohlc``
  land every micro-batch of raw ticks (sorted by date, optionally by
  hour), then recompute only the buckets the batch touched - a ``(symbol,
  extracted_at)`` key, a symbol-hour or a symbol-day - from the landed rows
  of the touched dates (or hours).
  Late rows are never dropped: they simply touch an older bucket. A bucket
  that loses all rows (say a later-written duplicate that was its only valid
  tick is replaced by an invalid first-written one) is written as a
  tombstone, so readers see it disappear.
* ``stream_latest_prices`` is a native streaming aggregation keyed by
  symbol and date (``max_by`` in update mode); its state holds one row per
  symbol and day.
* ``stream_tick_change`` lands staged ticks by date; the changes follow from
  the landed ticks when they are read, late ones included.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import clock
from tickwise.operators import prices as P
from tickwise.streaming.common import BATCH, newest_per_bucket, read_batches, write_batch

PRESENT = "__present"


#: When a landed tick was extracted, to the day or hour.
PERIOD = "landed_period"


def with_period(ticks: DataFrame, by_hour: bool = False) -> DataFrame:
    """Raw ticks with the day (or hour with ``by_hour``) they were extracted in."""
    return ticks.withColumn(PERIOD, F.date_trunc("hour" if by_hour else "day", "extracted_at"))


def land(batch: DataFrame, bronze: str, batch_id: int) -> None:
    """Store a micro-batch of raw ticks, sorted by period, symbol and time inside
    each file."""
    write_batch(batch.sortWithinPartitions(PERIOD, "symbol", "extracted_at"), bronze, batch_id)


def landed_in_touched_periods(spark: SparkSession, bronze: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """Landed raw rows, of this batch and those before, of the days or hours that
    ``batch`` touches. The periods of a batch are few, so they are named in the
    filter, which reaches the files' statistics."""
    landed = read_batches(spark, bronze).where(F.col(BATCH) <= batch_id)
    touched = [row[0] for row in batch.select(F.unix_micros(PERIOD)).distinct().collect()]
    periods = [F.timestamp_micros(F.lit(t)) for t in touched]
    return landed.where(F.col(PERIOD).isin(periods) if periods else F.lit(False)).select(*P.RAW_COLUMNS)


def bucket_processor(
    spark: SparkSession,
    bronze: str,
    out: str,
    bucket: Sequence[str],
    compute: Callable[[DataFrame], DataFrame],
    keyed_on_raw: bool = False,
    by_hour: bool = False,
) -> Callable[[DataFrame, int], None]:
    """foreachBatch function: land the batch, recompute the touched buckets
    with ``compute`` (landed raw rows in, bucket rows out) and write them, or a
    tombstone for a touched bucket without rows, as this batch's version.

    ``by_hour`` lands and re-reads by hour instead of by day: right for live
    streams whose batches cover minutes (a batch then re-reads its hour, not
    its day), wrong for backfills, whose batches span many hours and would
    write many small files."""

    def bucket_of(df: DataFrame) -> DataFrame:
        cols = df if keyed_on_raw else P.standardize_prices(df)
        return cols.select(*bucket).distinct()

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = with_period(batch, by_hour).persist()
        try:
            land(batch, bronze, batch_id)
            landed = landed_in_touched_periods(spark, bronze, batch, batch_id)
            result = compute(landed).withColumn(PRESENT, F.lit(True))
            revised = bucket_of(batch).join(result, list(bucket), "left")
            write_batch(revised.withColumn(PRESENT, F.coalesce(PRESENT, F.lit(False))), out, batch_id)
        finally:
            batch.unpersist()

    return process


def read_buckets(spark: SparkSession, out: str, bucket: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Current rows of a bucketed stream output."""
    written = read_batches(spark, out)
    return newest_per_bucket(written, bucket).where(F.col(PRESENT)).select(*columns)


DEDUP_BUCKET = ["symbol", "extracted_at"]
HOURLY_BUCKET = ["symbol", "extraction_hour"]
DAILY_BUCKET = ["symbol", "extraction_date"]


def dedup_compute(landed: DataFrame) -> DataFrame:
    return P.dedup_price_ticks(landed)


def hourly_compute(landed: DataFrame) -> DataFrame:
    return P.hourly_aggregates(P.clean_prices(P.dedup_price_ticks(landed)))


def daily_compute(landed: DataFrame) -> DataFrame:
    return P.daily_ohlc(P.clean_prices(P.dedup_price_ticks(landed)))


_LATEST_ROW = [
    "crypto_name",
    "price_usd",
    "market_cap",
    "volume_24h",
    "price_change_24h",
    "price_change_pct_24h",
    "market_cap_rank",
    "extracted_at",
    "price_id",
]


def latest_prices_stream(ticks: DataFrame) -> DataFrame:
    """Streaming aggregation holding each symbol's newest staged tick of
    every extraction date. Keeping it per date (state bounded by symbols
    times days) lets readers answer both "newest tick of each symbol" and
    "newest tick of each symbol on a given day" exactly, even when some
    ticks carry a clock later than the day being read."""
    staged = P.clean_prices(ticks)
    return staged.groupBy("symbol", "extraction_date").agg(
        F.max_by(F.struct(*_LATEST_ROW), F.struct("extracted_at", "price_id")).alias("r")
    )


def latest_processor(out: str) -> Callable[[DataFrame, int], None]:
    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    return process


def _as_latest(df: DataFrame) -> DataFrame:
    return P.latest_tick_per_symbol(df.select("symbol", "extraction_date", "r.*"))


def read_latest(spark: SparkSession, out: str) -> DataFrame:
    """Newest tick of every symbol over all days, with its classes."""
    per_day = newest_per_bucket(read_batches(spark, out), ["symbol", "extraction_date"])
    return _as_latest(per_day)


def read_latest_on(spark: SparkSession, out: str, as_of) -> DataFrame:
    """The latest prices of ``as_of``'s UTC date, as ``latest_prices`` gives them."""
    per_day = newest_per_bucket(read_batches(spark, out), ["symbol", "extraction_date"])
    return _as_latest(per_day.where(F.col("extraction_date") == F.lit(clock.utc_date(as_of))))


TICK_COLUMNS = ["price_id", "symbol", "extracted_at", "price_usd"]


def tick_processor(out: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function: land the staged ticks of a batch by date."""

    def process(batch: DataFrame, batch_id: int) -> None:
        ticks = P.clean_prices(batch).select(*TICK_COLUMNS, "extraction_date")
        write_batch(ticks, out, batch_id)

    return process


def read_tick_changes(spark: SparkSession, out: str) -> DataFrame:
    """Change of every landed tick from its symbol's previous one. It follows
    from all ticks landed so far, so a late tick gets its change and corrects
    that of the tick after it."""
    landed = read_batches(spark, out).select(*TICK_COLUMNS)
    return P.with_tick_change(landed).select(*TICK_COLUMNS, "price_change_pct_from_previous")
