"""Declared schemas of the base tables and the API payload.

Schemas are always declared, never inferred: readers pass them to
``spark.read.schema(...)`` and ``from_json`` so a malformed file cannot
silently change a column's type.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw price table: one row per asset per snapshot.
PRICE_TICKS = _schema(
    ("id", StringType()),
    ("symbol", StringType()),
    ("name", StringType()),
    ("current_price", DoubleType()),
    ("market_cap", DoubleType()),
    ("total_volume", DoubleType()),
    ("price_change_24h", DoubleType()),
    ("price_change_percentage_24h", DoubleType()),
    ("market_cap_rank", IntegerType()),
    ("extracted_at", TimestampType()),
    ("created_at", TimestampType()),
    ("price_change_percentage_1h", DoubleType()),
    ("price_change_percentage_7d", DoubleType()),
    ("circulating_supply", DoubleType()),
    ("total_supply", DoubleType()),
    ("max_supply", DoubleType()),
    ("ath", DoubleType()),
    ("atl", DoubleType()),
    ("last_updated", StringType()),
)

# Run log as stored: one row per run and stage.
PIPELINE_RUNS = _schema(
    ("id", StringType()),
    ("run_id", StringType()),
    ("stage", StringType()),
    ("status", StringType()),
    ("records_processed", IntegerType()),
    ("error_message", StringType()),
    ("started_at", TimestampType()),
    ("completed_at", TimestampType()),
)

# Writes to the run log in delivery order; ``seq`` orders them.
RUN_EVENTS = _schema(
    ("seq", LongType()),
    ("run_id", StringType()),
    ("stage", StringType()),
    ("status", StringType()),
    ("records_processed", IntegerType()),
    ("error_message", StringType()),
    ("started_at", TimestampType()),
    ("completed_at", TimestampType()),
    ("logged_at", TimestampType()),
)

# Landed API responses, one row per fetch.
MARKET_SNAPSHOTS = _schema(
    ("landing_id", LongType()),
    ("collector", StringType()),
    ("requested_ids", StringType()),
    ("http_status", IntegerType()),
    ("extracted_at", TimestampType()),
    ("received_at", TimestampType()),
    ("payload", StringType()),
)

# Tracked-asset configuration.
ASSETS = _schema(
    ("asset_id", LongType()),
    ("asset_key", StringType()),
    ("symbol", StringType()),
    ("name", StringType()),
    ("category", StringType()),
    ("tracked", BooleanType()),
    ("listed_at", TimestampType()),
)

TABLE_SCHEMAS = {
    "price_ticks": PRICE_TICKS,
    "pipeline_runs": PIPELINE_RUNS,
    "run_events": RUN_EVENTS,
    "market_snapshots": MARKET_SNAPSHOTS,
    "assets": ASSETS,
}

# One coin object of a market API response. Keys that are absent parse to
# null like explicit JSON nulls; the normalizer tells them apart by key list.
COIN = _schema(
    ("id", StringType()),
    ("symbol", StringType()),
    ("name", StringType()),
    ("current_price", DoubleType()),
    ("market_cap", DoubleType()),
    ("total_volume", DoubleType()),
    ("price_change_24h", DoubleType()),
    ("price_change_percentage_24h", DoubleType()),
    ("price_change_percentage_1h_in_currency", DoubleType()),
    ("price_change_percentage_7d_in_currency", DoubleType()),
    ("market_cap_rank", IntegerType()),
    ("circulating_supply", DoubleType()),
    ("total_supply", DoubleType()),
    ("max_supply", DoubleType()),
    ("ath", DoubleType()),
    ("atl", DoubleType()),
    ("last_updated", StringType()),
)

PAYLOAD_ELEMENTS = ArrayType(StringType())

ALERT = _schema(
    ("type", StringType()),
    ("severity", StringType()),
    ("message", StringType()),
    ("timestamp", TimestampType()),
)
