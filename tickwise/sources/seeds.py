"""Seed files: CSV exports of the base tables, loaded with declared types.

Seeds declare numbers as decimals with 18 fraction digits; they are read as
such and cast to the stored table's types, and columns a seed lacks are
filled with typed nulls. Parsing is strict (``FAILFAST``): a malformed record
fails the load instead of turning into nulls. Fields follow RFC 4180: quotes
are doubled inside quoted fields, quoted fields may span lines, a quoted
empty field is an empty string and an unquoted empty field is null; white
space is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from tickwise.schemas import PIPELINE_RUNS, PRICE_TICKS

NUMERIC = DecimalType(38, 18)

# Column types as the price seed declares them.
PRICE_SEED = StructType(
    [
        StructField("id", StringType()),
        StructField("symbol", StringType()),
        StructField("name", StringType()),
        StructField("current_price", NUMERIC),
        StructField("market_cap", NUMERIC),
        StructField("total_volume", NUMERIC),
        StructField("price_change_24h", NUMERIC),
        StructField("price_change_percentage_24h", NUMERIC),
        StructField("market_cap_rank", IntegerType()),
        StructField("extracted_at", TimestampType()),
        StructField("created_at", TimestampType()),
    ]
)

# Column types as the run seed declares them.
RUN_SEED = StructType(
    [
        StructField("id", StringType()),
        StructField("run_id", StringType()),
        StructField("stage", StringType()),
        StructField("status", StringType()),
        StructField("records_processed", LongType()),
        StructField("error_message", StringType()),
        StructField("started_at", TimestampType()),
        StructField("completed_at", TimestampType()),
    ]
)

# A quoted empty field is read as this marker and turned into '' afterwards;
# Spark would otherwise read it like an unquoted empty field, as null.
EMPTY_MARK = "\u0000empty\u0000"

CSV_OPTIONS = {
    "header": "true",
    "mode": "FAILFAST",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": EMPTY_MARK,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "enforceSchema": "false",
}


def read_seed(spark: SparkSession, path: str, seed_schema: StructType, table_schema: StructType) -> DataFrame:
    """Read a seed CSV with its declared schema and conform it to the table."""
    seed = spark.read.options(**CSV_OPTIONS).schema(seed_schema).csv(path)
    types = {f.name: f.dataType for f in seed_schema.fields}

    def column(name: str):
        if name not in types:
            return F.lit(None)
        if isinstance(types[name], StringType):
            return F.when(F.col(name) == EMPTY_MARK, F.lit("")).otherwise(F.col(name))
        return F.col(name)

    return seed.select(*[column(f.name).cast(f.dataType).alias(f.name) for f in table_schema.fields])


def read_price_seed(spark: SparkSession, path: str) -> DataFrame:
    """The price seed as the raw price table (19 columns)."""
    return read_seed(spark, path, PRICE_SEED, PRICE_TICKS)


def read_run_seed(spark: SparkSession, path: str) -> DataFrame:
    """The run seed as the stored run log."""
    return read_seed(spark, path, RUN_SEED, PIPELINE_RUNS)
