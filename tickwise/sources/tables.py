"""Base-table readers with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.schemas import TABLE_SCHEMAS


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``<root>/<name>.parquet``
    when that exists (a file or folder), else ``<root>/<name>``. The root's own
    file system is asked, so it may be remote."""
    root = root.rstrip("/")
    candidate = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/{name}.parquet")
    fs = candidate.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return f"{root}/{name}.parquet" if fs.exists(candidate) else f"{root}/{name}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read base table ``name`` from ``root`` with its declared schema.

    Parquet filters and column pruning reach the scan because the read is a
    plain ``spark.read.parquet`` with a fixed schema.
    """
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(spark, root, name))


def price_ticks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_ticks")


def pipeline_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pipeline_runs")


def run_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_events")


def market_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "market_snapshots")


def assets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "assets")
