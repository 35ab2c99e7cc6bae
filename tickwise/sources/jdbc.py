"""Relational warehouse access over JDBC.

Reads split on a numeric or date/time column so that each task fetches one
range with its own connection; writes go out in batches (100 rows per
``INSERT`` batch by default, as the warehouse loader sends them) from as
many tasks as the DataFrame has partitions, capped by ``max_connections``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_options(url: str, table: str, partition_column: str | None = None, lower=None, upper=None,
                 partitions: int = 8, fetch_size: int = 1000, properties: dict | None = None) -> dict:
    """Options of a partitioned JDBC read of ``table`` (or ``(query) AS t``)."""
    opts = {"url": url, "dbtable": table, "fetchsize": str(fetch_size), **(properties or {})}
    if partition_column is not None:
        opts.update(
            partitionColumn=partition_column,
            lowerBound=str(lower),
            upperBound=str(upper),
            numPartitions=str(partitions),
        )
    return opts


def jdbc_read(spark: SparkSession, url: str, table: str, **kwargs) -> DataFrame:
    """Read a table or query result; see ``read_options``."""
    return spark.read.format("jdbc").options(**read_options(url, table, **kwargs)).load()


def write_options(url: str, table: str, batch_size: int = 100, properties: dict | None = None) -> dict:
    return {"url": url, "dbtable": table, "batchsize": str(batch_size), **(properties or {})}


def jdbc_write(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 100,
               max_connections: int = 10, properties: dict | None = None) -> None:
    """Write ``df`` in ``batch_size``-row batches over at most
    ``max_connections`` concurrent connections."""
    out = df.coalesce(max_connections) if df.rdd.getNumPartitions() > max_connections else df
    out.write.format("jdbc").options(**write_options(url, table, batch_size, properties)).mode(mode).save()
