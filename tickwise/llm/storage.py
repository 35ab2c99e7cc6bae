"""Intermediate tables in the shared folder of the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.plans.warehouse import new_root


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read
    back. Later steps start from the files, so a lost executor costs a read
    instead of a recomputation, and the plan stays short."""
    spark = df.sparkSession
    path = new_root(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_in_buckets(df: DataFrame, purpose: str, column: str) -> DataFrame:
    """Like ``stored``, with the rows dealt to buckets by ``column``, so that
    grouping by it reads them where they are instead of shuffling them. Spark
    keeps buckets for tables of its catalog only; the name goes again once the
    table is found, the files stay."""
    spark = df.sparkSession
    path = new_root(spark, purpose)
    name = path.rsplit("/", 1)[-1].replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, column).saveAsTable(name, format="parquet", path=path)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def read_corpus(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Text table ``table`` below ``root``; any file system Spark reads."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")
