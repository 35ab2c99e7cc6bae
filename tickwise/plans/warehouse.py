"""Stored tables: versioned Parquet folders published by marker files.

A model is written in full to a fresh version folder; only after the write
has committed is the version published, by creating an empty marker file
whose name sorts after all earlier markers. Readers take the newest marker,
so they see either the previous complete version or the new one, never a
half-written table. The marker holds the table's schema, so that a version
without rows reads like any other. Superseded versions are left in place for readers that
are still scanning them; their retention is a storage-lifecycle decision.

The warehouse root defaults to a ``tickwise`` folder in the cluster's shared
``spark.checkpoint.dir``. A local session without that setting gets a fresh
temporary folder; a cluster session without it is an error, because
machine-local folders are not shared between executors.
"""

from __future__ import annotations

import json
import tempfile
import time
import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MARKER = "_published-"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a new temporary folder
    only for a local session that has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickwise-"))
    return sc.getCheckpointDir()


def new_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one job run under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/tickwise/{purpose}-{uuid.uuid4().hex[:12]}"


def job_root(spark: SparkSession, purpose: str) -> str:
    """Where a job keeps its models: ``<tickwise.warehouse>/<purpose>`` if the
    session names a warehouse, so that the next run replaces them and other
    jobs find them; else a fresh folder."""
    warehouse = spark.conf.get("tickwise.warehouse", None)
    return f"{warehouse.rstrip('/')}/{purpose}" if warehouse else new_root(spark, purpose)


def store_of(spark: SparkSession, root: str) -> str:
    """The one folder for all that is derived from the tables under ``root``:
    appended rows, the run log, staged tables and marts. With a warehouse it is
    the same on every run, so that each job finds what the others stored;
    else it is a fresh one."""
    source = root.rstrip("/")
    return job_root(spark, f"{source.rsplit('/', 1)[-1]}-{zlib.crc32(source.encode()):08x}")


def name_table(spark: SparkSession, root: str, table: str, namespace: str) -> str:
    """Make the current version of ``table`` known to Spark's catalog as
    ``<namespace>.<table>``, for SQL from any session of the catalog. A later
    call moves the name to the then current version in one step."""
    name = f"{namespace}.{table}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{root}/catalog'")
    path = current_version(spark, root, table)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    else:
        schema = read_marker(spark, f"{root}/{table}/{current_marker(spark, root, table)}")
        spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
    return name


def write_marker(spark: SparkSession, path: str, schema: StructType) -> None:
    """A new marker file at ``path`` that holds ``schema``."""
    fs, jpath = _hadoop_fs(spark, path)
    stream = fs.create(jpath, False)
    try:
        stream.write(bytearray(schema.json().encode()))
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> StructType | None:
    """The schema in the marker file at ``path``, if it has one."""
    fs, jpath = _hadoop_fs(spark, path)
    stream = fs.open(jpath)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return StructType.fromJson(json.loads(text)) if text else None


def _publish(spark: SparkSession, table_dir: str, version: str, schema: StructType, stamp: int | None) -> None:
    """Publish ``version`` by a marker whose name sorts by ``stamp``
    (microseconds, by default now). Nothing is renamed or deleted, so a reader
    never finds the table without a current version."""
    stamp = stamp or time.time_ns() // 1000
    write_marker(spark, f"{table_dir}/{MARKER}{stamp:020d}-{version}", schema)


def current_marker(spark: SparkSession, root: str, table: str) -> str | None:
    """Name of the marker of the table's current version, if there is one."""
    table_dir = f"{root}/{table}"
    fs, jpath = _hadoop_fs(spark, table_dir)
    if not fs.exists(jpath):
        return None
    names = [st.getPath().getName() for st in fs.listStatus(jpath)]
    return max((n for n in names if n.startswith(MARKER)), default=None)


def current_version(spark: SparkSession, root: str, table: str) -> str | None:
    """Folder of the table's current version, or None if it was never written."""
    marker = current_marker(spark, root, table)
    return marker and f"{root}/{table}/{marker[len(MARKER) + 21 :]}"


def replace_table(
    df: DataFrame,
    root: str,
    table: str,
    partition_by: list[str] | None = None,
    sort_within: list[str] | None = None,
    stamp: int | None = None,
) -> str:
    """Write ``df`` as the new full version of ``table`` and publish it.

    ``partition_by`` lays files out by those columns (for example a date, so
    time-bounded reads prune folders); ``sort_within`` clusters rows inside
    each file so Parquet min/max statistics skip row groups. ``stamp`` orders
    versions that are written at the same time: the newest counts."""
    spark = df.sparkSession
    version = f"v-{uuid.uuid4().hex}"
    path = f"{root}/{table}/{version}"
    # Rows of one partition value meet in one task, unless there are many of them.
    out = df.hint("rebalance", *partition_by) if partition_by else df
    order = [*(partition_by or []), *(sort_within or [])]
    if order:
        # Partition columns lead, so each task writes one file per partition
        # value and the writer adds no sort of its own that would undo the
        # clustering.
        out = out.sortWithinPartitions(*order)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    _publish(spark, f"{root}/{table}", version, df.schema, stamp)
    return path


def append_table(df: DataFrame, root: str, table: str, partition_by: list[str] | None = None) -> None:
    """Append ``df`` to an append-only table (no versions; every file counts)."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    df.write.mode("append").partitionBy(*(partition_by or [])).parquet(f"{root}/{table}/data")


def read_table(spark: SparkSession, root: str, table: str, schema=None) -> DataFrame | None:
    """Current version of a replaced table, or the data of an append-only
    table; None when neither exists."""
    marker, path = current_marker(spark, root, table), current_version(spark, root, table)
    if marker is not None:
        schema = schema or read_marker(spark, f"{root}/{table}/{marker}")
    else:
        fs, jpath = _hadoop_fs(spark, f"{root}/{table}/data")
        if not fs.exists(jpath):
            return None
        path = f"{root}/{table}/data"
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
