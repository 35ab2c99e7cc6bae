"""Shards of equal size by sampled splitters.

Records are ordered by a key. A size-weighted sample of the keys gives the
borders of many ranges of about equal size; each range is sorted on its own.
The exact size before each range then says where the shards begin: a shard
is a stretch of the order with its share of all bytes, and a range that holds
more than fits is subdivided at that point. Only the sample, the ranges'
sizes and the shards' first ranks pass through the driver, and their number
is fixed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tickwise.llm.storage import stored

#: Ranges for each shard, and sampled keys for each range.
RANGES, SAMPLES = 32, 8


def _longs(values: list[int]) -> Column:
    return F.expr(f"array({', '.join(f'{v}L' for v in values)})")


def range_of(key: str, borders: list[int]) -> Column:
    """Number of sorted ``borders`` up to and including ``key``: a binary
    search in as many steps as the number of borders has bits."""
    if not borders:
        return F.lit(0)
    steps = [F.lit(1 << k) for k in reversed(range(len(borders).bit_length()))]

    def step(low: Column, by: Column) -> Column:
        inside = low + by <= len(borders)
        border = F.element_at(_longs(borders), F.least(low + by, F.lit(len(borders))))
        return F.when(inside & (border <= F.col(key)), low + by).otherwise(low)

    return F.aggregate(F.array(*steps), F.lit(0), step)


def sharded(records: DataFrame, shards: int) -> DataFrame:
    """``records`` with the columns ``shard`` (from 0) and ``slot`` (the place
    in the shard, from 0 without gaps).

    ``records`` needs ``key`` (long), by which they are ordered and sampled, a
    ``doc_id`` that breaks ties, and ``size`` (long, above 0). Shards differ in
    size by a record at most. Equal keys are neighbours, so they share a shard
    unless a border parts them. Other columns pass through; an existing
    ``shard`` or ``slot`` is replaced. An empty table gives no rows."""
    records = stored(records.drop("shard", "slot"), "records")
    total = records.agg(F.sum("size")).first()[0] or 1
    ranges = RANGES * shards
    # Uniform numbers made from the record, so that a repeated task draws the same sample.
    uniform = F.pmod(F.xxhash64("key", "doc_id", F.lit("sample")), F.lit(2**40)) / 2.0**40
    drawn = records.where(uniform * total < F.col("size") * float(ranges * SAMPLES)).select("key")
    keys = sorted(row.key for row in drawn.toLocalIterator())
    borders = sorted({keys[k * len(keys) // ranges] for k in range(1, ranges)}) if keys else []

    ranged = records.withColumn("_range", range_of("key", borders))
    sizes = {r["_range"]: r for r in ranged.groupBy("_range").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    bytes_before, rows_before = [0], [0]
    for k in range(len(borders) + 1):
        bytes_before.append(bytes_before[-1] + (sizes[k]["size"] if k in sizes else 0))
        rows_before.append(rows_before[-1] + (sizes[k]["n"] if k in sizes else 0))

    order = Window.partitionBy("_range").orderBy("key", "doc_id")
    before = lambda values: F.element_at(_longs(values), F.col("_range") + 1)
    through = before(bytes_before) + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    middle = through - F.col("size") / 2
    ranked = ranged.select(
        *records.columns,
        F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int").alias("shard"),
        (before(rows_before) + F.row_number().over(order) - 1).alias("_rank"),
    )
    ranked = stored(ranked, "ranked")
    first = ranked.groupBy("shard").agg(F.min("_rank").alias("_first"))
    placed = ranked.join(F.broadcast(first), "shard")
    return placed.select(*records.columns, "shard", (F.col("_rank") - F.col("_first")).alias("slot"))


def document_records(documents: DataFrame) -> DataFrame:
    """Records of ``documents(doc_id, text)``: ``doc_id``, the text's ``size``
    in bytes with those of the id, its checksum ``text_crc32``, and a ``key``
    that keeps equal texts together. A null text is empty."""
    text = F.coalesce("text", F.lit(""))
    crc = F.crc32(text)
    spread = F.xxhash64("doc_id").bitwiseAND(F.lit(2**31 - 1))
    return documents.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        crc.alias("text_crc32"),
        F.shiftleft(crc, 31).bitwiseOR(spread).alias("key"),
    )
