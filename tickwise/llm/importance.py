"""Drawing the documents that resemble a target text collection most.

Features are the runs of one to three words of a text, thrown into ``BUCKETS`` by
their CRC-32. A bucket's gain says how much more common its features are in the
target than in the corpus. Documents are drawn without replacement in
proportion to the product of their features' gains, by adding Gumbel noise that
depends on the document's id alone.

Most words of a text are frequent ones. Their checksums, and those of frequent
pairs, are computed once and broadcast as tables of fixed size. All other words
take the checksum of their bytes, and all other runs are continued from that of
the run before their last word. Either way the checksum is the exact one.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tickwise.llm.storage import stored
from tickwise.llm.terms import Terms, byte_class, terms_of
from tickwise.llm.words import slices

BUCKETS = 10_000
#: Places for frequent words and for frequent pairs, as a power of two.
HEAD_BITS = 17
#: Occurrences within a slice of texts from which on a word or pair may be frequent.
LEAST_IN_SLICE = 4

_WORDS = byte_class((48, 57), (65, 90), (97, 122))
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_FULL = np.uint32(0xFFFFFFFF)
#: Bytes over which checksums are continued by table.
_LONGEST = 64


def _crc_tables() -> tuple[np.ndarray, np.ndarray]:
    """What a byte makes of a checksum, and how each byte of a checksum
    changes when 0 to ``_LONGEST`` bytes follow."""
    one = np.array([zlib.crc32(bytes([k])) ^ zlib.crc32(b"\0") for k in range(256)], np.uint32)
    moved = np.empty((_LONGEST + 1, 4, 256), np.uint32)
    moved[0] = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], np.uint32)
    for k in range(_LONGEST):
        moved[k + 1] = one[moved[k] & 255] ^ (moved[k] >> 8)
    return one, moved


_ONE, _MOVED = _crc_tables()


@dataclass
class Head:
    """Checksums of frequent words of up to eight bytes, and of frequent pairs
    of them, each in the place that its key gives. Where several keys share a
    place it has the most frequent; the others are treated as rare."""

    words: np.ndarray
    word_crc: np.ndarray
    pairs: np.ndarray
    pair_crc: np.ndarray

    def place(self, key: np.ndarray) -> np.ndarray:
        bits = len(self.words).bit_length() - 1
        return (key * _SPREAD >> np.uint64(64 - bits)).astype(np.int64)

    @classmethod
    def of(cls, words: np.ndarray, pairs: np.ndarray) -> Head:
        """From words as packed numbers and pairs of such, most frequent first."""
        size = 1 << HEAD_BITS
        head = cls(*(np.zeros(size, t) for t in (np.uint64, np.uint32) * 2))
        text = lambda word: int(word).to_bytes(8, "big").rstrip(b"\0")
        places, first = np.unique(head.place(words), return_index=True)
        head.words[places] = words[first]
        head.word_crc[places] = [zlib.crc32(text(w)) for w in words[first]]
        known = (head.words[head.place(pairs)] == pairs).all(axis=1)
        pairs = pairs[known]
        keys = head.pair_key(head.place(pairs[:, 0]), head.place(pairs[:, 1]))
        places, first = np.unique(head.place(keys), return_index=True)
        head.pairs[places] = keys[first]
        head.pair_crc[places] = [zlib.crc32(text(a) + b" " + text(b)) for a, b in pairs[first]]
        return head

    def pair_key(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """A number above 0 for two places of words."""
        return (a * len(self.words) + b + 1).astype(np.uint64)


def _continued(crc: np.ndarray, terms: Terms, which: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Checksums ``crc`` of texts that the words ``which`` follow, whose
    checksums are ``own``."""
    length = np.minimum(terms.lengths[which], _LONGEST)
    parts = (_MOVED[length, k, crc >> np.uint32(8 * k) & np.uint32(255)] for k in range(4))
    out = own[which] ^ next(parts) ^ next(parts) ^ next(parts) ^ next(parts)
    for k in np.flatnonzero(terms.lengths[which] > _LONGEST):
        start = terms.starts[which[k]]
        out[k] = zlib.crc32(terms.data[start : start + terms.lengths[which[k]]], int(crc[k]))
    return out


def _spaced(crc: np.ndarray) -> np.ndarray:
    """Checksums after one more space."""
    state = crc ^ _FULL
    return _ONE[(state ^ np.uint32(32)) & np.uint32(255)] ^ (state >> np.uint32(8)) ^ _FULL


def features(terms: Terms, head: Head) -> tuple[np.ndarray, np.ndarray]:
    """Checksum and text of every run of one to three words."""
    n = len(terms.starts)
    key = terms.packed(slice(None))
    place = head.place(key)
    known = (head.words[place] == key) & (terms.lengths <= 8)
    crc = head.word_crc[place]
    rare = np.flatnonzero(~known)
    crc[rare] = 0
    state = np.full(len(rare), _FULL)
    short = np.flatnonzero(terms.lengths[rare] <= _LONGEST)
    at = 0
    while len(short):
        byte = terms.data[terms.starts[rare[short]] + at]
        state[short] = _ONE[(state[short] ^ byte) & np.uint32(255)] ^ (state[short] >> np.uint32(8))
        at += 1
        short = short[terms.lengths[rare[short]] > at]
    crc[rare] = state ^ _FULL
    for k in rare[terms.lengths[rare] > _LONGEST]:
        crc[k] = zlib.crc32(terms.data[terms.starts[k] : terms.starts[k] + terms.lengths[k]])

    second = np.flatnonzero(terms.text[1:] == terms.text[:-1]) + 1
    pair = head.pair_key(place[second - 1], place[second])
    pair_place = head.place(pair)
    frequent = (head.pairs[pair_place] == pair) & known[second - 1] & known[second]
    two = np.zeros(n, np.uint32)
    two[second] = head.pair_crc[pair_place]
    rest = second[~frequent]
    two[rest] = _continued(_spaced(crc[rest - 1]), terms, rest, crc)

    third = second[terms.text[second] == terms.text[np.maximum(second - 2, 0)]]
    third = third[third >= 2]
    three = _continued(_spaced(two[third - 1]), terms, third, crc)
    return np.concatenate([crc, two[second], three]), np.concatenate([terms.text, terms.text[second], terms.text[third]])


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words, and pairs of them, that occur several times in a slice."""
    for batch in batches:
        for texts in slices(batch.column(0)):
            terms = terms_of(texts, _WORDS)
            key = terms.packed(slice(None))
            known, number, counts = np.unique(key, return_inverse=True, return_counts=True)
            often = (counts[number] >= LEAST_IN_SLICE) & (terms.lengths <= 8)
            both = often[1:] & often[:-1] & (terms.text[1:] == terms.text[:-1])
            pairs, times = np.unique(number[:-1][both] * len(known) + number[1:][both], return_counts=True)
            pairs, times = pairs[times >= LEAST_IN_SLICE], times[times >= LEAST_IN_SLICE]
            words = np.unique(number[often])
            a = np.concatenate([known[words], known[pairs // len(known)]]) if len(known) else known
            b = np.concatenate([np.zeros(len(words), np.uint64), known[pairs % len(known)]]) if len(known) else known
            n = np.concatenate([counts[words], times]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), pa.array(n)], ["a", "b", "n"])


def frequent_head(documents: DataFrame) -> Head:
    """The frequent words and pairs of all documents. Their number is bounded
    by the size of the tables, and results do not depend on them."""
    counts = documents.select("text").mapInArrow(_frequent, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
    counts = stored(counts, "frequent")
    most = 1 << HEAD_BITS - 1
    found = []
    for which in ("b = 0", "b <> 0"):
        rows = counts.where(which).orderBy(F.desc("n"), "a", "b").limit(most).select("a", "b").toPandas()
        found.append(rows.to_numpy(np.int64).view(np.uint64))
    return Head.of(found[0][:, 0], found[1])


def _with_features(spark: SparkSession, head: Head) -> Callable[[pa.Array], Iterator]:
    """Function giving, for each slice of a column of texts, its first row,
    its number of texts, the text of each word, and the features."""
    shared = spark.sparkContext.broadcast(head)

    def of(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
        for texts in slices(column):
            terms = terms_of(texts, _WORDS)
            crc, text = features(terms, shared.value)
            yield texts.row, len(texts), terms.text, crc % np.uint32(BUCKETS), text

    return of


def bucket_totals(documents: DataFrame, head: Head) -> np.ndarray:
    """Number of features in each bucket over all documents."""
    of = _with_features(documents.sparkSession, head)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for *_, bucket, _ in of(batch.column(0)):
                total += np.bincount(bucket, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    totals = np.zeros(BUCKETS, np.int64)
    parts = documents.select("text").mapInArrow(count, "bucket long, n long")
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more common each bucket is in
    the target, rounded down; every bucket counts one feature more."""
    s_all, t_all = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratio = lambda s, t: (t + 1.0) * s_all / ((s + 1.0) * t_all)
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _weighed(documents: DataFrame, head: Head, gains: np.ndarray) -> DataFrame:
    of = _with_features(documents.sparkSession, head)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, n, words, bucket, text in of(batch.column(1)):
                # Sums of whole numbers, exact in doubles.
                weight = np.bincount(text, gains[bucket], minlength=n).astype(np.int64)
                counts = (np.bincount(x, minlength=n) for x in (words, text))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, n), *map(pa.array, counts), pa.array(weight)], ["doc_id", "n_words", "n_features", "weight"]
                )

    return documents.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def _ranked(rows: DataFrame, order: list) -> DataFrame:
    """``rows`` with their ``rank`` in ``order``, from 1. Each task ranks a range,
    and the ranges' sizes say where each begins."""
    ranges = stored(rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "ranges")
    sizes = sorted((r["_part"], r["count"]) for r in ranges.groupBy("_part").count().collect())
    before, begins = 0, []
    for part, size in sizes:
        begins.append((part, before))
        before += size
    begins = rows.sparkSession.createDataFrame(begins, "_part int, _before long")
    place = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return ranges.withColumn("rank", place).join(F.broadcast(begins), "_part").select(*rows.columns, (F.col("rank") + F.col("_before")).alias("rank"))


def resampled(documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draws ``percent`` of ``documents(doc_id, text)`` that resemble ``target(text)``.

    Returns ``doc_id, n_features, weight, score, rank`` for every document: the
    number of its features, the sum of their gains, the same with noise, and
    its place among those drawn, from 1; null if it is not drawn. Only
    documents of ``least_words`` words and more can be.

    A null text is empty: no features, weight 0. Texts may be of any length.
    Equal scores rank by doc_id, equal rows in any order. A row without doc_id
    has no score and is not drawn. Other columns are ignored; an empty table
    gives no rows, and an empty target makes all frequent features count
    against a document."""
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    head = frequent_head(documents)
    gains = bucket_gains(bucket_totals(documents, head), bucket_totals(target.select("text"), head))
    first = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8)
    uniform = (F.conv(first, 16, 10).cast("double") + 0.5) / 2.0**32
    noise = F.floor(-1000 * F.ln(-F.ln(uniform)))
    can = F.col("doc_id").isNotNull() & (F.col("n_words") >= least_words)
    scored = stored(_weighed(documents, head, gains).withColumns({"score": F.col("weight") + noise, "can": can}), "scored")
    drawn = scored.where("can").count() * percent // 100
    ranked = _ranked(scored, [F.desc("can"), F.desc("score"), F.asc("doc_id")])
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
