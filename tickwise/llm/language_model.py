"""Stupid-backoff language model scores from n-gram counts of the corpus.

The documents are stored as blocks of many texts, in buckets, so that the answers
come to the blocks and no block is moved. A block lists each word, pair
and triple that it holds once, with its number, and deals them out by ranges of
their hash. A range has them from all blocks, adds them up and answers every
block in the order in which it asked. So no n-gram is sent per document, and
a frequent one is as cheap as a rare one. Each document is scored by the
counts of all others, so that rare text scores low even though the model has
seen it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tickwise.llm.storage import stored_in_buckets
from tickwise.llm.words import Words, sequence_hashes, slices, words_of

#: A block ends with the text that reaches so many words.
BLOCK = 3 << 19
#: Words, pairs and triples per range, on average and before equal ones of a block are one.
RANGE = 1 << 22
#: Factor for each word of context that is left out.
BACKOFF = 0.4


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed by place value, as most have few bytes."""
    places = numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T
    return len(numbers).to_bytes(8, "little") + pa.compress(places.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    places = np.frombuffer(pa.decompress(data[8:], 8 * n, codec="zstd"), np.uint8).reshape(8, n)
    return np.ascontiguousarray(places.T).view(np.uint64).ravel()


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Texts as numbers of words, the most frequent word of the block first."""
    ids, lengths, hashes = [], [], []

    def out() -> pa.RecordBatch:
        doc_ids, words = pa.concat_arrays(ids), np.concatenate(hashes)
        known, number, counts = np.unique(words, return_inverse=True, return_counts=True)
        rank = np.empty(len(known), np.int64)
        rank[np.argsort(-counts, kind="stable")] = np.arange(len(known))
        parts = np.concatenate(lengths), np.diff(known, prepend=np.uint64(0)), counts, rank[number]
        columns = [pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids), pa.array([len(words)], pa.int64())]
        for found in (ids, lengths, hashes):
            found.clear()
        return pa.RecordBatch.from_arrays(
            [*columns, *(pa.array([_packed(p)], pa.binary()) for p in parts)],
            ["doc_ids", "n_words", "lengths", "known", "counts", "ranks"],
        )

    for batch in batches:
        for texts in slices(batch.column(1)):
            words = words_of(texts)
            ids.append(batch.column(0).slice(texts.row, len(texts)))
            lengths.append(np.diff(words.first))
            hashes.append(words.hashes)
            if sum(map(len, hashes)) >= size:
                yield out()
    if ids:
        yield out()


def _words(lengths: bytes, known: bytes, counts: bytes, ranks: bytes) -> Words:
    """The words of a block, without their places in the texts."""
    by_rank = np.cumsum(_unpacked(known))[np.argsort(-_unpacked(counts).astype(np.int64), kind="stable")]
    lengths, nowhere = _unpacked(lengths).astype(np.int64), np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(lengths)), lengths)
    return Words(by_rank[_unpacked(ranks).astype(np.int64)], text, nowhere, nowhere, np.append(0, np.cumsum(lengths)))


def _starts(ranges: int) -> np.ndarray:
    """The lowest hash of each range."""
    return np.arange(ranges, dtype=np.uint64) * np.uint64((2**64 - 1) // ranges)


def _questions(batches: Iterator[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
    """For each block and each range in which it has any, the n-grams that the block holds."""
    starts = _starts(ranges)
    for batch in batches:
        for block, *parts in zip(*(c.to_pylist() for c in batch.columns)):
            words = _words(*parts)
            keys = np.concatenate([words.hashes, sequence_hashes(words, 2)[0], sequence_hashes(words, 3)[0]])
            keys, counts = np.unique(keys, return_counts=True)
            to = np.append(np.searchsorted(keys, starts), len(keys))
            held = np.flatnonzero(np.diff(to))
            steps = [_packed(np.diff(keys[to[r] : to[r + 1]], prepend=starts[r])) for r in held]
            numbers = [_packed(counts[to[r] : to[r + 1]]) for r in held]
            yield pa.RecordBatch.from_arrays(
                [pa.array(held, pa.int32()), pa.array([block] * len(held), pa.int64()), pa.array(steps, pa.binary()), pa.array(numbers, pa.binary())],
                ["range", "block", "steps", "counts"],
            )


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key's place among the distinct ones in order, and how often each of
    these occurs; with less memory than ``np.unique`` takes for it."""
    order = np.argsort(keys)
    keys = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    del keys
    number = np.empty(len(order), np.int32)
    number[order] = np.cumsum(new, dtype=np.int32) - 1
    return number, np.diff(np.append(np.flatnonzero(new), len(new)))


def _answers(questions: pa.Table, ranges: int) -> pa.Table:
    """How often the other blocks hold each n-gram of a block."""
    start = _starts(ranges)[questions["range"][0].as_py()]
    keys = [start + np.cumsum(_unpacked(q.as_py())) for q in questions["steps"]]
    to = np.cumsum([len(k) for k in keys])[:-1]
    counts = np.concatenate([_unpacked(q.as_py()) for q in questions["counts"]]).astype(np.int64)
    number, holders = _numbered(np.concatenate(keys))
    totals = np.zeros(len(holders), np.int64)
    np.add.at(totals, number, counts)
    others = [_packed(o) for o in np.split(totals[number] - counts, to)]
    return pa.table({"block": questions["block"], "range": questions["range"], "others": pa.array(others, pa.binary())})


def _elsewhere(text: np.ndarray, number: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """How often other texts hold each n-gram."""
    same, own = _numbered(text * len(totals) + number)
    return totals[number] - own[same]


def _scores(block: pa.Table, answers: pa.Table, total: int) -> pa.Table:
    words = _words(*(block[name][0].as_py() for name in ("lengths", "known", "counts", "ranks")))
    (pairs, first), (triples, before) = sequence_hashes(words, 2), sequence_hashes(words, 3)
    number, counts = _numbered(np.concatenate([words.hashes, pairs, triples]))
    answers = answers.sort_by("range")
    totals = counts + np.concatenate([counts[:0], *(_unpacked(a.as_py()).astype(np.int64) for a in answers["others"])])
    word, pair, triple = np.split(number, [len(words.hashes), len(words.hashes) + len(pairs)])

    text = words.text[first]
    others = _elsewhere(text, pair, totals)
    known = np.log(np.maximum(others, 1)) - np.log(totals[word[first]])
    scores = np.where(others > 0, known, np.log(totals[word[first + 1]]) + np.log(BACKOFF / total))
    # The pair that a triple ends with follows the one that it begins with.
    last = np.searchsorted(first, before) + 1
    of_triple = _elsewhere(words.text[before], triple, totals)
    known = np.log(np.maximum(of_triple, 1)) - np.log(totals[pair[last - 1]])
    scores[last] = np.where(of_triple > 0, known, np.log(BACKOFF) + scores[last])

    texts = len(words.first) - 1
    return pa.table(
        {
            "doc_id": block["doc_ids"].combine_chunks().flatten(),
            "pairs": np.bincount(text, minlength=texts),
            "backed_off": np.bincount(text[others == 0], minlength=texts),
            "log_score": np.bincount(text, scores, minlength=texts),
        }
    )


def backoff_scores(documents: DataFrame) -> DataFrame:
    """Mean log score of the words of each of ``documents(doc_id, text)``,
    given the two words before.

    A word ``c`` after ``a b`` scores ``count(a b c) / count(a b)`` if other
    documents hold these three, with their count of them. Else it scores
    ``BACKOFF`` times its score after ``b`` alone: ``count(b c) / count(b)`` if
    other documents hold the pair, else ``BACKOFF * count(c) / words``. The
    second word of a text has only one before it.
    Returns ``doc_id, pairs, backed_off, log_score``: the number of pairs, of
    those that no other document holds, and the mean natural logarithm. A text
    with fewer than two words has none, and a null score. Rows that share a
    doc_id have one mean, and so do rows without one. Other columns are
    ignored."""
    size = BLOCK
    blocks = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _blocks(batches, size),
        "doc_ids array<long>, n_words long, lengths binary, known binary, counts binary, ranks binary",
    )
    blocks = stored_in_buckets(blocks.withColumn("block", F.monotonically_increasing_id()), "blocks", "block")
    total = blocks.agg(F.sum("n_words")).first()[0] or 1
    ranges = -(-3 * total // RANGE)

    questions = blocks.select("block", "lengths", "known", "counts", "ranks").mapInArrow(
        lambda batches: _questions(batches, ranges), "range int, block long, steps binary, counts binary"
    )
    answers = questions.groupBy("range").applyInArrow(
        lambda table: _answers(table, ranges), "block long, range int, others binary"
    )
    scores = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        lambda block, found: _scores(block, found, total), "doc_id long, pairs long, backed_off long, log_score double"
    )
    return scores.groupBy("doc_id").agg(
        F.sum("pairs").alias("pairs"),
        F.sum("backed_off").alias("backed_off"),
        F.expr("sum(log_score) / nullif(sum(pairs), 0)").alias("log_score"),
    )
