"""Benchmark passages in a corpus, found within an edit budget.

An item may differ from its copy in a document by some words changed, added
or left out. Cut into one piece more than that budget, at least one piece
must be intact wherever the item occurs, so exact hits of the pieces' opening
words give every place worth looking at. There Myers' bit-parallel algorithm
computes the true edit distance, with words as its letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tickwise.llm.words import sequence_hashes, slices, words_of

#: One word in so many may differ.
WORDS_PER_ERROR = 8
#: Opening words of a piece that are looked up; no piece is shorter.
OPENING = 4
#: Characters of benchmark text that one pass over the documents searches for.
BLOCK_CHARS = 16_000_000
_PRESENT = 1 << 22


@dataclass
class Items:
    """Benchmark items prepared for a search."""

    ids: list = field(default_factory=list)
    #: Bit masks of each item's words, by word hash.
    masks: list[dict[int, int]] = field(default_factory=list)
    lengths: list[int] = field(default_factory=list)
    #: Items and offsets of the pieces that open with a hash.
    pieces: dict[int, list[tuple[int, int]]] = field(default_factory=dict)
    #: Items too short to be cut, by their words; only a whole text matches.
    short: dict[bytes, list[int]] = field(default_factory=dict)


def prepare(ids: list, texts: list[str | None]) -> Items:
    """Pieces and masks of a block of items. Items without words match nothing."""
    items = Items()
    for part in slices(pa.array(texts, pa.string())):
        words = words_of(part)
        for t, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
            own, k, n = words.hashes[a:b], len(items.ids), int(b - a)
            if not n:
                continue
            items.ids.append(ids[part.row + t])
            items.lengths.append(n)
            masks: dict[int, int] = {}
            for i, h in enumerate(own.tolist()):
                masks[h] = masks.get(h, 0) | 1 << i
            items.masks.append(masks)
            if n < OPENING:
                items.short.setdefault(own.tobytes(), []).append(k)
                continue
            pieces = n // WORDS_PER_ERROR + 1
            words_alone = type(words)(own, np.zeros(n, np.int64), own, own, np.array([0, n]))
            opening, _ = sequence_hashes(words_alone, OPENING)
            for p in range(pieces):
                items.pieces.setdefault(int(opening[p * n // pieces]), []).append((k, p * n // pieces))
    return items


def best_match(masks: dict[int, int], length: int, words: list[int]) -> tuple[int, int]:
    """Least edit distance between the pattern and any run of ``words``, and
    the number of words up to the end of the first such run."""
    all_bits, top = (1 << length) - 1, 1 << (length - 1)
    up, down, distance = all_bits, 0, length
    best = (length, 0)
    for at, word in enumerate(words, 1):
        equal = masks.get(word, 0)
        vertical = equal | down
        horizontal = (((equal & up) + up) ^ up) | equal
        more = down | (all_bits & ~(horizontal | up))
        less = up & horizontal
        if more & top:
            distance += 1
        elif less & top:
            distance -= 1
        more, less = more << 1, less << 1
        up = (less | ~(vertical | more)) & all_bits
        down = more & vertical & all_bits
        if distance < best[0]:
            best = (distance, at)
    return best


_MATCH = "doc_id long, item_id long, distance int, end_word long, item_words long, text_words long"


def _search(batches: Iterator[pa.RecordBatch], items: Items) -> Iterator[pa.RecordBatch]:
    openings = np.array(list(items.pieces), np.uint64)
    present = np.zeros(_PRESENT, bool)
    present[openings & np.uint64(_PRESENT - 1)] = True
    for batch in batches:
        found: dict[tuple, tuple[int, int]] = {}
        text_words: list[int] = []
        for texts in slices(batch.column(1)):
            words = words_of(texts)
            tried = set()
            hashes, at = sequence_hashes(words, OPENING)
            maybe = np.flatnonzero(present[hashes & np.uint64(_PRESENT - 1)])
            for h, i in zip(hashes[maybe].tolist(), at[maybe].tolist()):
                for item, offset in items.pieces.get(h, ()):
                    if (item, i - offset) in tried:
                        continue
                    tried.add((item, i - offset))
                    t, n = int(words.text[i]), items.lengths[item]
                    budget = n // WORDS_PER_ERROR
                    first = max(int(words.first[t]), i - offset - budget)
                    last = min(int(words.first[t + 1]), i - offset + n + budget)
                    distance, end = best_match(items.masks[item], n, words.hashes[first:last].tolist())
                    if distance <= budget:
                        key, match = (texts.row + t, item), (distance, first + end - int(words.first[t]))
                        found[key] = min(found.get(key, match), match)
            counts = np.diff(words.first)
            text_words += counts.tolist()
            if items.short:
                for t in np.flatnonzero((counts > 0) & (counts < OPENING)):
                    own = words.hashes[words.first[t] : words.first[t + 1]].tobytes()
                    found |= {(texts.row + int(t), k): (0, int(counts[t])) for k in items.short.get(own, ())}
        rows = pa.array([r for r, _ in found], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0).take(rows),
                pa.array([items.ids[k] for _, k in found], pa.int64()),
                pa.array([d for d, _ in found.values()], pa.int32()),
                pa.array([e for _, e in found.values()], pa.int64()),
                pa.array([items.lengths[k] for _, k in found], pa.int64()),
                pa.array([text_words[r] for r, _ in found], pa.int64()),
            ],
            ["doc_id", "item_id", "distance", "end_word", "item_words", "text_words"],
        )


def benchmark_matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that occur in ``documents(doc_id, text)``.

    Returns ``doc_id, item_id, distance, end_word, item_words, text_words`` for
    each document and each item of ``benchmark(item_id, text)`` within the budget of one word in
    ``WORDS_PER_ERROR``: the least word edit distance and the number of words
    of the document up to the end of the closest occurrence, and the words of
    item and document. Items of fewer words than that must occur unchanged, and
    those of fewer than ``OPENING`` match only texts that consist of them alone;
    items and documents without words match nothing. Repeated rows give repeated matches;
    null ids stay null. Other columns are ignored.

    The items are a query set: they go to the workers in blocks of bounded
    size, and each block is searched for in all documents in one pass."""
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    benchmark = benchmark.select(F.col("item_id").cast("long"), "text")
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    matches = None
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        items = spark.sparkContext.broadcast(prepare(rows.column(0).to_pylist(), rows.column(1).to_pylist()))
        part = documents.mapInArrow(lambda batches, items=items: _search(batches, items.value), _MATCH)
        matches = part if matches is None else matches.unionByName(part)
    return matches
