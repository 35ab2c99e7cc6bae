"""Quality classifier: an additive model with pairwise interactions.

A score is the sum of one table look-up per text feature and per chosen pair
of features. The tables are learned by cyclic boosting: round after round,
each feature in turn (later each pair) gets a shallow tree on the current
residuals, whose leaves are added to its table at a small rate. Scoring adds
table entries for whole columns at a time, and each entry can be read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tickwise.llm.words import Texts, sequence_hashes, slices, words_of

#: Labelled documents that a fit uses at most: those with the least hashes of their ids.
SAMPLE = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, PAIR_ROUNDS, RATE, LEAF = 150, 60, 0.15, 5.0

FEATURES = [
    "log_words",
    "mean_word_length",
    "long_words",
    "letters",
    "upper_case",
    "digits",
    "punctuation",
    "other_symbols",
    "words_with_symbols",
    "line_length",
    "distinct_words",
    "repeated_neighbours",
    "distinct_triples",
    "one_character_words",
]

_KIND = np.zeros(256, np.uint8)  # 0 other, then:
_LETTER, _UPPER, _DIGIT, _STOP, _SYMBOL, _SPACE = range(1, 7)
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[128:] = _LETTER, _UPPER, _DIGIT, _LETTER
_KIND[[9, 10, 11, 12, 13, 32]] = _SPACE
_KIND[list(b".,;:'\"()-?")] = _STOP
_KIND[list(b"!#$%&*+/<=>@[\\]^_`{|}~")] = _SYMBOL


def _distinct(hashes: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Number of distinct hashes of each text."""
    order = np.lexsort((hashes, text))
    h, t = hashes[order], text[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (t[1:] != t[:-1])
    return np.bincount(t[new], minlength=texts)


def features(texts: Texts) -> np.ndarray:
    """One row of ``FEATURES`` per text; all 0 for a text without words."""
    n = len(texts)
    sizes = np.diff(texts.offsets)
    owner = np.repeat(np.arange(n), sizes)
    kinds = np.bincount(owner * 8 + _KIND[texts.data], minlength=8 * n).reshape(n, 8)
    lines = np.bincount(owner[texts.data == 10], minlength=n) + 1
    words = words_of(texts)
    count = np.diff(words.first)
    per_word, per_char = np.maximum(count, 1), np.maximum(sizes - kinds[:, _SPACE], 1)
    share = lambda flags: np.bincount(words.text[flags], minlength=n) / per_word
    length = words.ends - words.starts
    marked = np.concatenate([[0], np.cumsum(_KIND[texts.data] == _SYMBOL)])
    same = np.zeros(len(count) and len(words.text), bool)
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (words.text[1:] == words.text[:-1])
    triples, at = sequence_hashes(words, 3)
    out = np.stack(
        [
            np.log1p(count),
            per_char / per_word,
            share(length > 12),
            (kinds[:, _LETTER] + kinds[:, _UPPER]) / per_char,
            kinds[:, _UPPER] / per_char,
            kinds[:, _DIGIT] / per_char,
            kinds[:, _STOP] / per_char,
            (kinds[:, _SYMBOL] + kinds[:, 0]) / per_char,
            share(marked[words.ends] > marked[words.starts]),
            np.log1p(count / lines),
            _distinct(words.hashes, words.text, n) / per_word,
            share(same),
            (_distinct(triples, words.text[at], n) + 1) / np.maximum(count - 1, 1),
            share(length == 1),
        ],
        axis=1,
    )
    out[count == 0] = 0
    return out


@dataclass
class QualityModel:
    """Bin borders of the features, their tables, and those of the pairs."""

    intercept: float
    borders: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_borders: list[np.ndarray]
    pair_tables: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(x), self.intercept)
        for k, (borders, table) in enumerate(zip(self.borders, self.tables)):
            total += table[np.searchsorted(borders, x[:, k])]
        coarse = [np.searchsorted(b, x[:, k]) for k, b in enumerate(self.pair_borders)]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[coarse[a] * PAIR_BINS + coarse[b]]
        return 1 / (1 + np.exp(-total))


def _leaves(weight: np.ndarray, gradient: np.ndarray, depth: int) -> np.ndarray:
    """Values of a tree over ordered bins: up to ``depth`` levels of the best
    cuts, each leaf with its Newton step."""
    step = gradient.sum() / (weight.sum() + LEAF)
    if depth and len(weight) > 1:
        w, g = np.cumsum(weight), np.cumsum(gradient)
        left, right = g[:-1] ** 2 / (w[:-1] + LEAF), (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + LEAF)
        cut = int(np.argmax(left + right)) + 1
        if (left + right)[cut - 1] > gradient.sum() * step + 1e-9:
            halves = (slice(0, cut), slice(cut, None))
            return np.concatenate([_leaves(weight[h], gradient[h], depth - 1) for h in halves])
    return np.full(len(weight), step)


def _square_leaves(weight: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    """Values of a tree that cuts a square of bins once along each side."""
    w, g = (np.pad(x.reshape(PAIR_BINS, PAIR_BINS).cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (weight, gradient))
    best, out = -1.0, None
    for i in range(1, PAIR_BINS):
        for j in range(1, PAIR_BINS):
            corners = [(0, i, 0, j), (0, i, j, PAIR_BINS), (i, PAIR_BINS, 0, j), (i, PAIR_BINS, j, PAIR_BINS)]
            sums = [[x[b, d] - x[a, d] - x[b, c] + x[a, c] for x in (w, g)] for a, b, c, d in corners]
            gain = sum(q * q / (p + LEAF) for p, q in sums)
            if gain > best:
                best, out = gain, np.zeros((PAIR_BINS, PAIR_BINS))
                for (a, b, c, d), (p, q) in zip(corners, sums):
                    out[a:b, c:d] = q / (p + LEAF)
    return out.reshape(-1)


def _borders(x: np.ndarray, bins: int) -> list[np.ndarray]:
    return [np.unique(np.quantile(column, np.arange(1, bins) / bins)) for column in x.T]


def fit(x: np.ndarray, y: np.ndarray) -> QualityModel:
    """Model of labels ``y`` (0 or 1) given feature rows ``x``. Without rows
    the score is one half everywhere."""
    mean = (y.sum() + 1) / (len(y) + 2)
    x = x if len(x) else np.zeros((1, len(FEATURES)))
    y = y if len(y) else np.full(1, mean)
    model = QualityModel(
        float(np.log(mean / (1 - mean))), _borders(x, BINS), np.zeros((len(FEATURES), BINS)), [], _borders(x, PAIR_BINS), np.zeros((0, PAIR_BINS**2))
    )
    total = np.full(len(y), model.intercept)

    def boost(bins: np.ndarray, table: np.ndarray, tree) -> float:
        p = 1 / (1 + np.exp(-total))
        weight = np.bincount(bins, p * (1 - p), minlength=len(table))
        gradient = np.bincount(bins, y - p, minlength=len(table))
        step = RATE * tree(weight, gradient)
        table += step
        total[:] += step[bins]
        return float(gradient @ step)

    single = [np.searchsorted(b, x[:, k]) for k, b in enumerate(model.borders)]
    for _ in range(ROUNDS):
        for bins, table in zip(single, model.tables):
            boost(bins, table, lambda w, g: _leaves(w, g, 2))
    coarse = [np.searchsorted(b, x[:, k]) for k, b in enumerate(model.pair_borders)]
    both = {(a, b): coarse[a] * PAIR_BINS + coarse[b] for a in range(len(FEATURES)) for b in range(a)}
    p = 1 / (1 + np.exp(-total))
    gain = {}
    for pair, bins in both.items():
        weight, gradient = (np.bincount(bins, v, minlength=PAIR_BINS**2) for v in (p * (1 - p), y - p))
        gain[pair] = gradient @ _square_leaves(weight, gradient)
    model.pairs = sorted(gain, key=gain.get, reverse=True)[:PAIRS]
    model.pair_tables = np.zeros((PAIRS, PAIR_BINS**2))
    for _ in range(PAIR_ROUNDS):
        for pair, table in zip(model.pairs, model.pair_tables):
            boost(both[pair], table, _square_leaves)
    return model


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = np.concatenate([features(t) for t in slices(batch.column(1))] or [np.zeros((0, len(FEATURES)))])
        values = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(FEATURES), x.reshape(-1))
        yield pa.RecordBatch.from_arrays([batch.column(0), values], ["label", "features"])


def train(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fits the model to ``labels(doc_id, quality)`` of ``documents``.

    At most ``SAMPLE`` labelled documents take part, chosen by the hash of
    their ids. A document labelled more than once counts with its mean label,
    half and above as 1; null labels and ids, and labels without a document,
    are left out."""
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
    known = known.agg((F.avg("quality") >= 0.5).cast("double").alias("label"))
    chosen = known.join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
    rows = texts.mapInArrow(_rows, "label double, features array<double>").toArrow()
    x = rows.column(1).combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    return fit(x, rows.column(0).to_numpy())


def score(documents: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """``documents`` with the score, from 0 to 1, in column ``name``. Only the
    text counts; a null text scores as an empty one. An existing column of
    that name is replaced."""
    kept = documents.drop(name)
    shared = documents.sparkSession.sparkContext.broadcast(model)
    place = kept.columns.index("text")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.score(features(t)) for t in slices(batch.column(place))]
            found = np.concatenate(found) if found else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*batch.schema.names, name])

    return kept.mapInArrow(scored, StructType([*kept.schema, StructField(name, DoubleType())]))
