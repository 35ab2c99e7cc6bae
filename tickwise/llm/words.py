"""Hashes of words and word sequences, computed on whole Arrow columns.

Words are the longest runs of characters other than space, tab, line feed,
vertical tab, form feed and carriage return; A-Z count as a-z. The hashes are
taken from the UTF-8 bytes with array operations, a slice of the column at a
time, so that memory stays bounded by the slice (or by one text, if that is
longer).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(int(_BASE), -1, 2**64))
_GAP = np.zeros(256, bool)
_GAP[[9, 10, 11, 12, 13, 32]] = True
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective finaliser that spreads every input bit over the word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _UNBASE)):
            steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


@dataclass
class Texts:
    """A slice of a text column: its bytes, the texts' offsets in them, and
    the row of the column at which it begins."""

    row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """The words of a slice: hash, text within the slice, byte range."""

    hashes: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    #: Index of each text's first word, and at the end the number of words.
    first: np.ndarray


def slices(column: pa.Array | pa.ChunkedArray) -> Iterator[Texts]:
    """Slices of whole texts; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1
        to = min(max(to, at + 1), len(column))
        yield Texts(at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def words_of(texts: Texts) -> Words:
    """All words of a slice, in order."""
    data, offsets, n = texts.data, texts.offsets, len(texts.data)
    inside = ~_GAP[data]
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    start = inside.copy()
    start[1:] &= ~inside[:-1] | cut[1:n]
    end = inside.copy()
    end[:-1] &= ~inside[1:] | cut[1:n]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    power, inverse = _power_tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE[data] * power[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    first = np.searchsorted(starts, offsets)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(hashes, text, starts, ends, first)


def sequence_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and the index of
    each run's first word."""
    h = words.hashes
    n = len(h) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    acc = h[:n].copy()
    for k in range(1, size):
        acc = acc * _BASE + h[k : k + n]
    at = np.flatnonzero(words.text[:n] == words.text[size - 1 :])
    return mix(acc[at]), at


@dataclass
class Shingles:
    """Distinct shingle hashes of a slice, sorted within each text, and the
    index of each text's first (at the end, their number)."""

    hashes: np.ndarray
    first: np.ndarray


def shingles_of(texts: Texts, size: int) -> Shingles:
    """Set of distinct ``size``-word shingles of each text. A text with fewer
    words has its whole sequence as the only one; without words, none."""
    words = words_of(texts)
    hashes, at = sequence_hashes(words, size)
    counts = np.diff(words.first)
    first = np.concatenate([[0], np.cumsum(np.maximum(counts - size + 1, 0))])
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = []
        for t in short:
            acc = counts[t : t + 1].astype(np.uint64)
            for k in range(words.first[t], words.first[t + 1]):
                acc = mix(acc * _BASE + words.hashes[k : k + 1])
            whole.append(acc)
        hashes = np.insert(hashes, first[short], np.concatenate(whole))
        first = np.concatenate([[0], np.cumsum(np.where(counts >= size, counts - size + 1, counts > 0))])
    new = np.ones(len(hashes), bool)
    for a, b in zip(first[:-1], first[1:]):
        if b - a > 1:
            hashes[a:b].sort()
    new[1:] = hashes[1:] != hashes[:-1]
    new[first[:-1][first[:-1] < len(hashes)]] = True
    kept = np.concatenate([[0], np.cumsum(new)])
    return Shingles(hashes[new], kept[first])
