"""Terms as runs of chosen characters, packed into 64-bit numbers.

A term's UTF-8 bytes, with A-Z counted as a-z, fill numbers of eight bytes each,
the first byte highest and zeros behind the last. No term holds a zero byte,
so the numbers tell terms apart exactly and sort as their bytes do.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tickwise.llm.words import Texts

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_HIGH_BYTES = np.array([0] + [2**64 - 2 ** (64 - 8 * k) for k in range(1, 9)], np.uint64)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Which bytes belong to a term: those in ``ranges`` (ends included) and
    all bytes of characters beyond ASCII."""
    inside = np.arange(256) >= 128
    for low, high in ranges:
        inside[low : high + 1] = True
    return inside


@dataclass
class Terms:
    """The terms of a slice of texts: its bytes in lower case with eight zeros
    behind, and each term's first byte, length and text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    text: np.ndarray

    def packed(self, which: np.ndarray | slice, at: int = 0) -> np.ndarray:
        """Bytes ``at`` to ``at + 8`` of the chosen terms as numbers."""
        windows = np.ndarray(len(self.data) - 7, ">u8", self.data, strides=(1,))
        left = np.clip(self.lengths[which] - at, 0, 8)
        from_ = np.minimum(self.starts[which] + at, len(windows) - 1)
        return windows[from_].astype(np.uint64) & _HIGH_BYTES[left]


def terms_of(texts: Texts, inside: np.ndarray) -> Terms:
    """All longest runs of bytes ``inside`` within a text, in order."""
    data = np.concatenate([_LOWER[texts.data], np.zeros(8, np.uint8)])
    n = len(texts.data)
    taken = inside[texts.data]
    cut = np.zeros(n + 1, bool)
    cut[texts.offsets] = True
    start, end = taken.copy(), taken.copy()
    start[1:] &= ~taken[:-1] | cut[1:n]
    end[:-1] &= ~taken[1:] | cut[1:n]
    starts = np.flatnonzero(start)
    lengths = np.flatnonzero(end) + 1 - starts
    first = np.searchsorted(starts, texts.offsets)
    return Terms(data, starts, lengths, np.repeat(np.arange(len(texts)), np.diff(first)))


def strings_of(numbers: list[np.ndarray]) -> pa.Array:
    """The terms that lists of numbers (first eight bytes, next eight, ...)
    stand for."""
    width = 8 * len(numbers)
    grid = np.stack(numbers, axis=1).astype(">u8").view(np.uint8).reshape(-1, width)
    return strings_in(grid)


def strings_in(grid: np.ndarray) -> pa.Array:
    """The terms in rows of bytes with zeros behind."""
    used = grid != 0
    offsets = np.concatenate([[0], np.cumsum(used.sum(axis=1))])
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(grid[used].tobytes())]
    return pa.Array.from_buffers(pa.large_string(), len(grid), buffers).cast(pa.string())
