"""Documents packed into token sequences of several lengths.

Every document becomes tokens and an end id. Runs that fill the longest
context are sequences of their own; what remains of each document is routed
to the shortest tier that holds it. Each tier's windows are then filled up,
the longest first, with documents of the shorter tiers, which are cut where a
window ends. Finished sequences are dealt to training steps so that each step
gets equally many of every length and a like amount of attention work.

A task packs the documents of its own partition as they stream by: nothing is
shuffled and memory holds one round of sequences.
"""

from __future__ import annotations

import base64
import json
import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

#: Context lengths, longest first.
TIERS = (1024, 512, 256)
END = 0
#: Tokens packed together in a round, and tokens of a training step.
ROUND_TOKENS, STEP_TOKENS = 1 << 20, 1 << 16
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Piece(NamedTuple):
    """Consecutive tokens of one document."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


@lru_cache(maxsize=2)
def encoding(ranks: bytes, settings: bytes) -> tiktoken.Encoding:
    """Byte-level BPE of the ranks, with the special tokens of the settings."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    special = {token["content"]: token["id"] for token in json.loads(settings)["added_tokens"]}
    return tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens=special)


@lru_cache(maxsize=2)
def _patient(settings: bytes) -> Tokenizer:
    return Tokenizer.from_str(settings.decode())


def token_ids(text: str, ranks: bytes, settings: bytes) -> np.ndarray:
    """Ids of a text of any length. The fast encoder gives up on runs of hundreds of
    thousands of spaces or line feeds; another one reads the same vocabulary."""
    try:
        return encoding(ranks, settings).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(_patient(settings).encode(text, add_special_tokens=False).ids, np.uint32)


def pack(pieces: list[Piece], tiers: tuple[int, ...] = TIERS) -> tuple[list[list[Piece]], list[Piece]]:
    """Full sequences made of ``pieces``, and the pieces left when no window
    can be filled. No piece is longer than the longest tier."""
    by_tier = {t: deque() for t in tiers}
    for piece in pieces:
        by_tier[min(t for t in tiers if t >= len(piece.ids))].append(piece)
    sequences = []
    shortest_first = tiers[::-1]
    for tier in tiers:
        while by_tier[tier]:
            window = [by_tier[tier].popleft()]
            gap = tier - len(window[0].ids)
            while gap:
                source = next((by_tier[t] for t in shortest_first if by_tier[t]), None)
                if source is None:
                    return sequences, window
                piece = source.popleft()
                if len(piece.ids) > gap:
                    piece, rest = piece.cut(gap)
                    by_tier[min(t for t in tiers if t >= len(rest.ids))].appendleft(rest)
                window.append(piece)
                gap -= len(piece.ids)
            sequences.append(window)
    return sequences, []


def close(pieces: list[Piece]) -> list[list[Piece]]:
    """The last pieces of a task, as sequences whose lengths are powers of two,
    so that none needs padding."""
    left, out = deque(pieces), []
    total = sum(len(p.ids) for p in pieces)
    for bit in range(total.bit_length() - 1, -1, -1):
        gap = total & 1 << bit
        window = []
        while gap:
            piece = left.popleft()
            if len(piece.ids) > gap:
                piece, rest = piece.cut(gap)
                left.appendleft(rest)
            window.append(piece)
            gap -= len(piece.ids)
        if window:
            out.append(window)
    return out


def steps(sequences: list[list[Piece]]) -> list[int]:
    """Training step of each sequence. Lengths are dealt out one after the
    other, the most attention work first, back and forth over the steps."""
    lengths = [sum(len(p.ids) for p in s) for s in sequences]
    work = [sum(len(p.ids) ** 2 for p in s) for s in sequences]
    count = -(-sum(lengths) // STEP_TOKENS)
    out = [0] * len(sequences)
    for turn, k in enumerate(sorted(range(len(sequences)), key=lambda k: (-lengths[k], -work[k]))):
        lap, at = divmod(turn, count)
        out[k] = count - 1 - at if lap % 2 else at
    return out


_PACKED = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
    "sequence_length int, step_id long, ids binary"
)


def packed(documents: DataFrame, vocabulary: str, with_ids: bool = True) -> DataFrame:
    """Packs ``documents(doc_id, text)``; one row per piece.

    ``doc_id, start, length`` say which tokens of a document a piece holds,
    ``ids_crc32`` is their checksum (32-bit little-endian), ``doc_tokens`` the
    document's tokens with its end id; ``sequence_id, offset`` say where it
    lies, ``sequence_length`` and ``step_id`` describe the sequence. ``ids``
    holds the tokens themselves, or null if not ``with_ids``. A null or empty
    text is its end id alone; texts may be of any length; repeated rows are packed again; a null doc_id
    stays null; other columns are ignored. ``vocabulary`` is the path of two
    files without their suffixes, ``.tiktoken`` with the ranks and ``.json`` with
    the special tokens, read once on the driver. A special token that a text
    spells out becomes its one id."""
    files = [Path(vocabulary + suffix).read_bytes() for suffix in (".tiktoken", ".json")]
    files = documents.sparkSession.sparkContext.broadcast(files)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = files.value
        base = TaskContext.get().partitionId() << 33
        made = made_steps = waiting = 0
        whole: list[list[Piece]] = []
        open_pieces: list[Piece] = []

        def flush(last: bool) -> pa.RecordBatch:
            nonlocal made, made_steps, whole, open_pieces
            sequences, open_pieces = pack(open_pieces)
            sequences = whole + sequences + (close(open_pieces) if last else [])
            whole = []
            step = steps(sequences)
            rows = []
            for k, pieces in enumerate(sequences):
                length, offset = sum(len(p.ids) for p in pieces), 0
                for p in pieces:
                    ids = p.ids.astype("<u4").tobytes()
                    rows.append((p.doc_id, p.start, len(p.ids), zlib.crc32(ids), p.doc_tokens, base + made + k, offset, length, base + made_steps + step[k], ids if with_ids else None))
                    offset += len(p.ids)
            made += len(sequences)
            made_steps += max(step, default=-1) + 1
            kinds = [pa.int64()] * 7 + [pa.int32(), pa.int64(), pa.binary()]
            columns = list(zip(*rows)) or [()] * len(kinds)
            names = [c.split()[0] for c in _PACKED.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(token_ids(text.as_py() or "", *vocabulary), np.uint32(END))
                piece = Piece(doc_id, 0, ids, len(ids))
                waiting += len(ids)
                while len(piece.ids) >= TIERS[0]:
                    full, piece = piece.cut(TIERS[0])
                    whole.append([full])
                if len(piece.ids):
                    open_pieces.append(piece)
                if waiting >= ROUND_TOKENS:
                    yield flush(False)
                    waiting = 0
        yield flush(True)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _PACKED)
