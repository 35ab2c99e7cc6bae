"""Drawing by importance against a plain version, on texts made up here."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tickwise.llm import importance
from tickwise.llm.importance import resampled

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def expected(documents, target):
    s, t = (Counter(b for _, text in rows for b in features(text)[1]) for rows in (documents, target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    out, can = {}, []
    for doc_id, text in documents:
        words, own = features(text)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, own))
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc_id] = [len(own), weight, score, None]
        if words >= 20:
            can.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(can)[: 5 * len(can) // 100], 1):
        out[doc_id][3] = rank
    return out


@pytest.mark.parametrize("bits", [importance.HEAD_BITS, 3])
def test_equals_a_plain_version(spark, monkeypatch, bits):
    """With few places for frequent words, most are treated as rare."""
    monkeypatch.setattr(importance, "HEAD_BITS", bits)
    rng = random.Random(12)
    words = ["the", "Of", "in", "x1", "10", "é", "naïveté", "eightlet", "ninelette", "漢字仮名交じり文", "y" * 64, "z" * 65, "é" * 100]
    words += ["".join(rng.choice("abcd9") for _ in range(rng.randrange(1, 12))) for _ in range(60)]
    documents = [(k, " ".join(rng.choice(words[: rng.choice([4, 73])]) for _ in range(rng.choice([0, 1, 2, 3, 19, 20, 60])))) for k in range(300)]
    documents += [(300, None), (301, ""), (302, " . "), (303, documents[6][1]), (-7, "The, of: the " * 3000)]
    target = [(k, f"{rng.choice(words)} the of {rng.choice(words)}") for k in range(30)] + [(30, None)]
    table = spark.createDataFrame([(*d, "a", 1) for d in documents], "doc_id long, text string, rank string, weight int").repartition(3)
    found = resampled(table, spark.createDataFrame(target, "item_id long, text string")).collect()
    assert len(found) == len(documents)
    assert {r.doc_id: list(r)[1:] for r in found} == expected(documents, target)


def test_rows_without_id_and_repeated_rows(spark):
    rows = [(None, "a b " * 20), (1, "a b " * 20), (1, "a b " * 20), (2, "c " * 30)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = resampled(table, table.where("doc_id = 2"), percent=50).collect()
    assert sorted((r.doc_id or 0, r.score is None, r.rank) for r in found if r.rank is None) == [(0, True, None), (1, False, None), (1, False, None)]
    assert [r.doc_id for r in found if r.rank == 1] == [2]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert resampled(none, some).isEmpty()
    assert [tuple(r)[:2] for r in resampled(some, none).collect()] == [(1, 6)]
