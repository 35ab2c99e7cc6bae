"""The similarity join against all pairs, on texts made up here."""

import itertools
import random
import re

import pytest

from tickwise.llm import similarity_join
from tickwise.llm.similarity_join import similar_documents

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, node string, component_id string"


def sets_of(texts, size=5):
    words = [WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    return [{tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set() for w in words]


def expected(texts):
    sets, group = sets_of(texts), list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return {k: (len(s), g) for k, (s, g) in enumerate(zip(sets, group))}


@pytest.mark.parametrize("block, frequent", [(1000, 1 << 18), (20, 3)])
def test_equals_all_pairs(spark, monkeypatch, block, frequent):
    monkeypatch.setattr(similarity_join, "BLOCK", block)
    monkeypatch.setattr(similarity_join, "FREQUENT", frequent)
    rng = random.Random(13)
    vocabulary = [f"w{k}" for k in range(500)]
    line = " ".join(rng.sample(vocabulary, 12))  # boilerplate of most texts
    texts = [f"{' '.join(rng.choice(vocabulary) for _ in range(rng.choice([1, 4, 30, 90])))} {line}" for _ in range(60)]
    original = rng.sample(vocabulary, 120)
    for k in range(120):  # copies edited in one to four places: some resemble the original only, some nothing
        copy = list(original)
        for at in rng.sample(range(120), 1 + k % 4):
            copy[at] = f"edit{k}"
        texts.append(" ".join(copy))
    texts += [texts[0], texts[0].upper(), "", None, " \n ", "é Ünï x", "é Ünï x", " ".join(rng.choice(vocabulary) for _ in range(30_000))]
    table = spark.createDataFrame([(k, t, "x", "y") for k, t in [*enumerate(texts), (3, texts[3]), (None, texts[3])]], SCHEMA)
    found = similar_documents(table.repartition(3)).collect()
    assert len(found) == len(texts) + 2
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == expected(texts)
    assert [r.component_id for r in found if r.doc_id is None] == [None]


def test_tables_without_pairs(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).isEmpty()
    alone = spark.createDataFrame([(5, "one two", "", ""), (6, None, "", "")], SCHEMA)
    assert {tuple(r) for r in similar_documents(alone).collect()} == {(5, 1, 5), (6, 0, 6)}
