"""Source divergence against a plain count, on texts made up here."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tickwise.llm import divergence
from tickwise.llm.divergence import source_divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
SCHEMA = "text string, lang string, source string, n long, term string, rank string"


def expected(rows, top=divergence.TOP):
    groups, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = set()
    for (lang, source), own in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]

        def shares(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        p = shares(own)
        whole = shares(sum((c for (other, _), c in groups.items() if other == lang), Counter()))
        apart = lambda a, b: (a - b) ** 2 // b
        pairs = [
            (-sum(apart(p[t], q[t]) for t in kept), name.encode())
            for (other, name), counts in groups.items()
            if other == lang and name != source
            for q in [shares(counts)]
        ]
        terms = [(-apart(p[t], whole[t]), t.encode()) for t in kept if own[t] and p[t] > whole[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            out |= {(lang, source, part, item.decode(), -value, k) for k, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("block", [divergence.BLOCK, 50])
def test_equals_a_plain_count(spark, monkeypatch, block):
    monkeypatch.setattr(divergence, "BLOCK", block)
    rng = random.Random(11)
    words = ["a", "Is", "thé", "eightlet", "ninelette", "sixteenletters_x", "SEVENTEENletterss", "漢字仮名交じり文", "é" * 40, "z" * 300, "x1y", "\x85"]
    words += ["".join(rng.choice("abcé") for _ in range(rng.randrange(1, 20))) for _ in range(40)]
    rows = []
    for k in range(150):
        text = " ".join(rng.choice(words[: rng.choice([5, 52])]) for _ in range(rng.randrange(60)))
        rows.append((text, rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", "Ü", None])))
    rows += [(None, "en", "silent"), ("once", "rare", "s1"), ("", "rare", "s2"), ("alone " * 3, "one", "s1"), rows[0], rows[0]]
    table = spark.createDataFrame([(*r, 1, "x", "y") for r in rows], SCHEMA).repartition(3)
    found = [tuple(r) for r in source_divergence(table).select("lang", "source", "part", "item", "value", "rank").collect()]
    assert len(found) == len(set(found)) and set(found) == expected(rows)


def test_only_the_top_terms_are_listed(spark, monkeypatch):
    monkeypatch.setattr(divergence, "TOP", 2)
    rows = [(t, "en", s) for s in "ab" for t in [f"one two {s * 3} {s * 4} {s * 5} " * 2] * 3]
    found = {tuple(r) for r in source_divergence(spark.createDataFrame(rows, "text string, lang string, source string")).collect()}
    assert found == expected(rows, 2)


def test_an_empty_table_gives_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).isEmpty()
