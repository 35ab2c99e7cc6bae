"""I-Match fingerprints over randomised lexicons.

The lexicon keeps the terms whose inverse document frequency lies in a band:
neither those of every text nor those of hardly any. A fingerprint holds one
code for each of many random subsets of the lexicon: the hash of the sorted
distinct terms that the text has there. An edit changes only the codes of
subsets that hold a changed term. The subsets come in several densities, so
that long texts too have codes that rest on few terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Terms fall into 2 ** BITS buckets by their hash; document frequencies are
#: counted per bucket, which bounds the lexicon's size.
BITS = 18
#: A level keeps one in 2 ** level terms and deals them to SUBSETS subsets.
LEVELS, SUBSETS = (0, 2, 4, 6), 16
#: The band: terms in at most this share of the documents (or, in a small
#: corpus, the square root of their number) and at least one in so many.
MOST_SHARE, LEAST_SHARE = 0.02, 1 / 250_000
EMPTY = "----"
#: Codes that rest on more terms than this on average tell nothing after any
#: edit; the level stays empty then, unless it is the sparsest.
TERMS_PER_CODE = 8

_BUCKET = 2**BITS - 1


def _terms(text: str) -> Column:
    """Hashes of the distinct lower-case words of a text."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[ \t\n\x0B\f\r]+")
    return F.array_distinct(F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w)))


def lexicon(documents: DataFrame) -> list[int]:
    """The buckets of terms within the band, as a bitmap of 64-bit numbers,
    counted over all ``documents(text)``."""
    buckets = F.array_distinct(F.transform(_terms("text"), lambda t: t.bitwiseAND(F.lit(_BUCKET))))
    counts = documents.select(F.explode(buckets).alias("bucket")).groupBy("bucket").count()
    n = documents.count()
    inside = counts.where(F.col("count").between(n * LEAST_SHARE, max(n * MOST_SHARE, n**0.5)))
    words = inside.groupBy(F.shiftright("bucket", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bucket & 63 as int))")).alias("bits")
    )
    bitmap = [0] * (2**BITS // 64)
    for row in words.collect():  # one row for 64 buckets at most
        bitmap[row["at"]] = row["bits"]
    return bitmap


def with_fingerprint(documents: DataFrame, bitmap: list[int], text: str = "text", name: str = "codes") -> DataFrame:
    """``documents`` with the fingerprint of column ``text`` as an array of
    codes, one for each subset of the lexicon, in column ``name``.

    Equal texts have equal fingerprints. A text that has no term in the band
    is described by all its terms; one without words (or null) has only empty
    codes. Other columns pass through; an existing ``name`` is replaced."""
    known = F.expr(f"array({', '.join('-9223372036854775807L - 1L' if b == -(2**63) else f'{b}L' for b in bitmap)})")

    def in_band(term: Column) -> Column:
        word = F.element_at(known, F.shiftright(term.bitwiseAND(F.lit(_BUCKET)), 6).cast("int") + 1)
        return F.getbit(word, term.bitwiseAND(F.lit(63)).cast("int")) == 1

    kept = documents.columns
    out = documents.withColumn("_terms", _terms(text)).withColumn("_band", F.filter("_terms", in_band))
    out = out.withColumn("_sorted", F.array_sort(F.when(F.size("_band") > 0, F.col("_band")).otherwise(F.col("_terms"))))
    for level in LEVELS:
        sampled = F.filter("_sorted", lambda t: F.shiftright(t, 20).bitwiseAND(F.lit(2**level - 1)) == 0)
        out = out.withColumn(f"_level{level}", sampled)

    def codes(level: int) -> Column:
        terms = f"_level{level}"

        def code(subset: Column) -> Column:
            own = F.filter(terms, lambda t: F.shiftright(t, 30 + 5 * level).bitwiseAND(F.lit(SUBSETS - 1)) == subset)
            digits = F.right(F.concat(F.lit("000"), F.hex(F.xxhash64(own).bitwiseAND(F.lit(0xFFFF)))), F.lit(4))
            return F.when(F.size(own) > 0, digits).otherwise(EMPTY)

        none = F.array_repeat(F.lit(EMPTY), SUBSETS)
        dense = F.size(terms) > (TERMS_PER_CODE * SUBSETS if level != LEVELS[-1] else 2**31 - 1)
        return F.when((F.size(terms) == 0) | dense, none).otherwise(F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), code))

    fingerprint = F.concat(*[codes(level) for level in LEVELS])
    return out.select(*[c for c in kept if c != name], fingerprint.alias(name))


def likeness(a: str, b: str) -> Column:
    """Likeness of two fingerprints, from 0 to 1: the share of equal codes
    among the subsets in which either text has a term, at the level where it
    is highest. Two texts without terms are alike."""
    shares = []
    for k in range(len(LEVELS)):
        places = F.sequence(F.lit(k * SUBSETS), F.lit((k + 1) * SUBSETS - 1))
        used = F.filter(places, lambda i: (F.get(a, i) != EMPTY) | (F.get(b, i) != EMPTY))
        equal = F.filter(places, lambda i: (F.get(a, i) == F.get(b, i)) & (F.get(a, i) != EMPTY))
        shares.append(F.when(F.size(used) > 0, F.size(equal) / F.size(used)))
    return F.coalesce(F.greatest(*shares), F.lit(1.0))
