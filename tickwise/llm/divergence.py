"""How the vocabulary of each source differs from the others of its language.

Tasks count terms by sorting. A term of up to eight bytes is one 64-bit number and
one of up to sixteen is two; these are radix-sorted, sixteen bits at a time, and
equal neighbours counted. Longer terms lie in buckets by length, up to twice
as long as the shortest, and are sorted as bytes. Spark adds up the counts of
the tasks and compares the sources.

The share of a term is ``1 + floor(10^9 * (count + 1) / (total + terms))``, so it is
a whole number and never 0, and ``p`` diverges from ``q`` by
``floor((p - q)^2 / q)``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tickwise.llm.storage import stored
from tickwise.llm.terms import byte_class, strings_in, strings_of, terms_of
from tickwise.llm.words import slices

#: Documents of a language that must hold a term for it to count.
LEAST_DOCUMENTS = 3
#: Terms listed for each source.
TOP = 200
#: Terms that a task sorts at a time.
BLOCK = 1 << 21

_LETTERS = byte_class((65, 90), (97, 122))
_COUNTS = "lang string, source string, term string, n long, docs long"


def radix_order(keys: list[np.ndarray]) -> np.ndarray:
    """Order of rows by ``keys``, the last one first; equal rows stay in place."""
    order = np.arange(len(keys[0]))
    for key in keys:
        for shift in range(0, 8 * key.itemsize, 16):
            digit = (key >> key.dtype.type(shift)).astype(np.uint16)
            if len(digit) and (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _runs(order: np.ndarray, keys: list[np.ndarray], doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A row of each run of equal ``keys``, its length and its documents.
    ``doc`` must not fall within a run."""
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    other = new.copy()
    other[1:] |= doc[order[1:]] != doc[order[:-1]]
    first = np.flatnonzero(new)
    return order[first], np.diff(first, append=len(order)), np.add.reduceat(other, first, dtype=np.int64)


def _counted(short: list, long: dict) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Terms with their group, occurrences and documents."""
    group, doc, low, high = (np.concatenate(x) for x in zip(*short))
    two = low > 0
    for which, words in ((~two, [high]), (two, [low, high])):
        if which.any():
            keys = [group[which], *(w[which] for w in words)]
            rows, n, docs = _runs(radix_order(keys), keys, doc[which])
            yield strings_of([k[rows] for k in keys[:0:-1]]), keys[0][rows], n, docs
    for width, parts in long.items():
        group, doc, terms = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(group, kind="stable")
        order = order[np.argsort(terms[order], kind="stable")]
        rows, n, docs = _runs(order, [group, terms], doc)
        yield strings_in(terms[rows].view(np.uint8).reshape(-1, width)), group[rows], n, docs


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term in each group of a task's blocks."""
    groups: dict[tuple[str, str], int] = {}
    short, long, held, seen = [], defaultdict(list), 0, 0

    def out() -> Iterator[pa.RecordBatch]:
        lang, source = (pa.array(x, pa.string()) for x in zip(*groups))
        for terms, group, n, docs in _counted(short, long):
            group = pa.array(group.astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [lang.take(group), source.take(group), terms, pa.array(n), pa.array(docs)], ["lang", "source", "term", "n", "docs"]
            )

    for batch in batches:
        names = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
        of_row = np.array([groups.setdefault(g, len(groups)) for g in names], np.uint32)
        for texts in slices(batch.column(2)):
            terms = terms_of(texts, _LETTERS)
            doc, group = seen + texts.row + terms.text, of_row[texts.row + terms.text]
            is_short = terms.lengths <= 16
            short.append((group[is_short], doc[is_short], terms.packed(is_short, 8), terms.packed(is_short)))
            rest = np.flatnonzero(~is_short)
            level = np.ceil(np.log2(terms.lengths[rest])).astype(int)
            for k in np.unique(level):
                which, width = rest[level == k], 1 << int(k)
                grid = np.zeros((len(which), width), np.uint8)
                for row, start, length in zip(grid, terms.starts[which], terms.lengths[which]):
                    row[:length] = terms.data[start : start + length]
                long[width].append((group[which], doc[which], grid.view(f"S{width}").ravel()))
            held += len(terms.starts) + int(terms.lengths[rest].sum()) // 8
            if held >= BLOCK:
                yield from out()
                short.clear(), long.clear()
                held = 0
        seen += batch.num_rows
    if held:
        yield from out()


def _share(count: Column | str, total: str, terms: str) -> Column:
    scaled = F.lit(10**9).cast("decimal(10,0)") * (F.col(count) + 1).cast("decimal(19,0)")
    return 1 + F.call_function("div", scaled, (F.col(total) + F.col(terms)).cast("decimal(19,0)"))


def _apart(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def term_counts(documents: DataFrame) -> DataFrame:
    """``lang, source, term, n, n_lang, first``: how often each source uses each term
    that at least ``LEAST_DOCUMENTS`` documents of its language hold, and how often
    the language does. ``first`` marks one row of each term and language."""
    parts = documents.select("lang", "source", "text").mapInArrow(_term_counts, _COUNTS)
    # The tasks have counted, so a frequent term comes with a row for each source and block.
    one = Window.partitionBy("lang", "term")
    counts = parts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return (
        counts.select(
            "lang", "source", "term", "n",
            F.sum("n").over(one).alias("n_lang"),
            F.sum("docs").over(one).alias("_docs"),
            (F.min("source").over(one) == F.col("source")).alias("first"),
        )
        .where(F.col("_docs") >= LEAST_DOCUMENTS)
        .drop("_docs")
    )


def source_divergence(documents: DataFrame) -> DataFrame:
    """What sets each source of ``documents(text, lang, source)`` apart.

    A term is a longest run of letters and characters beyond ASCII, with A-Z as
    a-z, that at least ``LEAST_DOCUMENTS`` documents of the language hold.
    Returns ``lang, source, part, item, value, rank``. Part ``pair`` has a row for each
    other source of the language and adds up the divergence from it over all
    terms; part ``term`` has the ``TOP`` terms that the source uses more than its
    language does. Ranks start at 1, the largest value first, ties in the order
    of the items' bytes.

    Null texts, languages and sources are empty. Texts may be of any length.
    Each row is a document, whatever its other columns hold; they are ignored.
    A source without terms is compared like any other; an empty table gives no
    rows."""
    documents = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = stored(term_counts(documents), "term-counts")
    group = ["lang", "source"]
    by_lang = counts.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_if("first").alias("terms"))
    by_group = counts.groupBy(*group).agg(F.sum("n").alias("total"), F.count("*").alias("used"))
    none = F.lit(0).cast("long")
    groups = (
        documents.select(*group).distinct()
        .join(by_group, group, "left")
        .join(by_lang, "lang", "left")
        .select(*group, *(F.coalesce(c, none).alias(c) for c in ("total", "used", "lang_total", "terms")), none.alias("none"))
        .withColumn("unused", F.when(F.col("terms") > 0, _share("none", "total", "terms")))
    )
    groups = stored(groups.drop("none"), "groups")
    shares = counts.join(groups, group).withColumn("p", _share("n", "total", "terms"))

    q = _share("n_lang", "lang_total", "terms")
    best = Window.partitionBy(*group).orderBy(F.desc("value"), "item")
    top = (
        shares.withColumn("q", q).where("p > q")
        .select(*group, F.lit("term").alias("part"), F.col("term").alias("item"), _apart(F.col("p"), F.col("q")).alias("value"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= TOP)
    )

    # Terms that both sources use are compared one by one. Of the others, those used equally often in the
    # one source are alike, and so are those that neither uses.
    a = shares.select("lang", "term", "source", "p", "unused")
    b = shares.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("q"), F.col("unused").alias("unused_q"))
    p, q, p0, q0 = (F.col(c) for c in ("p", "q", "unused", "unused_q"))
    pair = [*group, "item"]
    both = a.join(b, ["lang", "term"]).where("source <> item").groupBy(*pair).agg(
        F.sum(_apart(p, q) - _apart(p, q0) - _apart(p0, q) + _apart(p0, q0)).alias("value")
    )
    others = groups.select("lang", F.col("source").alias("item"), F.col("unused").alias("unused_q"), F.col("used").alias("used_q"))
    alike = (
        shares.groupBy(*group, "p").agg(F.count("*").alias("times")).join(others, "lang").where("source <> item").groupBy(*pair)
        .agg(F.sum(F.col("times") * _apart(p, q0)).alias("to"), F.sum(F.col("times") * _apart(q0, p)).alias("back"))
    )
    turned = F.struct(F.col("item").alias("source"), F.col("source").alias("item"), F.col("back").alias("value"))
    one_uses = alike.select("lang", F.inline(F.array(F.struct("source", "item", F.col("to").alias("value")), turned)))
    neither = groups.join(others, "lang").where("source <> item").select(
        *pair, F.coalesce((F.col("terms") - F.col("used") - F.col("used_q")) * _apart(p0, q0), none).alias("value")
    )
    values = both.unionByName(one_uses).unionByName(neither).groupBy(*pair).agg(F.sum("value").alias("value"))
    pairs = values.select(*group, F.lit("pair").alias("part"), "item", "value").withColumn("rank", F.row_number().over(best))
    return pairs.unionByName(top)
