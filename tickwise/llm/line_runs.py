"""Repeated runs of lines, and documents without their later copies.

Prefix doubling gives every place in a document names for the 1, 2, 4, 8, ...
lines that begin there: a name is made of the two names of half the length.
Places that share a name form an interval of the suffix array whose longest
common prefix has at least that many lines. Two overlapping names tell
whether runs of any length are equal, so a run and its copies meet in one
group. The copy that comes first by doc_id and line stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tickwise.llm.storage import stored

#: Repeated runs of at least so many words are deleted. Every line has a word,
#: so no run needs more lines than this.
WORDS = 50

#: Scripts written without spaces, of which each character is a word: Thai and
#: Lao, Burmese, Khmer, kana, and Chinese characters.
_UNSPACED = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
)
#: The leading range holds most characters of other words, which speeds up the count.
_WORD = rf"[!-\x{{0DFF}}[^\s{_UNSPACED}]]+|[{_UNSPACED}]"

_DOC = ["doc_id", "version"]


def _lines(text: str | Column) -> Column:
    """The lines of a text, each with the lines without words that follow it."""
    return F.split(text, r"\n(?=[^\S\n]*\S)")


def _repeated_lines(documents: DataFrame) -> DataFrame:
    """Lines that occur more than once; any other line ends a repeated run."""
    lines = documents.where("doc_id is not null").select(
        "doc_id", F.xxhash64("text").alias("version"), F.posexplode(_lines("text")).alias("line", "content")
    )
    name = F.xxhash64(F.rtrim("content", F.lit(" \t\n\x0b\f\r")))
    words = F.regexp_count("content", F.lit(_WORD)).cast("long")
    lines = stored(lines.select(*_DOC, "line", name.alias("name"), words.alias("words")).where("words > 0"), "lines")
    counts = lines.groupBy("name").count().where("count > 1").select("name")
    return lines.join(counts.hint("merge"), "name", "left_semi").dropDuplicates([*_DOC, "line"])


def _runs(lines: DataFrame, words: int) -> DataFrame:
    """The shortest runs of at least ``words`` words that begin or end at each
    line, with the names that identify them. Every longer run is covered by
    such runs, and has an earlier copy only where they have one."""
    by_line = Window.partitionBy(*_DOC).orderBy("line")
    lines = lines.withColumn("part", F.col("line") - F.row_number().over(by_line))
    part = Window.partitionBy(*_DOC, "part").orderBy("line")
    levels = words.bit_length()
    for k in range(1, levels):
        half = "name" if k == 1 else f"name{k - 1}"
        lines = lines.withColumn(f"name{k}", F.xxhash64(half, F.lead(half, 2 ** (k - 1)).over(part)))
    lines = lines.withColumn("through", F.sum("words").over(part.rowsBetween(Window.unboundedPreceding, 0)))
    lines = lines.withColumn("before", F.col("through") - F.col("words"))
    whole = F.sum("words").over(Window.partitionBy(*_DOC, "part"))
    ahead = F.count("*").over(Window.partitionBy(*_DOC, "part").orderBy("before").rangeBetween(0, words - 1))
    back = F.count("*").over(Window.partitionBy(*_DOC, "part").orderBy("through").rangeBetween(1 - words, 0))
    names = F.array("name", *[f"name{k}" for k in range(1, levels)])
    lines = stored(
        lines.select(
            *_DOC,
            "line",
            names.alias("names"),
            F.when(whole - F.col("before") >= words, ahead).alias("ahead"),
            F.when(F.col("through") >= words, back).alias("back"),
        ),
        "names",
    )
    runs = lines.select(
        *_DOC,
        F.explode(
            F.array(
                F.struct(F.col("line").alias("first"), F.col("ahead").alias("lines")),
                F.struct((F.col("line") - F.col("back") + 1).alias("first"), F.col("back").alias("lines")),
            )
        ).alias("run"),
    )
    runs = runs.select(*_DOC, "run.*").where("lines is not null").distinct()
    runs = runs.withColumn("level", F.floor(F.log2("lines") + 1e-9).cast("int"))
    second = F.col("first") + F.col("lines") - F.expr("shiftleft(1, level)")
    runs = runs.withColumn("second", second.cast("long"))
    name = lambda column: F.element_at("names", F.col("level") + 1).alias(column)
    at = lambda column: lines.select(*_DOC, F.col("line").cast("long").alias(column), "names")
    runs = runs.join(at("first"), [*_DOC, "first"]).select(*runs.columns, name("head"))
    return runs.join(at("second"), [*_DOC, "second"]).select(*_DOC, "first", "lines", "head", name("tail"))


def repeated_runs(documents: DataFrame, words: int = WORDS) -> DataFrame:
    """Later copies of repeated runs of lines in ``documents(doc_id, text)``.

    Returns ``doc_id, version, first_line, last_line`` (counted from 0, not
    overlapping, ``version`` the hash of the text): the lines that lie in a
    run of at least ``words`` words which occurs earlier, in a document with a
    smaller doc_id or further up in the same one without overlap. Characters of
    scripts without spaces are words. Lines without words belong to the line
    before and are not counted; white space at the end of a line is no difference.
    Repeated rows are one document; rows without doc_id or text take no part.
    A text is split into its lines, so its length has no bound but a row's."""
    runs = stored(_runs(_repeated_lines(documents), words), "runs")
    same = ["lines", "head", "tail"]
    place = F.struct("doc_id", "version", "first")
    origin = runs.groupBy(*same).agg(F.min(place).alias("origin"), F.count("*").alias("copies")).where("copies > 1")
    apart = (
        (F.col("doc_id") != F.col("origin.doc_id"))
        | (F.col("version") != F.col("origin.version"))
        | (F.col("first") >= F.col("origin.first") + F.col("lines"))
    )
    later = runs.join(origin, same).where(apart)
    lines = later.select(*_DOC, F.explode(F.sequence("first", F.col("first") + F.col("lines") - 1)).alias("line")).distinct()
    island = F.col("line") - F.row_number().over(Window.partitionBy(*_DOC).orderBy("line"))
    islands = lines.withColumn("island", island).groupBy(*_DOC, "island")
    return islands.agg(F.min("line").alias("first_line"), F.max("line").alias("last_line")).drop("island")


def without_repeated_runs(documents: DataFrame, words: int = WORDS) -> DataFrame:
    """``documents`` with the later copies of repeated runs deleted from
    ``text``, and the column ``removed_lines``, their number.

    A document that consists of later copies ends up with an empty text and
    stays. Rows without doc_id, text or repeated runs are unchanged. Other
    columns pass through; an existing ``removed_lines`` is replaced."""
    documents = documents.drop("removed_lines")
    runs = repeated_runs(documents.select("doc_id", "text"), words)
    cuts = runs.groupBy(*_DOC).agg(
        F.collect_list(F.struct("first_line", "last_line")).alias("_cuts"),
        F.sum(F.col("last_line") - F.col("first_line") + 1).alias("_removed"),
    )
    # Columns are named by their side, so that any name may occur in the documents.
    same = (F.col("d.doc_id") == F.col("c.doc_id")) & (F.xxhash64("d.text") == F.col("c.version"))
    joined = documents.alias("d").join(cuts.hint("merge").alias("c"), same, "left")
    inside = lambda i: F.exists("c._cuts", lambda cut: (i >= cut["first_line"]) & (i <= cut["last_line"]))
    text = F.when(F.col("c._cuts").isNull(), F.col("d.text")).otherwise(
        F.array_join(F.filter(_lines(F.col("d.text")), lambda line, i: ~inside(i)), "\n")
    )
    return joined.select(
        *[text.alias("text") if c == "text" else F.col(f"d.`{c}`") for c in documents.columns],
        F.coalesce("c._removed", F.lit(0)).alias("removed_lines"),
    )
