"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, as
``(spark, docs, sf_dir)``, and returns those that stay, with the columns of
``documents``; the last returns token sequences. ``sf_dir`` is the folder that
holds the tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwise.llm import quality
from tickwise.llm.decontamination import benchmark_matches
from tickwise.llm.line_runs import without_repeated_runs
from tickwise.llm.near_duplicates import near_duplicates
from tickwise.llm.packing import packed
from tickwise.llm.storage import read_corpus, stored

#: Documents that score below this are rejected.
LEAST_QUALITY = 0.5
#: Benchmark items of fewer words are common phrases too; they remove only a
#: document that consists of them alone.
LEAST_LEAK_WORDS = 6


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject. It learns from
    the labels of the documents at hand; without any it rejects nothing."""
    model = quality.train(docs, read_corpus(spark, sf_dir, "labels"))
    place = "_score_of_text"
    scored = quality.score(docs, model, place)
    return scored.where(F.col(place) >= LEAST_QUALITY).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds. Those that
    consist of such passages go."""
    cleaned = without_repeated_runs(docs).where("removed_lines = 0 or text <> ''")
    n_chars = F.when(F.col("removed_lines") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", n_chars).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: 80 % of the distinct
    five-word sequences in common. Rows without doc_id stay."""
    kept = near_duplicates(docs, shingle_words=5, similarity=0.8).where("kept and doc_id is not null")
    first = docs.join(kept.select("doc_id").hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return first.select(docs.columns).unionByName(docs.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item of ``LEAST_LEAK_WORDS`` words or
    more, and are none themselves. Rows without doc_id, which
    cannot be told apart, go if any of them holds one."""
    matches = benchmark_matches(docs, read_corpus(spark, sf_dir, "benchmark"))
    matches = matches.where((F.col("item_words") >= LEAST_LEAK_WORDS) | (F.col("item_words") == F.col("text_words")))
    leaks = stored(matches.select("doc_id").distinct(), "leaks")
    leaks = leaks.withColumnRenamed("doc_id", "_leak")
    return docs.join(leaks, F.col("doc_id").eqNullSafe(F.col("_leak")), "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in training sequences, one row per piece."""
    return packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k"))


STAGES = [
    ("quality", keep_good),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_each),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``; each result is written
    and read again, so that a stage starts from files."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
