"""Jobs that apply the corpus operators to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwise.llm import quality
from tickwise.llm.decontamination import benchmark_matches
from tickwise.llm.divergence import source_divergence
from tickwise.llm.importance import resampled
from tickwise.llm.language_model import backoff_scores
from tickwise.llm.line_runs import without_repeated_runs
from tickwise.llm.near_duplicates import near_duplicates
from tickwise.llm.packing import packed
from tickwise.llm.sharding import document_records, sharded
from tickwise.llm.similarity_join import similar_documents
from tickwise.llm.storage import read_corpus
from tickwise.llm.wrappers import main_text


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 80 % of their distinct word pairs."""
    return near_duplicates(read_corpus(spark, root, "documents"), shingle_words=2, similarity=0.8)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with its edit distance."""
    return benchmark_matches(read_corpus(spark, root, "documents"), read_corpus(spark, root, "benchmark"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, by a model of three quarters of the labels;
    the rest (``held_out``) can test it."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = read_corpus(spark, root, "documents")
    model = quality.train(documents, read_corpus(spark, root, "labels").where(~held_out))
    return quality.score(documents.select("doc_id", "text"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def corpus_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """How well the rest of the corpus predicts each document."""
    return backoff_scores(read_corpus(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    return packed(read_corpus(spark, root, "documents"), vocabulary, with_ids=False).drop("ids")


def unrepeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that occur in an earlier one."""
    documents = read_corpus(spark, root, "documents").select("doc_id", "text")
    return without_repeated_runs(documents)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Documents dealt to 24 shards with equally many bytes each."""
    placed = sharded(document_records(read_corpus(spark, root, "documents")), 24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    pages = main_text(read_corpus(spark, root, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def source_audit(spark: SparkSession, root: str) -> DataFrame:
    """How each source's vocabulary differs from the others of its language."""
    return source_divergence(read_corpus(spark, root, "documents"))


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents tied by 80 % of their distinct five-word sequences."""
    return similar_documents(read_corpus(spark, root, "documents"))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """The twentieth of the documents that is drawn for its likeness to the benchmark."""
    return resampled(read_corpus(spark, root, "documents"), read_corpus(spark, root, "benchmark"))
