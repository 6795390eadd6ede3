"""Corpus jobs over the tables in a folder: ``(spark, root) -> DataFrame``.

Each reads ``documents`` (and ``labels`` or ``benchmark`` where it needs them)
whole and returns one row per document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (decontamination, importance_resampling, line_cleaning, near_duplicates, repeated_lines,
                          repeated_passages, sentence_pieces, sharding, token_counts, token_files, toxicity)
from tillroll.session import fresh_location


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity scores of all documents, learned from the labelled ones that aren't held out."""
    docs = _table(spark, root, "documents")
    return toxicity.score_documents(docs, toxicity.learn(docs, _table(spark, root, "labels")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Line-first quality verdicts with the counts behind them; notices are learned from all documents."""
    docs = _table(spark, root, "documents")
    return line_cleaning.quality_report(docs, notices=line_cleaning.learn_notices(docs)).drop("cleaned")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each document, counted without making them."""
    return token_counts.count_tokens(_table(spark, root, "documents"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of each document and the text decoded from them, as digests."""
    return sentence_pieces.encode_and_decode(_table(spark, root, "documents"))


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' ids to compressed files and read them back."""
    path = fresh_location(spark, "token-files")
    token_files.write_token_files(_table(spark, root, "documents"), path)
    return token_files.read_token_files(spark, path)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Deal documents to eight shards of nearly equal bytes."""
    shards = sharding.assign_shards(_table(spark, root, "documents"), shards=8)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 80 in 100 of their two-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"), words=2, percent=80)


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that lie in passages of the benchmark, and the items these come from."""
    found = decontamination.find_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                        decontamination.contaminated().alias("contaminated"))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the passages that occur more than once."""
    return repeated_passages.repeat_report(_table(spark, root, "documents"))


def document_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the lines that three or more documents share."""
    found = repeated_lines.drop_repeated_lines(_table(spark, root, "documents"), least_documents=3, least_length=20)
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def document_resampling(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the documents, drawn with a preference for those that resemble the benchmark."""
    return importance_resampling.resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"), percent=25)
