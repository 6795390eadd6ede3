"""Preparing a document corpus for training, stage by stage.

Each stage reads what the one before it kept, so a stopped run loses one stage
at most. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, line_cleaning, near_duplicates, repeated_passages, sentence_pieces
from tillroll.llm.storage import saved
from tillroll.session import fresh_location


def clean_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove failing lines, and the documents that consist mostly of them."""
    return line_cleaning.clean_documents(docs, notices=line_cleaning.learn_notices(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares 80 in 100 of its five-word shingles.

    That is the one with the smallest id. Rows are told apart by a key of their
    own, as ids may be missing or stand for several texts.
    """
    key = "row_key" + "_" * max(map(len, docs.columns))  # longer than any name there
    rows = saved(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-documents")
    groups = near_duplicates.near_duplicates(rows, words=5, percent=80, id_column=key).select(
        F.col("doc_id").alias(key), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", key))
    kept = rows.select(key, "doc_id").join(groups, key).groupBy("component_id").agg(first.alias("first"))
    return rows.join(kept.select(F.col("first").getField(key).alias(key)), key, "left_semi").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut out the passages of 200 bytes or more, some 30 to 40 words, that occur more than once."""
    return repeated_passages.remove_repeats(docs, length=200)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents of which at least one word in twenty lies in a benchmark passage."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The SentencePiece ids of what is left, and their digests."""
    return sentence_pieces.encode_and_decode(docs, with_ids=True).drop("decoded")


STAGES = [
    ("quality rules", clean_lines),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of a folder, each written and read again."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_location(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
