"""Choosing documents that resemble a target text collection.

Each document gets a weight: how much likelier its words and word pairs are in
the target than in the corpus, on average. Random noise of a fixed shape is
added, and the highest sums are drawn. That equals drawing without replacement
with chances in proportion to the weights' exponentials, so the result is
varied but leans to the target.

A feature is one word or two neighbouring ones, counted in one of ``BUCKETS``
by its checksum. Words are runs of digits, Latin letters (A to Z in small
letters) and characters beyond ASCII. Batches go through Arrow's own functions:
lower-casing, splitting, flattening and numbering of distinct words. Pairs are
made of neighbouring word numbers, so each distinct word or pair is hashed once
a batch.

Null and empty texts have no features and weigh 0. A row without an id gets no
noise, so it has no score and isn't drawn. Rows that share id and text share
their score, and each counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.llm.arrow import result_schema, steps
from tillroll.llm.storage import saved

BUCKETS = 10_000
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Text bytes numbered together: more of them share more words and pairs.
STEP_BYTES = 4 << 20


def feature_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all single words, then of all pairs; the text each belongs to; and each text's words."""
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), pattern=BETWEEN_WORDS)
    words, text_of = pc.list_flatten(lists), pc.list_parent_indices(lists)
    filled = pc.not_equal(words, "")  # a text may begin or end with other characters
    numbered, text_of = words.filter(filled).dictionary_encode(), text_of.filter(filled).to_numpy()
    number = numbered.indices.to_numpy().astype(np.int64)
    distinct = [word.encode() for word in numbered.dictionary.to_pylist()]
    sums = [crc32(word) for word in distinct]

    inside = text_of[1:] == text_of[:-1]
    pairs, pair = np.unique((number[:-1] * len(distinct) + number[1:])[inside], return_inverse=True)
    first, second = np.divmod(pairs, max(len(distinct), 1))
    behind = [b" " + word for word in distinct]
    pair_sums = np.fromiter((crc32(behind[b], sums[a]) for a, b in zip(first.tolist(), second.tolist())),
                            dtype=np.int64, count=len(pairs))
    buckets = np.concatenate([np.array(sums, dtype=np.int64)[number], pair_sums[pair]]) % BUCKETS
    return buckets, np.concatenate([text_of, text_of[1:][inside]]), np.bincount(text_of, minlength=len(texts))


def count_features(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for part in steps(batch, "text", STEP_BYTES):
                counts += np.bincount(feature_buckets(part.column("text"))[0], minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    texts = docs.select(docs[text_column].cast("string").alias("text"))
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for row in texts.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def gains_of(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, the logarithm of how much likelier it is in the target, in thousandths, rounded down."""
    all_source, all_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], dtype=np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: ``n_words``, ``n_features`` and ``weight``, the mean gain of its features, rounded down."""
    rows = docs.select(docs[id_column].alias("doc_id"), docs[text_column].cast("string").alias("text"))
    schema = result_schema(rows, "n_words long, n_features long, weight long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        for batch in batches:
            for part in steps(batch, "text", STEP_BYTES):
                buckets, text_of, n_words = feature_buckets(part.column("text"))
                n_features = np.bincount(text_of, minlength=part.num_rows)
                total = np.zeros(part.num_rows, dtype=np.int64)
                np.add.at(total, text_of, gains[buckets])
                columns = n_words, n_features, total // np.maximum(n_features, 1)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns)], schema=arrow)

    return rows.mapInArrow(run, schema)


def with_noise(weighed: DataFrame, seed: int) -> DataFrame:
    """Add ``score``: the weight and Gumbel noise that depends on seed and id only, in thousandths."""
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / 2.0**32)))
    return weighed.withColumn("score", F.col("weight") + noise)


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Per document: ``n_features``, ``weight``, ``score`` and ``rank`` among those drawn, else null.

    Of the documents with at least ``least_words`` words, ``percent`` in 100 are
    drawn: the highest scores, of equal ones those with smaller ids. Both tables
    have a column ``text``, ``docs`` also ``doc_id``.

    Scores are whole numbers within a few ten thousand, so counts by score say
    how many documents rank before each. Only documents of equal score, which
    the noise spreads thinly, are sorted together.
    """
    scored = saved(with_noise(weigh(docs, gains_of(count_features(docs), count_features(target))), seed), "scored-documents")
    eligible = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    counts = scored.where(eligible).groupBy("score").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")
    quota = F.sum("n").over(Window.partitionBy()) * percent
    places = F.broadcast(counts.select("score", before.alias("before"), F.floor(quota / 100).alias("quota")))

    placed = scored.join(places, "score", "left").withColumn("drawn", F.coalesce(eligible & (F.col("before") < F.col("quota")), F.lit(False)))
    place = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    columns = ["doc_id", "n_features", "weight", "score"]
    drawn = placed.where("drawn").withColumn("place", place).select(*columns, F.when(F.col("place") <= F.col("quota"), F.col("place")).alias("rank"))
    return drawn.union(placed.where("NOT drawn").select(*columns, F.lit(None).cast("long").alias("rank")))
