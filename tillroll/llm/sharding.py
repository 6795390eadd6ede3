"""Dividing a table into shards of nearly equal bytes along the order of a key.

Splitters are drawn from the keys, larger records being likelier, and cut the
key order into many small ranges. One count per range tells how many bytes lie
before it. A range that spans the edge of a shard holds too much for either
side: it is subdivided record by record. So every record gets the shard in
which its middle byte falls, and no two shards differ by more than about one
record.

Records with equal keys, or a null key, follow each other in an order taken
from their size and text; even if one key holds much of the table, it is
spread over ranges of its own. Null texts take one byte. An empty table has no
rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tillroll.llm.storage import saved

#: Bytes that a range should hold, and how many ranges there may be: the splitters are held by every task.
RANGE_BYTES, MOST_RANGES = 64 << 20, 1 << 16
#: Draws from the keys for each range.
DRAWS_PER_RANGE = 32


def choose_splitters(draws: pd.DataFrame, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and ties at the quantiles of drawn records, which stand for ``weight`` bytes each."""
    draws = draws.sort_values(["key", "tie"])
    passed = np.cumsum(draws["weight"].to_numpy())
    at = np.unique(np.searchsorted(passed, passed[-1] * np.arange(1, ranges) / ranges))
    return draws["key"].to_numpy()[at], draws["tie"].to_numpy()[at]


def range_of(keys: np.ndarray, ties: np.ndarray, splitter_keys: np.ndarray, splitter_ties: np.ndarray) -> np.ndarray:
    """The number of splitters at or below each (key, tie)."""
    below, upto = (np.searchsorted(splitter_keys, keys, side) for side in ("left", "right"))
    found = below.copy()
    for first in np.unique(below[below < upto]):  # keys that are splitters: their ties decide
        at = (below == first) & (upto > first)
        own = splitter_ties[first:upto[at][0]]
        found[at] = first + np.searchsorted(own, ties[at], "right")
    return found


def assign_shards(docs: DataFrame, shards: int = 8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per record: its size, text checksum, shard, and place within the shard, counted from 0.

    ``id_column`` is the (integer) key whose order the shards follow. The size
    is the text's UTF-8 bytes plus one.
    """
    key, text = docs[id_column], docs[text_column]
    records = saved(docs.select(
        key.alias("doc_id"), F.coalesce(key.cast("long"), F.lit(-(1 << 63))).alias("key"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(text, F.monotonically_increasing_id()).alias("tie")), "shard-keys")
    total = records.agg(F.sum("size")).first()[0] or 0
    ranges = min(MOST_RANGES, max(32 * shards, total // RANGE_BYTES))
    chance = F.least(F.lit(1.0), F.col("size") * (ranges * DRAWS_PER_RANGE / max(total, 1)))
    draws = records.where(F.rand(1) < chance).select("key", "tie", (F.col("size") / chance).alias("weight")).toPandas()
    splitter_keys, splitter_ties = choose_splitters(draws, ranges) if len(draws) else (np.zeros(0, np.int64),) * 2

    @pandas_udf("int")
    def range_number(keys: pd.Series, ties: pd.Series) -> pd.Series:
        return pd.Series(range_of(keys.to_numpy(), ties.to_numpy(), splitter_keys, splitter_ties))

    ranged = records.withColumn("range", range_number("key", "tie"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # at most MOST_RANGES rows
    starts = (ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
              .select("range", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
                      F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before")))
    within = Window.partitionBy("range").orderBy("key", "tie")
    middle = (F.col("bytes_before") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0))
              - F.col("size") / 2)
    placed = ranged.join(F.broadcast(starts), "range").select(
        "doc_id", "size", "text_crc32", F.floor(middle * shards / max(total, 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(within) - 1).alias("place"))
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))
