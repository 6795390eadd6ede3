"""Approximate answers with bounded error, cheaper than their exact forms.

* Buyers per market: a count of distinct ids, which turns out exact.
* Heavy-hitter tracks: Spark's frequent-items sketch (``approx_top_k``), one per
  task, merged.
* Price percentiles per genre: from counts per price, which are few.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import as_double
from tillroll.sources.store import Store


def approx_buyers_per_market(invoice: DataFrame, buyer: DataFrame) -> DataFrame:
    """Buying customers per stored country (NULL as a group).

    Customer ids are unique in ``buyer``, so once each buying id is kept once,
    within every task first, a plain count is exact and costs less than a sketch.
    """
    sold = invoice.select("customer_id").distinct().join(buyer.select("customer_id", "country"), "customer_id")
    return sold.groupBy("country").agg(F.count(F.lit(1)).alias("buyers"))


def approx_top_tracks(store: Store, min_share: float = 0.01, counters: int = 10000) -> DataFrame:
    """Tracks whose estimated share of (unique, non-NULL-track) lines is >= ``min_share``.

    A sketch of ``counters`` items per task finds them; sketches are merged.
    """
    found = store.unique_lines().filter(F.col("track_id").isNotNull()).agg(
        F.expr(f"approx_top_k(track_id, {math.ceil(1 / min_share)}, {counters})").alias("top"), F.count(F.lit(1)).alias("n"))
    return (found.select("n", F.explode("top").alias("t")).filter(F.col("t.count") >= F.col("n") * min_share)
            .select(F.col("t.item").alias("track_id"), F.col("t.count").cast("bigint").alias("lines_estimate")))


def approx_price_percentiles_by_genre(store: Store) -> DataFrame:
    """Median and 90th percentile of charged price per genre name.

    Lines are counted per track and price before they meet the catalogue; the
    percentiles are the prices at which the running count reaches its share.
    """
    genres = store.genre.select("genre_id", F.col("name").alias("genre"))
    named = store.track.select("track_id", "genre_id").join(genres, "genre_id")
    prices = (store.unique_lines().filter(F.col("unit_price").isNotNull())
              .groupBy("track_id", "unit_price").agg(F.count(F.lit(1)).alias("n"))
              .join(named, "track_id").groupBy("genre", "unit_price").agg(F.sum("n").alias("n")))
    genre = Window.partitionBy("genre")
    ranked = prices.select("genre", as_double("unit_price").alias("price"), F.sum("n").over(genre).alias("total"),
                           F.sum("n").over(genre.orderBy("unit_price")).alias("reached"))
    return ranked.groupBy("genre").agg(*(
        F.min(F.when(F.col("reached") * 100 >= F.col("total") * percent, F.col("price"))).alias(f"p{percent}")
        for percent in (50, 90)))
