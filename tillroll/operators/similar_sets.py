"""Pairs of sets that share most of their members, such as playlists saved again with few changes.

Two sets of which at least 80 in 100 of all members are in both must share a
member among the rarest ones of each, a fifth of the set and one more. So only
sets that meet in such a rare member, and whose sizes allow it, are compared in
full. Equal sets are compared once for all their copies and expanded at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# SQL stating pairs of playlists of which 80 in 100 tracks are in both.
PLAYLIST_NEAR_COPIES_SQL = """
WITH entries AS (SELECT DISTINCT playlist_id, track_id FROM playlist_track WHERE track_id IS NOT NULL),
sizes AS (SELECT playlist_id, count(*) AS n FROM entries GROUP BY 1),
common AS (SELECT a.playlist_id AS playlist_a, b.playlist_id AS playlist_b, count(*) AS shared
  FROM entries a JOIN entries b ON a.track_id = b.track_id AND a.playlist_id < b.playlist_id GROUP BY 1, 2)
SELECT playlist_a, playlist_b, shared, CAST(shared AS DOUBLE) / (a.n + b.n - shared) AS similarity
FROM common JOIN sizes a ON a.playlist_id = playlist_a JOIN sizes b ON b.playlist_id = playlist_b
WHERE 10 * shared >= 8 * (a.n + b.n - shared)
"""

#: Copies of one set paired with all others of their class in one task.
COPIES_PER_TASK = 1000


def _least_partner(size, percent: int):
    """The smallest size a set can have to be similar to one of ``size``."""
    return F.floor((size * percent + 99) / 100)


def with_possible_partners(sizes: DataFrame, percent: int) -> DataFrame:
    """Rows of ``sizes`` (with ``n``) for which another set of a similar enough size exists.

    Sets of unusual size, such as a list of everything, drop out here. The
    window runs over the distinct sizes, which are few.
    """
    by_size = sizes.groupBy("n").agg(F.count(F.lit(1)).alias("sets"))
    order = Window.orderBy("n")
    below, above = F.lag("n").over(order), F.lead("n").over(order)
    partnered = (F.col("sets") > 1) | (below >= _least_partner(F.col("n"), percent)) | (F.col("n") >= _least_partner(above, percent))
    return sizes.join(by_size.select("n", partnered.alias("partnered")).where("partnered").select("n"), "n", "left_semi")


def similar_classes(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of different sets (``a``, ``b``) with the number of ``shared`` members and their sizes.

    ``members`` has ``id``, ``item`` and the set's size ``n``. No two sets are equal.
    """
    frequency = members.groupBy("item").agg(F.count(F.lit(1)).alias("frequency"))
    place = F.row_number().over(Window.partitionBy("id").orderBy("frequency", "item"))
    rare = (members.join(frequency, "item").withColumn("place", place)
            .where(F.col("place") <= F.col("n") - _least_partner(F.col("n"), percent) + 1))
    left, right = (rare.select("item", F.col("id").alias(side), F.col("n").alias(f"n_{side}")) for side in "ab")
    fits = (F.col("n_a") < F.col("n_b")) | (F.col("n_a") == F.col("n_b")) & (F.col("a") < F.col("b"))
    candidates = (left.join(right, "item").where(fits & (F.col("n_a") >= _least_partner(F.col("n_b"), percent)))
                  .select("a", "b", "n_a", "n_b").distinct())
    of_a, of_b = (members.select(F.col("id").alias(side), "item") for side in "ab")
    shared = candidates.join(of_a, "a").join(of_b, ["b", "item"]).groupBy("a", "b", "n_a", "n_b").agg(F.count(F.lit(1)).alias("shared"))
    return shared.where(100 * F.col("shared") >= percent * (F.col("n_a") + F.col("n_b") - F.col("shared")))


def similar_sets(entries: DataFrame, set_column: str, item_column: str, percent: int = 80) -> DataFrame:
    """All pairs of sets of which at least ``percent`` in 100 items are in both.

    Columns: ``a`` and ``b`` (a < b), ``shared`` items and ``similarity``, shared
    items over all items of either. Repeated entries count once, missing items not at all.
    """
    entries = entries.select(F.col(set_column).alias("id"), F.col(item_column).alias("item")).dropna().distinct()
    sizes = entries.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("item")).alias("sum1"), F.bit_xor(F.xxhash64(F.lit(1), "item")).alias("sum2"))
    copies = with_possible_partners(sizes, percent)
    classes = copies.groupBy("n", "sum1", "sum2").agg(F.min("id").alias("class"), F.count(F.lit(1)).alias("copies"))
    member_of = copies.join(classes, ["n", "sum1", "sum2"]).select("id", "class", "copies", "n")

    members = entries.join(classes.select(F.col("class").alias("id"), "n"), "id")
    found = similar_classes(members, percent).select("a", "b", "shared", (F.col("n_a") + F.col("n_b") - F.col("shared")).alias("either"))
    same = classes.where("copies > 1").select(F.col("class").alias("a"), F.col("class").alias("b"), F.col("n").alias("shared"), F.col("n").alias("either"))

    # A large class is dealt out in parts, each of which meets the other class whole.
    parts = F.floor(F.col("copies") / COPIES_PER_TASK)
    dealt = member_of.select(F.col("class").alias("a"), F.col("id").alias("id_a"), F.pmod(F.xxhash64("id"), parts + 1).alias("part"))
    of_a = member_of.select(F.col("class").alias("a"), parts.alias("parts")).distinct()
    split = found.union(same).join(of_a, "a").withColumn("part", F.explode(F.sequence(F.lit(0), "parts")))
    others = member_of.select(F.col("class").alias("b"), F.col("id").alias("id_b"))
    pairs = split.join(dealt, ["a", "part"]).join(others, "b").where("a != b OR id_a < id_b")
    return pairs.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b"), "shared",
                        (F.col("shared") / F.col("either")).alias("similarity"))


def playlist_near_copies(playlist_track: DataFrame, percent: int = 80) -> DataFrame:
    """Playlists that are another one saved again, unchanged or nearly so."""
    return similar_sets(playlist_track, "playlist_id", "track_id", percent).withColumnsRenamed({"a": "playlist_a", "b": "playlist_b"})
