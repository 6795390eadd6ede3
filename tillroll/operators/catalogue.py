"""Questions about the wider catalogue: artists on playlists, and how copy-protected media sell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.sources.store import read_table, unique_lines

# SQL stating playlists, tracks and rank per artist.
ARTIST_PLAYLIST_REACH_SQL = """
WITH used AS (SELECT DISTINCT a.artist_id, p.playlist_id, t.track_id FROM playlist_track p
  JOIN playlist USING (playlist_id) JOIN track t USING (track_id) JOIN album b USING (album_id) JOIN artist a USING (artist_id)),
reach AS (SELECT artist_id, count(DISTINCT playlist_id) AS playlists, count(DISTINCT track_id) AS tracks FROM used GROUP BY 1)
SELECT artist_id, name, playlists, tracks, rank() OVER (ORDER BY playlists DESC) AS rank FROM reach JOIN artist USING (artist_id)
"""

# SQL stating lines per track by copy protection.
PROTECTED_MEDIA_POPULARITY_SQL = """
WITH sold AS (SELECT track_id, count(DISTINCT invoice_line_id) AS lines FROM invoice_line GROUP BY 1),
per_track AS (SELECT track_id, protected, coalesce(lines, 0) AS lines FROM track LEFT JOIN track_media USING (track_id)
  LEFT JOIN media_type USING (media_type_id) LEFT JOIN sold USING (track_id))
SELECT protected, count(*) AS tracks, count(*) FILTER (lines > 0) AS sold_tracks, CAST(sum(lines) AS BIGINT) AS lines,
  sum(lines) / count(*) AS lines_per_track, CAST(median(lines) AS DOUBLE) AS median_lines FROM per_track GROUP BY 1
"""


def artist_reach(entries: DataFrame, playlists: DataFrame, track: DataFrame, album: DataFrame, artist: DataFrame) -> DataFrame:
    """Every artist on a playlist, with distinct playlists and tracks, and a rank by playlists (ties share one).

    Entries count once, and only if their playlist, track, album and artist
    exist. Each entry meets the artist of its track; the distinct counts then
    come from two groupings, so a much-used artist never sits in one task.
    """
    artists = artist.select("artist_id", "name")
    credited = (track.select("track_id", "album_id").join(album.select("album_id", "artist_id"), "album_id")
                .join(artists.select("artist_id"), "artist_id").select("track_id", "artist_id"))
    used = (entries.select("playlist_id", "track_id").join(playlists.select("playlist_id"), "playlist_id", "left_semi")
            .join(credited, "track_id"))
    by_playlist = used.select("artist_id", "playlist_id").distinct().groupBy("artist_id").agg(F.count(F.lit(1)).alias("playlists"))
    by_track = used.select("artist_id", "track_id").distinct().groupBy("artist_id").agg(F.count(F.lit(1)).alias("tracks"))
    # Ranks follow from the number of artists per playlist count, which are few.
    levels = by_playlist.groupBy("playlists").agg(F.count(F.lit(1)).alias("artists"))
    above = Window.orderBy(F.col("playlists").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = levels.select("playlists", (F.coalesce(F.sum("artists").over(above), F.lit(0)) + 1).alias("rank"))
    return (by_playlist.join(by_track, "artist_id").join(ranks, "playlists").join(artists, "artist_id")
            .select("artist_id", "name", "playlists", "tracks", "rank"))


def popularity_by_protection(track: DataFrame, media: DataFrame, types: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines per track for protected, unprotected and unknown media; unsold tracks count as 0 lines."""
    sold = unique_lines(lines).groupBy("track_id").agg(F.count(F.lit(1)).alias("lines"))
    kinds = media.join(types.select("media_type_id", "protected"), "media_type_id").select("track_id", "protected")
    per_track = (track.select("track_id").join(kinds, "track_id", "left").join(sold, "track_id", "left")
                 .select("protected", F.coalesce("lines", F.lit(0)).alias("lines")))
    return per_track.groupBy("protected").agg(
        F.count(F.lit(1)).alias("tracks"), F.count_if(F.col("lines") > 0).alias("sold_tracks"), F.sum("lines").alias("lines"),
        F.avg("lines").alias("lines_per_track"), F.median("lines").alias("median_lines"))


def artist_playlist_reach(spark: SparkSession, root: str) -> DataFrame:
    """Which artist is used in the most playlists."""
    playlist_track, playlist, album, artist = (
        spark.read.parquet(f"{root}/{name}.parquet") for name in ("playlist_track", "playlist", "album", "artist"))
    return artist_reach(playlist_track, playlist, read_table(spark, root, "track"), album, artist)


def protected_media_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Whether tracks in protected media sell differently from others."""
    media, types = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("track_media", "media_type"))
    return popularity_by_protection(read_table(spark, root, "track"), media, types, read_table(spark, root, "invoice_line"))
