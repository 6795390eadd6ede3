"""Estimates for what comes next: returning customers, demand for new albums, and shifts in taste."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.shares import genre_names, lines_of_market
from tillroll.sources.store import Store

# SQL stating market lines per album and the estimate from other albums' tracks of the same genres.
NEW_ALBUM_DEMAND_SQL = """
WITH market AS (SELECT track_id, count(DISTINCT invoice_line_id) AS lines FROM invoice_line JOIN invoice USING (invoice_id)
  JOIN buyer USING (customer_id) WHERE country = 'USA' GROUP BY 1),
tracks AS (SELECT album_id, name, count(*) AS tracks, sum(coalesce(lines, 0)) AS lines
  FROM (SELECT track_id, album_id, genre_id FROM track WHERE album_id IS NOT NULL) LEFT JOIN genre USING (genre_id) LEFT JOIN market USING (track_id) GROUP BY 1, 2),
genres AS (SELECT name, sum(tracks) AS tracks, sum(lines) AS lines FROM tracks GROUP BY 1),
everything AS (SELECT sum(tracks) AS tracks, sum(lines) AS lines FROM tracks),
albums AS (SELECT album_id, sum(tracks) AS tracks, sum(lines) AS lines FROM tracks GROUP BY 1)
SELECT a.album_id, title, artist_id, CAST(a.tracks AS BIGINT) AS tracks, CAST(a.lines AS BIGINT) AS actual_lines,
  sum(t.tracks * coalesce((g.lines - t.lines) / nullif(g.tracks - t.tracks, 0), (e.lines - a.lines) / nullif(e.tracks - a.tracks, 0), 0)) AS expected_lines
FROM albums a JOIN tracks t USING (album_id) JOIN genres g ON g.name IS NOT DISTINCT FROM t.name, everything e LEFT JOIN album b ON b.album_id = a.album_id
GROUP BY ALL
"""


def return_rate_model(groups: pd.DataFrame) -> tuple[float, float]:
    """Prior purchases and the return rate per purchase that suit ``groups`` of past customers best.

    A group has ``purchases`` so far, ``customers`` and how many ``returned``.
    The chance to return is 1 - exp(-rate * (purchases + prior)). For each
    prior, the rate makes the mean chance equal to the share that returned;
    among these, the likeliest one counts.
    """
    n, customers, returned = (groups[name].to_numpy(dtype=float) for name in ("purchases", "customers", "returned"))
    share = (returned.sum() + 0.5) / (customers.sum() + 1)
    best = (-math.inf, 1.0, 0.0)
    for prior in (0.25, 0.5, 1, 2, 4, 8, 16, 32, 64, 128):
        low, high = 1e-9, 100.0
        for _ in range(80):
            rate = math.sqrt(low * high)
            mean = float((customers * -np.expm1(-rate * (n + prior))).sum() / customers.sum())
            low, high = (rate, high) if mean < share else (low, rate)
        away = np.maximum(rate * (n + prior), 1e-12)
        likelihood = float((returned * np.log(-np.expm1(-away)) - (customers - returned) * away).sum())
        best = max(best, (likelihood, float(prior), rate))
    return best[1], best[2]


def customer_return_chance(invoice: DataFrame, horizon_days: int = 90, as_of: dt.datetime | None = None) -> DataFrame:
    """Each customer's chance to buy again within the horizon after ``as_of``.

    ``as_of`` is by default the latest invoice date less the horizon. The model
    looks at the horizon before ``as_of``: how many of those who had bought so
    and so often by its start came back within it. Later invoices play no part.
    Customers enter the fit as one row per purchase count, on two leading digits.
    """
    horizon = F.make_dt_interval(F.lit(horizon_days))
    latest = F.lit(as_of).cast("timestamp_ntz") if as_of else F.max("invoice_date") - horizon
    span = invoice.agg(latest.alias("as_of"), F.min("invoice_date").alias("first"))
    past = invoice.select("customer_id", "invoice_date").join(F.broadcast(span)).where("invoice_date <= as_of")
    before = F.col("invoice_date") <= F.col("as_of") - horizon
    counts = past.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("past_invoices"), F.count_if(before).alias("purchases"),
        F.first(F.timestamp_diff("SECOND", F.col("first"), F.col("as_of"))).alias("seconds"))

    unit = F.pow(F.lit(10), F.greatest(F.floor(F.log10("purchases")) - 1, F.lit(0)))
    groups = (counts.where("purchases > 0").groupBy((F.floor(F.col("purchases") / unit) * unit).cast("long").alias("purchases"))
              .agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("past_invoices") > F.col("purchases")).alias("returned"),
                   F.max("seconds").alias("seconds")).orderBy("purchases").toPandas())
    if groups.empty:  # nobody to learn from
        return counts.select("customer_id", "past_invoices", F.lit(0.5).alias("return_chance"))
    prior, rate = return_rate_model(groups)
    seconds = float(groups["seconds"].max())
    rate *= 1 - horizon_days * 86400 / seconds  # the same purchases now spread over a longer time
    return counts.select("customer_id", "past_invoices", (-F.expm1(-rate * (F.col("past_invoices") + prior))).alias("return_chance"))


def new_album_demand(store: Store, album: DataFrame, market: str = "USA") -> DataFrame:
    """Lines each album sold in a market beside an estimate that doesn't know them.

    Each of its tracks counts with the mean lines of the tracks of the same
    genre in all other albums, or of all their tracks if none has that genre.
    Sums over all albums less the album's own give these means in one pass.
    """
    sold = lines_of_market(store, market).groupBy("track_id").agg(F.count(F.lit(1)).alias("lines"))
    tracks = (store.track.where("album_id IS NOT NULL").select("track_id", "album_id").join(genre_names(store), "track_id", "left")
              .join(sold, "track_id", "left").groupBy("album_id", "genre")
              .agg(F.count(F.lit(1)).alias("tracks"), F.coalesce(F.sum("lines"), F.lit(0)).alias("lines")))
    genres = tracks.groupBy(F.col("genre").alias("name")).agg(F.sum("tracks").alias("genre_tracks"), F.sum("lines").alias("genre_lines"))
    totals = genres.agg(F.sum("genre_tracks").alias("all_tracks"), F.sum("genre_lines").alias("all_lines"))
    own = Window.partitionBy("album_id")
    rows = (tracks.withColumns({"own_tracks": F.sum("tracks").over(own), "own_lines": F.sum("lines").over(own)})
            .join(genres, F.col("genre").eqNullSafe(F.col("name"))).join(F.broadcast(totals)))
    of_genre = F.try_divide(F.col("genre_lines") - F.col("lines"), F.col("genre_tracks") - F.col("tracks"))
    of_all = F.try_divide(F.col("all_lines") - F.col("own_lines"), F.col("all_tracks") - F.col("own_tracks"))
    albums = rows.groupBy("album_id").agg(F.sum("tracks").alias("tracks"), F.sum("lines").alias("actual_lines"),
                                          F.sum(F.col("tracks") * F.coalesce(of_genre, of_all, F.lit(0.0))).alias("expected_lines"))
    return albums.join(album.select("album_id", "title", "artist_id"), "album_id", "left").select(
        "album_id", "title", "artist_id", "tracks", "actual_lines", "expected_lines")


def levels_of(series: np.ndarray, least: int = 3) -> list[tuple[int, int]]:
    """The division of a series into levels (first, end) with the least cost.

    A level costs the squared distances from its mean; each level after the
    first costs 4 * v * ln(n) more, where v is half the mean squared step. Of
    equally good divisions, the one with fewest levels and earliest starts counts.
    """
    n = len(series)
    if n < 2 * least or np.ptp(series) == 0:
        return [(0, n)]
    price = 4 * np.mean(np.diff(series) ** 2) / 2 * math.log(n)
    slack = 1e-9 * float(np.sum((series - series.mean()) ** 2))
    best: dict[int, tuple[float, list[int]]] = {0: (-price, [])}  # end: cost and starts
    for end in range(least, n + 1):
        for first in sorted(best):
            if end - first < least:
                continue
            part = series[first:end]
            cost, starts = best[first][0] + price + float(np.sum((part - part.mean()) ** 2)), [*best[first][1], first]
            if end not in best or cost < best[end][0] - slack or cost <= best[end][0] + slack and (
                    (len(starts), starts) < (len(best[end][1]), best[end][1])):
                best[end] = cost, starts
    starts = best[n][1]
    return list(zip(starts, [*starts[1:], n]))


def genre_trend_breaks(store: Store, market: str = "USA") -> DataFrame:
    """Levels of each genre's monthly share of the lines sold in a market.

    Lines are counted per month and track before they meet the genres. Every
    genre's series has one value per month, so it fits into one task however
    many lines there are.
    """
    lines = lines_of_market(store, market).join(
        store.invoice.select("invoice_id", F.to_date(F.date_trunc("month", F.to_date("invoice_date"))).alias("month")), "invoice_id")
    counted = (lines.groupBy("month", "track_id").agg(F.count(F.lit(1)).alias("lines")).join(genre_names(store), "track_id", "left")
               .groupBy("month", "genre").agg(F.sum("lines").alias("lines")))
    months = counted.groupBy("month").agg(F.sum("lines").alias("all_lines"))
    calendar = months.agg(F.collect_list(F.struct("month", "all_lines"))).scalar()
    sold = counted.where("genre IS NOT NULL").groupBy("genre").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "lines"))).alias("sold"), F.first(calendar).alias("calendar"))
    series = sold.select("genre", "sold", F.inline("calendar")).select(
        "genre", "month", (F.coalesce(F.try_element_at("sold", "month"), F.lit(0)) / F.col("all_lines")).alias("share"))

    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("month")
        shares, months = rows["share"].to_numpy(), rows["month"].to_numpy()
        found = [(rows["genre"].iloc[0], months[first], months[end - 1], end - first, float(shares[first:end].mean()))
                 for first, end in levels_of(shares)]
        return pd.DataFrame(found, columns=["genre", "from_month", "to_month", "months", "mean_share"])

    return series.groupBy("genre").applyInPandas(divide, "genre string, from_month date, to_month date, months int, mean_share double")
