"""Category shares: which genres sell, in one market or all of them.

Lines are counted per track first (a partial aggregate before any shuffle, so
the store's hit single costs one row per task, not a tenth of the data), then
the small per-track counts are joined to the catalog. The denominator is every
line of the market, including lines whose track or genre is missing; it is
taken from the same per-track counts, so the fact table is scanned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import as_double, money, percent_label, ratio
from tillroll.sources.store import Store, unique_lines

# SQL stating the ten best-selling genres in the USA (default parameters),
# written for DuckDB over the six store tables registered under their names.
CATEGORY_SHARE_SQL = """
WITH sold AS (
  SELECT DISTINCT invoice_line_id, track_id FROM invoice_line
  WHERE invoice_id IN (SELECT invoice_id FROM invoice JOIN buyer USING (customer_id)
                       WHERE buyer.country = 'USA')),
per_genre AS (
  SELECT genre.name AS genre, count(*) AS n
  FROM sold JOIN track USING (track_id) JOIN genre USING (genre_id)
  GROUP BY genre.name)
SELECT genre, CAST(n AS BIGINT) AS tracks_sold,
       n / CAST((SELECT count(*) FROM sold) AS DOUBLE) AS percentage_sold
FROM per_genre
ORDER BY n DESC, genre ASC NULLS LAST
LIMIT 10
"""

# SQL stating the combined share of Punk, Blues and Pop among USA lines.
COMBINED_CATEGORY_SHARE_SQL = """
WITH sold AS (
  SELECT DISTINCT invoice_line_id, track_id FROM invoice_line
  WHERE invoice_id IN (SELECT invoice_id FROM invoice JOIN buyer USING (customer_id)
                       WHERE buyer.country = 'USA')),
named AS (
  SELECT sold.invoice_line_id, genre.name AS genre
  FROM sold LEFT JOIN track USING (track_id) LEFT JOIN genre USING (genre_id))
SELECT 'Punk, Blues, Pop' AS genres,
       CAST(count(*) FILTER (WHERE genre IN ('Punk', 'Blues', 'Pop')) AS BIGINT) AS tracks_sold,
       CAST(count(*) FILTER (WHERE genre IN ('Punk', 'Blues', 'Pop')) AS DOUBLE)
         / NULLIF(count(*), 0) AS percentage_sold
FROM named
"""

# SQL stating the top ten genres of every market at once.
CATEGORY_SHARE_BY_MARKET_SQL = """
WITH lines AS (SELECT DISTINCT invoice_line_id, invoice_id, track_id FROM invoice_line),
market AS (
  SELECT b.country, l.track_id FROM lines l
  JOIN invoice i ON i.invoice_id = l.invoice_id
  JOIN buyer b ON b.customer_id = i.customer_id
  WHERE b.country IS NOT NULL),
totals AS (SELECT country, count(*) AS n FROM market GROUP BY country),
per_genre AS (
  SELECT m.country, g.name AS genre, count(*) AS tracks_sold
  FROM market m JOIN track t ON t.track_id = m.track_id
  JOIN genre g ON g.genre_id = t.genre_id
  GROUP BY m.country, g.name),
ranked AS (
  SELECT p.country, p.genre, p.tracks_sold, CAST(p.tracks_sold AS DOUBLE) / t.n AS percentage_sold,
         row_number() OVER (PARTITION BY p.country ORDER BY p.tracks_sold DESC, p.genre ASC NULLS LAST) AS rank
  FROM per_genre p JOIN totals t ON t.country = p.country)
SELECT country, genre, CAST(tracks_sold AS BIGINT) AS tracks_sold, percentage_sold, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= 10
"""

# SQL stating line revenue and its share per genre name over all markets.
GENRE_REVENUE_SQL = """
WITH lines AS (SELECT DISTINCT invoice_line_id, track_id, unit_price, quantity FROM invoice_line),
named AS (
  SELECT g.name AS genre, l.unit_price * l.quantity AS amount
  FROM lines l LEFT JOIN track t ON t.track_id = l.track_id
  LEFT JOIN genre g ON g.genre_id = t.genre_id),
per_genre AS (SELECT genre, count(*) AS lines, sum(amount) AS revenue FROM named GROUP BY genre)
SELECT genre, CAST(lines AS BIGINT) AS lines, CAST(revenue AS DOUBLE) AS revenue,
       CAST(revenue AS DOUBLE) / NULLIF(CAST((SELECT sum(revenue) FROM per_genre) AS DOUBLE), 0) AS share
FROM per_genre
"""

# SQL stating the share labels of the USA top ten.
SHARE_LABELS_SQL = """
WITH top AS (""" + CATEGORY_SHARE_SQL + """)
SELECT genre, tracks_sold, CAST(trunc(percentage_sold * 100) AS BIGINT)::VARCHAR || '%' AS label FROM top
"""

# SQL stating reading Rock's share of the USA top ten.
LOOKUP_BY_LABEL_SQL = """
WITH top AS (""" + CATEGORY_SHARE_SQL + """)
SELECT genre, percentage_sold FROM top WHERE genre = 'Rock'
"""


def market_invoice_ids(store: Store, market_filter) -> DataFrame:
    """Invoice ids (with the customer's country) of customers passing ``market_filter``."""
    customers = store.buyer.filter(market_filter).select("customer_id", "country")
    return (store.invoice.select("invoice_id", "customer_id")
            .join(customers, "customer_id")
            .select("invoice_id", "country"))


def genre_names(store: Store) -> DataFrame:
    """track_id -> genre name, for tracks whose genre exists."""
    genres = store.genre.select("genre_id", F.col("name").alias("genre"))
    return store.track.select("track_id", "genre_id").join(genres, "genre_id").select("track_id", "genre")


def _ranked_shares(per_track: DataFrame, store: Store, by: list[str], k: int | None) -> DataFrame:
    """Per-genre counts and shares from per-(group, track) line counts.

    ``per_track`` has the ``by`` columns, track_id (NULL allowed) and lines.
    Lines without a known genre stay in the denominator.
    """
    named = per_track.join(genre_names(store), "track_id", "left")
    per_genre = (named
                 .groupBy(*by, F.col("genre").isNotNull().alias("_named"), "genre")
                 .agg(F.sum("lines").alias("tracks_sold")))
    # One row per genre name (plus one for unnamed lines) and group: small,
    # bounded by the genre table, so the group window below is cheap.
    group = Window.partitionBy(*by) if by else Window.partitionBy()
    shares = (per_genre
              .withColumn("_total", F.sum("tracks_sold").over(group))
              .filter("_named")
              .select(*by, "genre", "tracks_sold",
                      ratio("tracks_sold", "_total").alias("percentage_sold")))
    if k is None:
        return shares
    order = [F.col("tracks_sold").desc(), F.col("genre").asc_nulls_last()]
    if by:
        rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        return shares.withColumn("rank", rank).filter(F.col("rank") <= k)
    return shares.orderBy(*order).limit(k)


def category_share_of_lines(store: Store, market_lines: DataFrame, k: int = 10) -> DataFrame:
    """Top-k genres by line count among ``market_lines`` with their shares."""
    per_track = market_lines.groupBy("track_id").agg(F.count(F.lit(1)).alias("lines"))
    top = _ranked_shares(per_track, store, [], k)
    return top.select("genre", F.col("tracks_sold").cast("bigint"), "percentage_sold")


def lines_of_market(store: Store, market: str) -> DataFrame:
    """Unique lines whose invoice's customer has ``market`` as country, exactly.

    The market's invoices are applied first, as a semi join, so only that
    market's lines are shuffled for de-duplication. The invoices are hashed
    and the lines stream past them, so no task holds its lines to sort them.
    """
    invoices = market_invoice_ids(store, F.col("country") == F.lit(market)).select("invoice_id").hint("shuffle_hash")
    if store.clean_lines is not None:
        return store.clean_lines.join(invoices, "invoice_id", "left_semi")
    return unique_lines(store.invoice_line.join(invoices, "invoice_id", "left_semi"))


def category_share(store: Store, market: str = "USA", k: int = 10) -> DataFrame:
    """The k genres with most lines sold in ``market`` and their share of its lines.

    Columns: genre, tracks_sold, percentage_sold (a fraction). Rows are in
    rank order: most lines first, ties by genre name.
    """
    top = category_share_of_lines(store, lines_of_market(store, market), k)
    return top.orderBy(F.col("tracks_sold").desc(), F.col("genre").asc_nulls_last())


def category_share_by_market(store: Store, k: int = 10) -> DataFrame:
    """category_share for every non-NULL market at once, with a rank column."""
    invoices = market_invoice_ids(store, F.col("country").isNotNull())
    lines = store.unique_lines().select("invoice_id", "track_id").join(invoices, "invoice_id")
    per_track = lines.groupBy("country", "track_id").agg(F.count(F.lit(1)).alias("lines"))
    ranked = _ranked_shares(per_track, store, ["country"], k)
    return ranked.select("country", "genre", F.col("tracks_sold").cast("bigint"),
                         "percentage_sold", F.col("rank").cast("int"))


def combined_category_share(store: Store, genres: list[str], market: str = "USA") -> DataFrame:
    """The lines of ``genres`` together, and their share of all lines sold in ``market``.

    One row: genres (the names, comma-separated), tracks_sold and
    percentage_sold (a fraction of every line in the market, lines of
    unknown tracks or genres included). Lines are counted per track first,
    then meet the genre names in one aggregate.
    """
    per_track = (lines_of_market(store, market)
                 .groupBy("track_id").agg(F.count(F.lit(1)).alias("lines")))
    named = per_track.join(genre_names(store), "track_id", "left")
    chosen = F.when(F.col("genre").isin(list(genres)), F.col("lines")).otherwise(F.lit(0))
    totals = named.agg(F.sum(chosen).alias("chosen"), F.sum("lines").alias("all_lines"))
    return totals.select(F.lit(", ".join(genres)).alias("genres"),
                         F.coalesce(F.col("chosen"), F.lit(0)).cast("bigint").alias("tracks_sold"),
                         ratio("chosen", "all_lines").alias("percentage_sold"))


def sampled_category_share(store: Store, market: str = "USA", fraction: float = 0.1,
                           seed: int = 17, k: int = 10) -> DataFrame:
    """Estimate category_share from a uniform sample of lines.

    Each line is kept when a seeded hash of its invoice_line_id falls below
    ``fraction``. The decision depends only on the id, so repeated deliveries
    of a line are kept or dropped together, the sample can be taken before
    de-duplication (shrinking that shuffle by the sampling fraction) and a
    seed gives the same rows whatever the partitioning.
    """
    unit = (F.xxhash64(F.col("invoice_line_id"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
            .cast("double") / float(1 << 53))
    sampled = store.invoice_line.filter(unit < F.lit(fraction))
    invoices = market_invoice_ids(store, F.col("country") == F.lit(market)).select("invoice_id")
    lines = unique_lines(sampled.join(invoices, "invoice_id", "left_semi"))
    top = category_share_of_lines(store, lines, k)
    return (top.select("genre",
                       (as_double("tracks_sold") / F.lit(fraction)).alias("tracks_sold_estimate"),
                       F.col("percentage_sold").alias("share_estimate"))
            .orderBy(F.col("tracks_sold_estimate").desc(), F.col("genre").asc_nulls_last()))


def genre_revenue(store: Store) -> DataFrame:
    """Line revenue (price x quantity) and its share per genre name, all markets."""
    lines = store.unique_lines()
    per_track = (lines.groupBy("track_id")
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.sum(money("unit_price") * F.col("quantity")).alias("revenue")))
    named = per_track.join(genre_names(store), "track_id", "left")
    per_genre = named.groupBy("genre").agg(F.sum("lines").alias("lines"),
                                           F.sum("revenue").alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy())
    return per_genre.select("genre", F.col("lines").cast("bigint"),
                            as_double("revenue").alias("revenue"),
                            ratio("revenue", total).alias("share"))


def share_labels(shares: DataFrame) -> DataFrame:
    """Chart labels for a category_share result: '55%' for 0.5556 (truncated)."""
    return shares.select("genre", "tracks_sold", percent_label("percentage_sold").alias("label"))


def lookup_by_label(shares: DataFrame, genre: str) -> DataFrame:
    """The row of a category_share result whose genre equals ``genre`` exactly."""
    return shares.filter(F.col("genre") == F.lit(genre)).select("genre", "percentage_sold")


# SQL stating each genre's share of the catalogue beside its share of lines sold.
CATALOG_VS_SALES_SHARE_SQL = """
WITH lines AS (SELECT DISTINCT invoice_line_id, track_id FROM invoice_line),
named AS (SELECT t.track_id, g.name AS genre FROM track t JOIN genre g ON g.genre_id = t.genre_id),
cat AS (SELECT genre, count(*) AS tracks FROM named GROUP BY genre),
sold AS (SELECT n.genre, count(*) AS lines FROM lines l JOIN named n ON n.track_id = l.track_id GROUP BY n.genre)
SELECT c.genre, CAST(c.tracks AS BIGINT) AS catalog_tracks,
       CAST(c.tracks AS DOUBLE) / (SELECT count(*) FROM track) AS catalog_share,
       CAST(COALESCE(s.lines, 0) AS BIGINT) AS lines_sold,
       CAST(COALESCE(s.lines, 0) AS DOUBLE) / NULLIF((SELECT count(*) FROM lines), 0) AS sales_share,
       (CAST(COALESCE(s.lines, 0) AS DOUBLE) / NULLIF((SELECT count(*) FROM lines), 0))
         / (CAST(c.tracks AS DOUBLE) / (SELECT count(*) FROM track)) AS lift
FROM cat c LEFT JOIN sold s ON s.genre = c.genre
"""


def catalog_vs_sales_share(store: Store) -> DataFrame:
    """Per genre name: share of all catalogue tracks and share of all unique lines.

    lift = sales_share / catalog_share: above 1 a genre sells more than its
    room in the catalogue. Denominators are all tracks and all unique lines,
    including those with no known genre. Lines are counted per track before
    they meet the catalogue.
    """
    named = genre_names(store).withColumn("_known", F.lit(True))
    # Tracks and lines of unknown genre keep a group of their own, so each
    # denominator is a sum over at most one row per genre name plus one,
    # taken by a window over those few rows instead of a second pass.
    everything = Window.partitionBy()
    catalog = (store.track.select("track_id").join(named, "track_id", "left")
               .groupBy("_known", "genre").agg(F.count(F.lit(1)).alias("catalog_tracks"))
               .withColumn("_all_tracks", F.sum("catalog_tracks").over(everything))
               .filter(F.col("_known")).drop("_known"))
    per_track = store.unique_lines().groupBy("track_id").agg(F.count(F.lit(1)).alias("lines"))
    sold_all = (per_track.join(named, "track_id", "left")
                .groupBy("_known", "genre").agg(F.sum("lines").alias("lines_sold"))
                .withColumn("_all_lines", F.sum("lines_sold").over(everything)))
    sold = sold_all.filter(F.col("_known")).drop("_known")
    all_lines = sold_all.agg(F.max("_all_lines")).scalar()
    catalog_share = ratio("catalog_tracks", "_all_tracks")
    sales_share = ratio("lines_sold", all_lines)
    return (catalog.join(sold.drop("_all_lines"), "genre", "left")
            .withColumn("lines_sold", F.coalesce(F.col("lines_sold"), F.lit(0)).cast("bigint"))
            .select("genre", F.col("catalog_tracks").cast("bigint"),
                    catalog_share.alias("catalog_share"), "lines_sold",
                    sales_share.alias("sales_share"),
                    F.try_divide(sales_share, catalog_share).alias("lift")))
