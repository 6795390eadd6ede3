"""Data quality: rule checks, orphaned lines, repeated deliveries, mismatched totals.

Checks are computed with joins and aggregates over whole tables; lookups of
"does this key exist" are semi or anti joins against distinct key columns,
never a collect to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import as_double, fold_text, money
from tillroll.sources.store import Store

# SQL stating the rule-violation counts of the raw store tables.
VALIDATE_STORE_SQL = """
WITH lines AS (SELECT DISTINCT * FROM invoice_line),
checks AS (
  SELECT 'repeated_line_delivery' AS check_name,
         (SELECT count(*) FROM invoice_line) - (SELECT count(DISTINCT invoice_line_id) FROM invoice_line) AS violations
  UNION ALL SELECT 'line_unknown_invoice', count(*) FROM lines WHERE invoice_id NOT IN (SELECT invoice_id FROM invoice)
  UNION ALL SELECT 'line_null_track', count(*) FROM lines WHERE track_id IS NULL
  UNION ALL SELECT 'line_unknown_track', count(*) FROM lines
            WHERE track_id IS NOT NULL AND track_id NOT IN (SELECT track_id FROM track)
  UNION ALL SELECT 'line_null_price', count(*) FROM lines WHERE unit_price IS NULL OR quantity IS NULL
  UNION ALL SELECT 'track_null_album', count(*) FROM track WHERE album_id IS NULL
  UNION ALL SELECT 'track_bad_genre', count(*) FROM track
            WHERE genre_id IS NULL OR genre_id NOT IN (SELECT genre_id FROM genre WHERE genre_id IS NOT NULL)
  UNION ALL SELECT 'customer_null_country', count(*) FROM buyer WHERE country IS NULL
  UNION ALL SELECT 'customer_bad_rep', count(*) FROM buyer
            WHERE support_rep_id IS NULL OR support_rep_id NOT IN (SELECT employee_id FROM employee)
  UNION ALL SELECT 'invoice_null_total', count(*) FROM invoice WHERE total IS NULL
  UNION ALL SELECT 'invoice_without_lines', count(*) FROM invoice
            WHERE invoice_id NOT IN (SELECT invoice_id FROM invoice_line))
SELECT check_name, CAST(violations AS BIGINT) AS violations FROM checks
"""

# SQL stating lines that point to no invoice or no known track.
QUARANTINE_ORPHAN_LINES_SQL = """
WITH lines AS (SELECT DISTINCT invoice_line_id, invoice_id, track_id FROM invoice_line)
SELECT invoice_line_id, invoice_id, track_id,
       CASE WHEN invoice_id NOT IN (SELECT invoice_id FROM invoice) THEN 'unknown_invoice'
            WHEN track_id IS NULL THEN 'null_track'
            ELSE 'unknown_track' END AS reason
FROM lines
WHERE invoice_id NOT IN (SELECT invoice_id FROM invoice)
   OR track_id IS NULL OR track_id NOT IN (SELECT track_id FROM track)
"""

# SQL stating invoice line ids delivered more than once.
DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT invoice_line_id, min(invoice_id) AS invoice_id, CAST(count(*) AS BIGINT) AS copies
FROM invoice_line GROUP BY invoice_line_id HAVING count(*) >= 2
"""

# SQL stating invoices whose header total disagrees with their lines.
HEADER_LINE_RECONCILIATION_SQL = """
WITH lines AS (SELECT DISTINCT * FROM invoice_line),
sums AS (SELECT invoice_id, sum(unit_price * quantity) AS s FROM lines GROUP BY invoice_id)
SELECT i.invoice_id, CAST(i.total AS DOUBLE) AS header_total,
       CAST(COALESCE(s.s, 0) AS DOUBLE) AS line_total,
       CAST(i.total - COALESCE(s.s, 0) AS DOUBLE) AS difference
FROM invoice i LEFT JOIN sums s ON s.invoice_id = i.invoice_id
WHERE i.total IS NULL OR i.total <> COALESCE(s.s, 0)
"""

# SQL stating invoice headers without lines.
EMPTINESS_TEST_SQL = """
SELECT invoice_id, customer_id, CAST(total AS DOUBLE) AS total FROM invoice i
WHERE NOT EXISTS (SELECT 1 FROM invoice_line l WHERE l.invoice_id = i.invoice_id)
"""

# SQL stating catalog tracks missing an album or a genre.
IS_NULL_SQL = """
SELECT CAST(count(*) AS BIGINT) AS tracks,
       CAST(count(*) FILTER (WHERE album_id IS NULL) AS BIGINT) AS null_album,
       CAST(count(*) FILTER (WHERE genre_id IS NULL) AS BIGINT) AS null_genre
FROM track
"""

# SQL stating customers with no invoice at all.
CUSTOMERS_WITHOUT_PURCHASES_SQL = """
SELECT customer_id, country, support_rep_id FROM buyer b
WHERE NOT EXISTS (SELECT 1 FROM invoice i WHERE i.customer_id = b.customer_id)
"""

# SQL stating unsold catalog tracks per genre name.
TRACKS_NEVER_SOLD_SQL = """
WITH named AS (
  SELECT t.track_id, g.name AS genre,
         NOT EXISTS (SELECT 1 FROM invoice_line l WHERE l.track_id = t.track_id) AS unsold
  FROM track t LEFT JOIN genre g ON g.genre_id = t.genre_id)
SELECT genre, CAST(count(*) FILTER (WHERE unsold) AS BIGINT) AS unsold_tracks,
       CAST(count(*) AS BIGINT) AS catalog_tracks
FROM named GROUP BY genre HAVING count(*) FILTER (WHERE unsold) > 0
"""

# SQL stating lines charged a price other than the track's list price.
PRICE_DEVIATION_LINES_SQL = """
WITH lines AS (SELECT DISTINCT * FROM invoice_line)
SELECT t.track_id, CAST(t.unit_price AS DOUBLE) AS list_price, CAST(count(*) AS BIGINT) AS deviating_lines,
       CAST(sum((t.unit_price - l.unit_price) * COALESCE(l.quantity, 1)) AS DOUBLE) AS deviation_amount
FROM lines l JOIN track t ON t.track_id = l.track_id
WHERE l.unit_price IS NOT NULL AND l.unit_price <> t.unit_price
GROUP BY t.track_id, t.unit_price
"""

# SQL stating country spellings that differ only by case or surrounding spaces.
COUNTRY_SPELLING_VARIANTS_SQL = """
WITH spelled AS (
  SELECT lower(regexp_replace(country, '^\\s+|\\s+$', '', 'g')) AS folded, country, count(*) AS n
  FROM buyer WHERE country IS NOT NULL GROUP BY country)
SELECT folded, list(country ORDER BY country) AS spellings, CAST(sum(n) AS BIGINT) AS customers
FROM spelled GROUP BY folded HAVING count(*) >= 2
"""


def _exists(keys: DataFrame, column: str, flag: str) -> DataFrame:
    """Distinct non-NULL values of ``column`` with a TRUE ``flag`` column, for left joins."""
    return (keys.select(column).filter(F.col(column).isNotNull()).distinct()
            .withColumn(flag, F.lit(True)))


def line_checks(store: Store, lines: DataFrame | None = None) -> DataFrame:
    """Unique lines with flags: invoice_known, track_known."""
    lines = store.unique_lines() if lines is None else lines
    return (lines
            .join(_exists(store.invoice, "invoice_id", "invoice_known"), "invoice_id", "left")
            .join(_exists(store.track, "track_id", "track_known"), "track_id", "left")
            .withColumn("invoice_known", F.coalesce("invoice_known", F.lit(False)))
            .withColumn("track_known", F.coalesce("track_known", F.lit(False))))


def orphan_reason(invoice_known="invoice_known", track_known="track_known"):
    """Why a checked line fails, or NULL when it passes."""
    return (F.when(~F.col(invoice_known), F.lit("unknown_invoice"))
            .when(F.col("track_id").isNull(), F.lit("null_track"))
            .when(~F.col(track_known), F.lit("unknown_track")))


def quarantine_split(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined lines with a reason, clean lines) of :func:`line_checks` with an :func:`orphan_reason`."""
    bad = checked.filter(F.col("reason").isNotNull()).select(
        "invoice_line_id", "invoice_id", "track_id", "reason")
    good = checked.filter(F.col("reason").isNull()).select(
        "invoice_line_id", "invoice_id", "track_id", "unit_price", "quantity")
    return bad, good


def validate_store(store: Store) -> DataFrame:
    """Rule violations in the raw store tables, one row per check (zeros included).

    The lines are read once. Copies are counted while they are removed, and
    what is left meets the catalogue (null and unknown tracks), then, summed per
    invoice, the headers in a full outer join (lines without a header, headers
    without lines). Lines are dealt anew before they are summed, so the task that
    looks up the hit track keeps none of its many invoices in memory.
    """
    lines = store.invoice_line.groupBy("invoice_id", "invoice_line_id").agg(
        F.count(F.lit(1)).alias("copies"), F.first("track_id").alias("track_id"),
        F.first(F.col("unit_price").isNull() | F.col("quantity").isNull()).alias("no_price"))
    checked = (lines.join(_exists(store.track, "track_id", "known").hint("shuffle_hash"), "track_id", "left")
               .repartition("invoice_id", "track_id"))
    no_track = F.col("track_id").isNull()
    per_invoice = checked.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("copies") - 1).alias("repeated"), F.count_if("no_price").alias("no_price"),
        F.count_if(no_track).alias("null_track"), F.count_if(~no_track & F.col("known").isNull()).alias("unknown_track"))
    headers = store.invoice.select("invoice_id", F.lit(True).alias("header"), F.col("total").isNull().alias("no_total"))
    sales = per_invoice.join(headers, "invoice_id", "full_outer").agg(
        *(F.coalesce(F.sum(column), F.lit(0)).alias(check) for column, check in (
            ("repeated", "repeated_line_delivery"), ("no_price", "line_null_price"), ("null_track", "line_null_track"),
            ("unknown_track", "line_unknown_track"))),
        F.coalesce(F.sum(F.when(F.col("header").isNull(), F.col("n"))), F.lit(0)).alias("line_unknown_invoice"),
        F.count_if("no_total").alias("invoice_null_total"),
        F.count_if(F.col("header") & F.col("n").isNull()).alias("invoice_without_lines"))
    genres = _exists(store.genre, "genre_id", "genre_known")
    tracks = (store.track.join(genres, "genre_id", "left").agg(
        F.count_if(F.col("album_id").isNull()).alias("track_null_album"),
        F.count_if(F.col("genre_known").isNull()).alias("track_bad_genre")))
    reps = _exists(store.employee.withColumnRenamed("employee_id", "support_rep_id"),
                   "support_rep_id", "rep_known")
    buyers = (store.buyer.join(reps, "support_rep_id", "left").agg(
        F.count_if(F.col("country").isNull()).alias("customer_null_country"),
        F.count_if(F.col("rep_known").isNull()).alias("customer_bad_rep")))
    found = [part.unpivot([], part.columns, "check_name", "violations") for part in (sales, tracks, buyers)]
    return found[0].union(found[1]).union(found[2])


def duplicate_delivery_report(invoice_line: DataFrame) -> DataFrame:
    """Invoice line ids delivered more than once, with how many copies arrived."""
    return (invoice_line.groupBy("invoice_line_id")
            .agg(F.min("invoice_id").alias("invoice_id"), F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2))


def header_line_reconciliation(store: Store) -> DataFrame:
    """Invoices whose header total is NULL or differs from the sum of their lines."""
    sums = (store.unique_lines().groupBy("invoice_id")
            .agg(F.sum(money("unit_price") * F.col("quantity")).alias("line_total")))
    joined = (store.invoice.select("invoice_id", "total").join(sums, "invoice_id", "left")
              .withColumn("line_total", F.coalesce("line_total", F.lit(0).cast("decimal(18,2)"))))
    return (joined.filter(F.col("total").isNull() | (F.col("total") != F.col("line_total")))
            .select("invoice_id", as_double("total").alias("header_total"),
                    as_double("line_total").alias("line_total"),
                    as_double(F.col("total") - F.col("line_total")).alias("difference")))


def emptiness_test(invoice: DataFrame, invoice_line: DataFrame) -> DataFrame:
    """Invoice headers that no line points to, with their header amount."""
    # Line invoice ids are reduced to distinct values first (a partial
    # aggregate per task), so the anti join shuffles one row per invoice.
    with_lines = invoice_line.select("invoice_id").distinct()
    return (invoice.join(with_lines, "invoice_id", "left_anti")
            .select("invoice_id", "customer_id", as_double("total").alias("total")))


def is_null(track: DataFrame) -> DataFrame:
    """Counts of catalog tracks with a NULL album or a NULL genre."""
    return track.agg(F.count(F.lit(1)).alias("tracks"),
                     F.count_if(F.col("album_id").isNull()).alias("null_album"),
                     F.count_if(F.col("genre_id").isNull()).alias("null_genre"))


def customers_without_purchases(buyer: DataFrame, invoice: DataFrame) -> DataFrame:
    """Customers that appear on no invoice."""
    # Distinct buyers first: the wholesale account's many invoices collapse
    # to one row per task before the anti join's shuffle.
    buying = invoice.select("customer_id").distinct()
    return (buyer.join(buying, "customer_id", "left_anti")
            .select("customer_id", "country", "support_rep_id"))


def tracks_never_sold(store: Store) -> DataFrame:
    """Unsold catalog tracks and all catalog tracks per genre name."""
    sold = _exists(store.invoice_line, "track_id", "sold")
    genres = store.genre.select("genre_id", F.col("name").alias("genre"))
    named = (store.track.select("track_id", "genre_id")
             .join(sold, "track_id", "left")
             .join(genres, "genre_id", "left"))
    return (named.groupBy("genre")
            .agg(F.count_if(F.col("sold").isNull()).alias("unsold_tracks"),
                 F.count(F.lit(1)).alias("catalog_tracks"))
            .filter(F.col("unsold_tracks") > 0))


def price_deviation_lines(store: Store) -> DataFrame:
    """Per track, lines charged other than the list price and the amount given away."""
    lines = store.unique_lines().filter(F.col("unit_price").isNotNull())
    # Aggregate per (track, charged price) first: a partial aggregate that
    # shrinks the hit single's lines to a handful of rows before the join.
    per_price = (lines.groupBy("track_id", "unit_price")
                 .agg(F.count(F.lit(1)).alias("n"),
                      F.sum(F.coalesce(F.col("quantity"), F.lit(1))).alias("units")))
    listed = store.track.select("track_id", F.col("unit_price").alias("list_price"))
    deviating = (per_price.join(listed, "track_id")
                 .filter(F.col("unit_price") != F.col("list_price")))
    return (deviating.groupBy("track_id", "list_price")
            .agg(F.sum("n").alias("deviating_lines"),
                 F.sum((F.col("list_price") - F.col("unit_price")) * F.col("units"))
                 .alias("deviation_amount"))
            .select("track_id", as_double("list_price").alias("list_price"),
                    F.col("deviating_lines").cast("bigint"),
                    as_double("deviation_amount").alias("deviation_amount")))


def country_spelling_variants(buyer: DataFrame) -> DataFrame:
    """Country spellings that fold (trim, lower case) to the same form."""
    per_spelling = (buyer.filter(F.col("country").isNotNull()).groupBy("country")
                    .agg(F.count(F.lit(1)).alias("n")))
    return (per_spelling.groupBy(fold_text("country").alias("folded"))
            .agg(F.array_sort(F.collect_list("country")).alias("spellings"),
                 F.sum("n").cast("bigint").alias("customers"))
            .filter(F.size("spellings") >= 2))
