"""The relational steps the store analyses are built from, one job each.

Every job here runs a single step (a projection, a filter, a join, an
aggregate, a sort or a scalar expression) over whole store tables, written
with the plain Spark call that does it, so each step can be run, timed and
checked on its own. The SQL beside each job states the same result.

Lines are taken once per ``invoice_line_id`` wherever a job counts or sums
them; a job that only takes a minimum or tests membership reads the raw
lines, since copies cannot change its answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import as_double, money, ratio
from tillroll.operators import markets
from tillroll.sources.store import load_store, register_store, unique_lines

# The market the single-market steps look at.
MARKET = "USA"


def _market_invoices(store, market: str) -> DataFrame:
    """Ids of invoices whose customer lives in ``market`` (customer filter pushed to the scan)."""
    customers = store.buyer.filter(F.col("country") == market).select("customer_id")
    return store.invoice.join(customers, "customer_id", "left_semi").select("invoice_id")


# Scans and projections.

# SQL stating the invoice table read by name.
TABLE_SCAN_SQL = "SELECT * FROM invoice"


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """The invoice table, read by its name after the store is registered."""
    register_store(load_store(spark, root))
    return spark.table("invoice")


# SQL stating invoice columns picked and renamed.
PROJECT_ALIAS_SQL = """
SELECT invoice_id AS order_id, billing_country AS market, CAST(total AS DOUBLE) AS amount
FROM invoice
"""


def project_alias(spark: SparkSession, root: str) -> DataFrame:
    """Invoices as (order_id, market, amount): three columns picked and renamed."""
    invoice = load_store(spark, root).invoice
    return invoice.select(F.col("invoice_id").alias("order_id"),
                          F.col("billing_country").alias("market"),
                          as_double("total").alias("amount"))


def project_star(spark: SparkSession, root: str) -> DataFrame:
    """Every column of the lines sold to customers in the USA, each line once."""
    store = load_store(spark, root)
    lines = store.invoice_line.alias("il")
    market = _market_invoices(store, MARKET).alias("m").hint("shuffle_hash")  # so the lines need no sorting
    in_market = lines.join(market, F.col("il.invoice_id") == F.col("m.invoice_id"), "left_semi")
    return unique_lines(in_market.select("il.*"))


# SQL stating the customers of one market.
FILTER_EQUALS_SQL = f"""
SELECT customer_id, first_name, last_name, country FROM buyer WHERE country = '{MARKET}'
"""


def filter_equals(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose country equals USA; the equality reaches the Parquet scan."""
    buyer = load_store(spark, root).buyer
    return (buyer.filter(F.col("country") == MARKET)
            .select("customer_id", "first_name", "last_name", "country"))


# SQL stating the market rows without the pooled 'Other' row.
EXCLUDE_LABEL_SQL = f"""
SELECT country, customers, total_sales FROM ({markets.MARKET_METRICS_SQL}) m
WHERE country IS DISTINCT FROM 'Other'
"""


def exclude_label(spark: SparkSession, root: str) -> DataFrame:
    """Market metrics with the 'Other' row removed by label; a NULL market stays."""
    metrics = markets.market_metrics(load_store(spark, root))
    return (metrics.filter(~F.col("country").eqNullSafe("Other"))
            .select("country", "customers", "total_sales"))


# Joins.

# SQL stating invoices joined to their customers.
JOIN_INNER_SQL = """
SELECT i.invoice_id, i.customer_id, c.country, c.support_rep_id
FROM invoice i JOIN buyer c ON i.customer_id = c.customer_id
"""


def join_inner(spark: SparkSession, root: str) -> DataFrame:
    """Invoices with their customer's country and representative; unknown customers drop."""
    store = load_store(spark, root)
    customers = store.buyer.select("customer_id", "country", "support_rep_id")
    return (store.invoice.select("invoice_id", "customer_id")
            .join(customers, "customer_id", "inner")
            .select("invoice_id", "customer_id", "country", "support_rep_id"))


def join_chain(spark: SparkSession, root: str) -> DataFrame:
    """Each line with its customer's market and its genre name, through four inner joins.

    Headers meet customers first, so the customer side is joined at invoice
    grain (a customer with many invoices is one key among many); the lines,
    partitioned by invoice_id when copies are removed, then meet that
    narrow invoice table on invoice_id, and the catalogue (tracks with their
    genre names) on track_id.
    """
    store = load_store(spark, root)
    markets_of = (store.invoice.select("invoice_id", "customer_id")
                  .join(store.buyer.select("customer_id", "country"), "customer_id")
                  .select("invoice_id", "country"))
    genres_of = (store.track.select("track_id", "genre_id")
                 .join(store.genre.select("genre_id", F.col("name").alias("genre")), "genre_id")
                 .select("track_id", "genre"))
    lines = store.unique_lines().select("invoice_line_id", "invoice_id", "track_id")
    return (lines.join(markets_of, "invoice_id").join(genres_of, "track_id")
            .select("invoice_line_id", "invoice_id", "country", "genre"))


# SQL stating per-representative totals joined to the employee table.
JOIN_AGGREGATED_SQL = """
WITH spend AS (
  SELECT c.customer_id, c.support_rep_id, sum(i.total) AS total
  FROM invoice i JOIN buyer c ON i.customer_id = c.customer_id GROUP BY 1, 2),
reps AS (SELECT support_rep_id, count(*) AS customers, sum(total) AS total FROM spend GROUP BY 1)
SELECT e.employee_id, CAST(r.customers AS BIGINT) AS customers, CAST(r.total AS DOUBLE) AS total_sales
FROM reps r JOIN employee e ON r.support_rep_id = e.employee_id
"""


def join_aggregated(spark: SparkSession, root: str) -> DataFrame:
    """Customers and header sales per representative id, joined to the employee table.

    The sum per customer and then per representative runs before the join,
    so the employee table meets one row per representative; its key
    (employee_id) differs in name from the aggregate's (support_rep_id).
    """
    store = load_store(spark, root)
    spend = (store.invoice.groupBy("customer_id").agg(F.sum(money("total")).alias("total"))
             .join(store.buyer.select("customer_id", "support_rep_id"), "customer_id"))
    per_rep = spend.groupBy("support_rep_id").agg(F.count(F.lit(1)).alias("customers"),
                                                  F.sum("total").alias("total"))
    employees = store.employee.select("employee_id")
    return (per_rep.join(employees, per_rep["support_rep_id"] == employees["employee_id"])
            .select("employee_id", F.col("customers").cast("bigint"),
                    as_double("total").alias("total_sales")))


def cte_reuse(spark: SparkSession, root: str) -> DataFrame:
    """Lines sold per genre name in the USA beside all USA lines, from one named relation.

    ``market_lines`` (the market's unique lines) is named once and feeds
    both answers: it is counted per track (per task first, so the hit
    single shrinks before it moves), the counts meet the catalogue, and the
    per-genre sums keep lines of unknown tracks or genres in a group of
    their own. The market total is the sum of those few rows, so the lines
    are read and shuffled once, not once per use.
    """
    store = load_store(spark, root)
    market_lines = project_star(spark, root)
    per_track = market_lines.groupBy("track_id").agg(F.count(F.lit(1)).alias("lines"))
    genres_of = (store.track.select("track_id", "genre_id")
                 .join(store.genre.select("genre_id", F.col("name").alias("genre")), "genre_id")
                 .select("track_id", "genre", F.lit(True).alias("known")))
    per_genre = (per_track.join(genres_of, "track_id", "left")
                 .groupBy("known", "genre").agg(F.sum("lines").alias("tracks_sold")))
    # One row per genre name plus one for unknown: bounded by the genre
    # table, so a window over all of them is a single small task.
    total = F.sum("tracks_sold").over(Window.partitionBy())
    return (per_genre.withColumn("market_lines", total)
            .filter(F.col("known"))
            .select("genre", F.col("tracks_sold").cast("bigint"),
                    F.col("market_lines").cast("bigint")))


# SQL stating invoices counted by their number of lines.
DERIVED_TABLE_SQL = """
SELECT CAST(n AS BIGINT) AS lines_per_invoice, CAST(count(*) AS BIGINT) AS invoices
FROM (SELECT invoice_id, count(DISTINCT invoice_line_id) AS n FROM invoice_line GROUP BY invoice_id) t
GROUP BY n
"""


def derived_table(spark: SparkSession, root: str) -> DataFrame:
    """How many invoices have one line, two lines and so on: a grouping over a grouping."""
    per_invoice = (load_store(spark, root).unique_lines()
                   .groupBy("invoice_id").agg(F.count(F.lit(1)).alias("n")))
    return (per_invoice.groupBy("n").agg(F.count(F.lit(1)).alias("invoices"))
            .select(F.col("n").cast("bigint").alias("lines_per_invoice"),
                    F.col("invoices").cast("bigint")))


# SQL stating invoices per billing market beside the count of all invoices.
SCALAR_SUBQUERY_SQL = """
SELECT billing_country, CAST(count(*) AS BIGINT) AS invoices,
       CAST((SELECT count(*) FROM invoice) AS BIGINT) AS all_invoices,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM invoice) AS share
FROM invoice GROUP BY billing_country
"""


def scalar_subquery(spark: SparkSession, root: str) -> DataFrame:
    """Invoices per billing market, with the grand total of invoices on every row.

    The grand total is a scalar subquery: the sum of the per-market counts,
    so the invoices are grouped once and the subquery reads that result.
    """
    per_market = (load_store(spark, root).invoice.groupBy("billing_country")
                  .agg(F.count(F.lit(1)).alias("invoices")))
    total = per_market.agg(F.sum("invoices")).scalar()
    return per_market.select("billing_country", F.col("invoices").cast("bigint"),
                             total.cast("bigint").alias("all_invoices"),
                             ratio("invoices", total).alias("share"))


# Aggregations.

# SQL stating lines sold per track.
GROUP_BY_KEY_SQL = """
SELECT track_id, CAST(count(*) AS BIGINT) AS lines
FROM (SELECT DISTINCT * FROM invoice_line) l GROUP BY track_id
"""


def group_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Lines sold per track id, NULL ids as one group; counted per task before the shuffle."""
    lines = load_store(spark, root).unique_lines()
    return lines.groupBy("track_id").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))


# SQL stating invoices and header sales per billing market and city.
GROUP_BY_KEYS_SQL = """
SELECT billing_country, billing_city, CAST(count(*) AS BIGINT) AS invoices,
       CAST(sum(total) AS DOUBLE) AS total_sales
FROM invoice GROUP BY 1, 2
"""


def group_by_keys(spark: SparkSession, root: str) -> DataFrame:
    """Invoices and header sales per (billing_country, billing_city)."""
    invoice = load_store(spark, root).invoice
    return (invoice.groupBy("billing_country", "billing_city")
            .agg(F.count(F.lit(1)).cast("bigint").alias("invoices"),
                 as_double(F.sum(money("total"))).alias("total_sales")))


# SQL stating invoice rows per customer.
COUNT_ROWS_SQL = """
SELECT customer_id, CAST(count(*) AS BIGINT) AS invoices FROM invoice GROUP BY customer_id
"""


def count_rows(spark: SparkSession, root: str) -> DataFrame:
    """Invoice headers per customer, counting rows whatever their values."""
    invoice = load_store(spark, root).invoice
    return invoice.groupBy("customer_id").agg(F.count(F.lit(1)).cast("bigint").alias("invoices"))


# SQL stating non-NULL values of the track table's optional columns.
COUNT_VALUES_SQL = """
SELECT CAST(count(*) AS BIGINT) AS tracks, CAST(count(album_id) AS BIGINT) AS with_album,
       CAST(count(genre_id) AS BIGINT) AS with_genre, CAST(count(composer) AS BIGINT) AS with_composer
FROM track
"""


def count_values(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue tracks, and how many have an album, a genre and a composer."""
    track = load_store(spark, root).track
    return track.agg(F.count(F.lit(1)).cast("bigint").alias("tracks"),
                     F.count("album_id").cast("bigint").alias("with_album"),
                     F.count("genre_id").cast("bigint").alias("with_genre"),
                     F.count("composer").cast("bigint").alias("with_composer"))


# SQL stating distinct buyers and invoices with lines per billing market.
COUNT_DISTINCT_SQL = """
SELECT i.billing_country, CAST(count(DISTINCT i.customer_id) AS BIGINT) AS customers,
       CAST(count(DISTINCT i.invoice_id) AS BIGINT) AS invoices
FROM invoice i JOIN invoice_line il ON il.invoice_id = i.invoice_id
GROUP BY i.billing_country
"""


def count_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct customers and distinct invoices, among invoices with lines, per billing market.

    Lines are reduced to their distinct invoice ids (per task first) before
    they meet the headers, so each invoice is joined once however many lines
    or copies it has.
    """
    store = load_store(spark, root)
    with_lines = store.invoice_line.select("invoice_id").distinct()
    invoices = store.invoice.select("invoice_id", "customer_id", "billing_country") \
        .join(with_lines, "invoice_id", "left_semi")
    return (invoices.groupBy("billing_country")
            .agg(F.count_distinct("customer_id").cast("bigint").alias("customers"),
                 F.count_distinct("invoice_id").cast("bigint").alias("invoices")))


# SQL stating header sales per billing market.
SUM_AMOUNT_SQL = """
SELECT billing_country, CAST(sum(total) AS DOUBLE) AS total_sales FROM invoice GROUP BY 1
"""


def sum_amount(spark: SparkSession, root: str) -> DataFrame:
    """Header sales per billing market, summed exactly as decimals, then shown as double."""
    invoice = load_store(spark, root).invoice
    return (invoice.groupBy("billing_country")
            .agg(as_double(F.sum(money("total"))).alias("total_sales")))


# SQL stating each invoice's lowest track id.
MIN_PER_GROUP_SQL = """
SELECT invoice_id, min(track_id) AS first_track_id FROM invoice_line GROUP BY invoice_id
"""


def min_per_group(spark: SparkSession, root: str) -> DataFrame:
    """Each invoice's lowest track id; copies of lines cannot change a minimum, so none are removed."""
    lines = load_store(spark, root).invoice_line
    return lines.groupBy("invoice_id").agg(F.min("track_id").alias("first_track_id"))


# SQL stating line sales per invoice summed again per customer.
REAGGREGATE_SQL = """
WITH per_invoice AS (
  SELECT invoice_id, sum(unit_price) AS sales FROM (SELECT DISTINCT * FROM invoice_line) l
  GROUP BY invoice_id)
SELECT i.customer_id, CAST(count(*) AS BIGINT) AS invoices, CAST(sum(p.sales) AS DOUBLE) AS line_sales
FROM per_invoice p JOIN invoice i ON p.invoice_id = i.invoice_id
GROUP BY i.customer_id
"""


def reaggregate(spark: SparkSession, root: str) -> DataFrame:
    """Line sales per customer, as the sum of each invoice's line sales.

    The first sum runs on lines partitioned by invoice_id (the partitioning
    removing copies left), so only one row per invoice meets the headers.
    """
    store = load_store(spark, root)
    per_invoice = (store.unique_lines().groupBy("invoice_id")
                   .agg(F.sum(money("unit_price")).alias("sales")))
    return (per_invoice.join(store.invoice.select("invoice_id", "customer_id"), "invoice_id")
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("invoices"),
                 as_double(F.sum("sales")).alias("line_sales")))


# SQL stating customers per representative name with a carried hire date.
CARRY_ATTRIBUTE_SQL = """
SELECT e.first_name || ' ' || e.last_name AS employee, min(e.hire_date) AS hire_date,
       CAST(count(*) AS BIGINT) AS customers
FROM buyer c JOIN employee e ON c.support_rep_id = e.employee_id
GROUP BY 1
"""


def carry_attribute(spark: SparkSession, root: str) -> DataFrame:
    """Customers per representative name, carrying the hire date (the earliest when names repeat).

    Customers are counted per representative id before the employee table
    is joined, so the join meets one row per representative.
    """
    store = load_store(spark, root)
    per_rep = store.buyer.groupBy("support_rep_id").agg(F.count(F.lit(1)).alias("customers"))
    employees = store.employee.select(
        "employee_id", "hire_date",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("employee"))
    return (per_rep.join(employees, per_rep["support_rep_id"] == employees["employee_id"])
            .groupBy("employee")
            .agg(F.min("hire_date").alias("hire_date"),
                 F.sum("customers").cast("bigint").alias("customers")))


# SQL stating header sales per distinct customer in each billing market.
AGGREGATE_RATIO_SQL = """
SELECT billing_country, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(sum(total) AS DOUBLE) / NULLIF(count(DISTINCT customer_id), 0) AS sales_per_customer
FROM invoice GROUP BY billing_country
"""


def aggregate_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Header sales per distinct customer in each billing market.

    Invoices are first summed per (market, customer), so the distinct count
    becomes a row count and the wholesale account's many invoices shrink to
    one row per task before the shuffle.
    """
    invoice = load_store(spark, root).invoice
    per_customer = (invoice.groupBy("billing_country", "customer_id")
                    .agg(F.sum(money("total")).alias("total")))
    return (per_customer.groupBy("billing_country")
            .agg(F.count("customer_id").alias("customers"), F.sum("total").alias("total"))
            .select("billing_country", F.col("customers").cast("bigint"),
                    ratio("total", "customers").alias("sales_per_customer")))


# Sorts and limits.

# SQL stating billing markets by header sales, largest first.
SORT_BY_MEASURE_SQL = """
SELECT billing_country, CAST(sum(total) AS DOUBLE) AS total_sales
FROM invoice GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 ASC NULLS LAST
"""


def sort_by_measure(spark: SparkSession, root: str) -> DataFrame:
    """Billing markets ordered by header sales, largest first, ties by name."""
    return (sum_amount(spark, root)
            .orderBy(F.col("total_sales").desc_nulls_last(),
                     F.col("billing_country").asc_nulls_last()))


# SQL stating the ten customers with the largest header spend.
TOP_K_SQL = """
SELECT customer_id, CAST(sum(total) AS DOUBLE) AS total_spend
FROM invoice GROUP BY 1 ORDER BY sum(total) DESC NULLS LAST, customer_id LIMIT 10
"""


def top_k(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest header spend, ties by customer id.

    Sort and limit plan as one top-k: each task keeps its best ``k`` rows
    and only those are merged.
    """
    invoice = load_store(spark, root).invoice
    spend = invoice.groupBy("customer_id").agg(F.sum(money("total")).alias("total"))
    return (spend.orderBy(F.col("total").desc_nulls_last(), F.col("customer_id"))
            .limit(k)
            .select("customer_id", as_double("total").alias("total_spend")))


# Scalar functions.

# SQL stating customers' full names, NULL when a part is missing.
CONCAT_STRINGS_SQL = """
SELECT customer_id, first_name || ' ' || last_name AS full_name FROM buyer
"""


def concat_strings(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's first and last name joined by a space; NULL when a part is NULL."""
    buyer = load_store(spark, root).buyer
    return buyer.select("customer_id",
                        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))
                        .alias("full_name"))


# SQL stating the fractional share of large invoices per billing market.
CAST_RATIO_SQL = """
SELECT billing_country, CAST(count(*) FILTER (WHERE total >= 10.00) AS BIGINT) AS large_invoices,
       CAST(count(*) AS BIGINT) AS invoices,
       CAST(count(*) FILTER (WHERE total >= 10.00) AS DOUBLE) / count(*) AS large_share
FROM invoice GROUP BY 1
"""


def cast_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Share of each billing market's invoices with a total of 10.00 or more, as a fraction."""
    invoice = load_store(spark, root).invoice
    large = (money("total") >= F.lit(10).cast("decimal(18,2)")).cast("int")
    counts = invoice.groupBy("billing_country").agg(
        F.sum(F.coalesce(large, F.lit(0))).alias("large_invoices"),
        F.count(F.lit(1)).alias("invoices"))
    return counts.select("billing_country", F.col("large_invoices").cast("bigint"),
                         F.col("invoices").cast("bigint"),
                         ratio("large_invoices", "invoices").alias("large_share"))


# SQL stating each track's length in minutes, price per minute and seconds beyond three minutes.
ARITHMETIC_SQL = """
SELECT track_id, CAST(milliseconds AS DOUBLE) / 60000 AS minutes,
       CAST(unit_price AS DOUBLE) * 60000 / NULLIF(CAST(milliseconds AS DOUBLE), 0) AS price_per_minute,
       CAST(milliseconds AS DOUBLE) / 1000 - 180 AS seconds_over_three_minutes
FROM track
"""


def arithmetic(spark: SparkSession, root: str) -> DataFrame:
    """Per track: length in minutes, list price per minute and seconds beyond three minutes."""
    track = load_store(spark, root).track
    ms = as_double("milliseconds")
    return track.select(
        "track_id",
        (ms / 60000.0).alias("minutes"),
        F.try_divide(as_double("unit_price") * 60000.0, ms).alias("price_per_minute"),
        (ms / 1000.0 - 180).alias("seconds_over_three_minutes"))


# SQL stating each track's length in whole seconds, the fraction dropped.
TRUNCATE_TO_INT_SQL = """
SELECT track_id, CAST(trunc(CAST(milliseconds AS DOUBLE) / 1000) AS INTEGER) AS whole_seconds FROM track
"""


def truncate_to_int(spark: SparkSession, root: str) -> DataFrame:
    """Each track's length in whole seconds, truncated toward zero rather than rounded."""
    track = load_store(spark, root).track
    return track.select("track_id", (as_double("milliseconds") / 1000.0).cast("int")
                        .alias("whole_seconds"))


# SQL stating an invoice-count label per billing market.
FORMAT_NUMBER_LABEL_SQL = """
SELECT billing_country, CAST(count(*) AS VARCHAR) || ' invoices' AS label FROM invoice GROUP BY 1
"""


def format_number_label(spark: SparkSession, root: str) -> DataFrame:
    """A text label such as '812 invoices' for each billing market."""
    invoice = load_store(spark, root).invoice
    counts = invoice.groupBy("billing_country").agg(F.count(F.lit(1)).alias("invoices"))
    return counts.select("billing_country",
                         F.concat(F.col("invoices").cast("string"), F.lit(" invoices"))
                         .alias("label"))
