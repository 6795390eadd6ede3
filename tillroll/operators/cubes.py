"""Sales subtotals over every combination of year, market and genre."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import as_double, money
from tillroll.operators.shares import genre_names
from tillroll.sources.store import Store

# SQL stating all subtotals with exact distinct counts.
SALES_CUBE_SQL = """
WITH lines AS (SELECT DISTINCT invoice_line_id, invoice_id, track_id, unit_price * quantity AS amount FROM invoice_line),
sold AS (SELECT CAST(year(invoice_date) AS INTEGER) AS year, country, g.name AS genre, invoice_id, customer_id, amount
  FROM lines JOIN invoice USING (invoice_id) LEFT JOIN buyer USING (customer_id)
  LEFT JOIN track USING (track_id) LEFT JOIN genre g USING (genre_id))
SELECT grouping(year) = 0 AS by_year, grouping(country) = 0 AS by_country, grouping(genre) = 0 AS by_genre, year, country, genre,
  count(*) AS lines, count(DISTINCT invoice_id) AS invoices, count(DISTINCT customer_id) AS customers,
  CAST(coalesce(sum(amount), 0) AS DOUBLE) AS revenue
FROM sold GROUP BY CUBE (year, country, genre) HAVING count(*) > 0
"""


def sales_cube(store: Store) -> DataFrame:
    """Lines, invoices, customers and revenue of all eight combinations of year, market and genre.

    ``by_year``, ``by_country`` and ``by_genre`` say what a row is split by. A
    column is null where the row isn't split by it, and for missing values
    where it is.

    Buyer counts can't be added up, but need no distinct count either. Each
    customer's sales are first summed per year and genre. One of an invoice's
    genres counts it for sums over all genres. Then each customer's rows lie in
    one task, where they are rolled up without moving again, and customers are rows.
    """
    amount = (money("unit_price") * F.col("quantity")).alias("amount")
    lines = store.unique_lines().select("invoice_id", "track_id", amount).join(
        genre_names(store).hint("shuffle_hash"), "track_id", "left")
    headers = store.invoice.select("invoice_id", "customer_id", F.year("invoice_date").alias("year"))

    def sums(rows: DataFrame, *keys: str, **counts) -> DataFrame:
        return rows.groupBy(*keys).agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"),
                                       *(count.alias(name) for name, count in counts.items()))

    by_genre = lines.groupBy("invoice_id", "genre").agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("revenue"))
    first = F.row_number().over(Window.partitionBy("invoice_id").orderBy("genre")) == 1
    parts = by_genre.withColumn("first", first.cast("int")).join(headers, "invoice_id")
    yearly = sums(parts, "customer_id", "year", "genre", with_genre=F.count(F.lit(1)), invoices=F.sum("first"))
    yearly = yearly.join(store.buyer.select("customer_id", "country").hint("shuffle_hash"), "customer_id", "left")

    split = yearly
    for column in ("year", "country", "genre"):
        split = split.withColumn(f"by_{column}", F.explode(F.array(F.lit(True), F.lit(False)))).withColumn(
            column, F.when(F.col(f"by_{column}"), F.col(column)))
    keys = ["by_year", "by_country", "by_genre", "year", "country", "genre"]
    per_customer = sums(split, *keys, "customer_id", invoices=F.sum(F.when(F.col("by_genre"), F.col("with_genre")).otherwise(F.col("invoices"))))
    cube = sums(per_customer, *keys, invoices=F.sum("invoices"), customers=F.count(F.lit(1)))
    return cube.select(*keys, "lines", "invoices", "customers", F.coalesce(as_double("revenue"), F.lit(0.0)).alias("revenue"))
