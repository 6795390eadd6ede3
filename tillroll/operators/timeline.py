"""Sales over time: months, cohorts, repeat buyers, late entries and a forecast.

Everything is aggregated per invoice or per customer before it meets another
table, so the wholesale account (2% of invoices) and the hit single never
concentrate raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import as_double, money, ratio
from tillroll.sources.store import Store

# SQL stating invoices, lines and revenue per calendar month.
MONTHLY_REVENUE_SQL = """
WITH lines AS (SELECT DISTINCT * FROM invoice_line),
per_invoice AS (SELECT invoice_id, count(*) AS lines, sum(unit_price * quantity) AS revenue
                FROM lines GROUP BY invoice_id)
SELECT CAST(date_trunc('month', i.invoice_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS invoices,
       CAST(COALESCE(sum(p.lines), 0) AS BIGINT) AS lines,
       CAST(COALESCE(sum(p.revenue), 0) AS DOUBLE) AS revenue,
       CAST(sum(i.total) AS DOUBLE) AS header_total
FROM invoice i LEFT JOIN per_invoice p ON p.invoice_id = i.invoice_id
GROUP BY 1
"""

# SQL stating customers and sales by first-purchase year and year of sale.
CUSTOMER_COHORTS_SQL = """
WITH firsts AS (SELECT customer_id, min(year(invoice_date)) AS cohort FROM invoice GROUP BY 1)
SELECT CAST(f.cohort AS INTEGER) AS cohort, CAST(year(i.invoice_date) AS INTEGER) AS year,
       CAST(count(DISTINCT i.customer_id) AS BIGINT) AS customers,
       CAST(count(*) AS BIGINT) AS invoices, CAST(sum(i.total) AS DOUBLE) AS sales
FROM invoice i JOIN firsts f ON f.customer_id = i.customer_id
GROUP BY 1, 2
"""

# SQL stating the share of buyers who bought more than once, per market.
REPEAT_PURCHASE_RATE_SQL = """
WITH per_customer AS (SELECT customer_id, count(*) AS n FROM invoice GROUP BY 1)
SELECT b.country, CAST(count(*) AS BIGINT) AS buyers,
       CAST(count(*) FILTER (WHERE p.n >= 2) AS BIGINT) AS repeat_buyers,
       CAST(count(*) FILTER (WHERE p.n >= 2) AS DOUBLE) / count(*) AS rate
FROM per_customer p JOIN buyer b ON b.customer_id = p.customer_id
GROUP BY b.country
"""

# SQL stating invoices dated before the latest date among smaller ids.
LATE_INVOICE_REPORT_SQL = """
WITH prior AS (
  SELECT invoice_id, invoice_date,
         max(invoice_date) OVER (ORDER BY invoice_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS prior_max
  FROM invoice)
SELECT invoice_id, invoice_date, prior_max,
       CAST(epoch_us(prior_max) - epoch_us(invoice_date) AS DOUBLE) / 86400000000.0 AS days_late
FROM prior WHERE invoice_date < prior_max
"""


def monthly_revenue(store: Store) -> DataFrame:
    """Invoices, their lines and line revenue per calendar month of invoice date."""
    per_invoice = (store.unique_lines().groupBy("invoice_id")
                   .agg(F.count(F.lit(1)).alias("lines"),
                        F.sum(money("unit_price") * F.col("quantity")).alias("revenue")))
    headers = store.invoice.select("invoice_id", F.trunc("invoice_date", "month").alias("month"),
                                   "total")
    joined = headers.join(per_invoice, "invoice_id", "left")
    return (joined.groupBy("month")
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.sum("lines").alias("lines"),
                 F.sum("revenue").alias("revenue"),
                 F.sum(money("total")).alias("header_total"))
            .select(F.col("month").cast("date"), F.col("invoices").cast("bigint"),
                    F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
                    as_double(F.coalesce(F.col("revenue"), F.lit(0))).alias("revenue"),
                    as_double("header_total").alias("header_total")))


def customer_cohorts(invoice: DataFrame) -> DataFrame:
    """Customers, invoices and header sales by (first-purchase year, year of sale).

    Invoices are first reduced to one row per (customer, year); the cohort
    is the minimum year over a customer's few rows.
    """
    per_year = (invoice.groupBy("customer_id", F.year("invoice_date").alias("year"))
                .agg(F.count(F.lit(1)).alias("invoices"), F.sum(money("total")).alias("sales")))
    with_cohort = per_year.withColumn(
        "cohort", F.min("year").over(Window.partitionBy("customer_id")))
    return (with_cohort.groupBy("cohort", "year")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("invoices").alias("invoices"),
                 F.sum("sales").alias("sales"))
            .select(F.col("cohort").cast("int"), F.col("year").cast("int"),
                    F.col("customers").cast("bigint"), F.col("invoices").cast("bigint"),
                    as_double("sales").alias("sales")))


def repeat_purchase_rate(invoice: DataFrame, buyer: DataFrame) -> DataFrame:
    """Buyers, repeat buyers (two or more invoices) and their share per stored country."""
    per_customer = invoice.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    per_country = (per_customer.join(buyer.select("customer_id", "country"), "customer_id")
                   .groupBy("country")
                   .agg(F.count(F.lit(1)).alias("buyers"),
                        F.count_if(F.col("n") >= 2).alias("repeat_buyers")))
    return per_country.select("country", F.col("buyers").cast("bigint"),
                              F.col("repeat_buyers").cast("bigint"),
                              ratio("repeat_buyers", "buyers").alias("rate"))


def late_invoice_report(invoice: DataFrame, rows_per_block: int = 1_000_000) -> DataFrame:
    """Invoices dated earlier than the latest date among invoices with smaller ids.

    A running maximum in id order, computed without moving the table into one
    task, whatever the spread of ids. Ids are cut into blocks ``rows_per_block``
    ids wide, counted from the lowest id (a scalar subquery in the same
    plan); since ids are unique, no block holds more rows than that. Each
    block's running maximum is a window partitioned by block. The maximum of
    all earlier blocks comes from the table of block maxima, which gets the
    same treatment one level up: blocks are grouped into super-blocks of
    ``rows_per_block`` blocks, prefix maxima run within each super-block, and
    only the table of super-block maxima (one row per ``rows_per_block``
    squared ids of range) is ordered as a whole.
    """
    width = int(rows_per_block)
    dated = invoice.select("invoice_id", "invoice_date")
    lo = dated.agg(F.min("invoice_id")).scalar()
    blocked = (dated.withColumn("_offset", F.col("invoice_id") - lo)
               .withColumn("block", F.expr(f"_offset div {width}"))
               .drop("_offset"))
    block_max = (blocked.groupBy("block").agg(F.max("invoice_date").alias("block_max"))
                 .withColumn("super", F.expr(f"block div {width}")))
    before = Window.unboundedPreceding
    in_super = block_max.withColumn(
        "before_in_super",
        F.max("block_max").over(Window.partitionBy("super").orderBy("block").rowsBetween(before, -1)))
    super_max = block_max.groupBy("super").agg(F.max("block_max").alias("super_max"))
    earlier_supers = super_max.select("super", F.max("super_max").over(
        Window.orderBy("super").rowsBetween(before, -1)).alias("before_super"))
    earlier = (in_super.join(earlier_supers, "super")
               .select("block", F.greatest("before_in_super", "before_super").alias("before_block")))
    in_block = Window.partitionBy("block").orderBy("invoice_id").rowsBetween(before, -1)
    prior = (blocked.withColumn("in_block", F.max("invoice_date").over(in_block))
             .join(earlier, "block")
             .withColumn("prior_max", F.greatest("in_block", "before_block")))
    micros = F.timestamp_diff("MICROSECOND", F.col("invoice_date"), F.col("prior_max"))
    return (prior.filter(F.col("invoice_date") < F.col("prior_max"))
            .select("invoice_id", "invoice_date", "prior_max",
                    (micros.cast("double") / F.lit(86_400_000_000.0)).alias("days_late")))


def monthly_market_sales(invoice: DataFrame, buyer: DataFrame) -> DataFrame:
    """Header sales per (stored country, month), reduced per customer first."""
    per_customer = (invoice.groupBy("customer_id", F.trunc("invoice_date", "month").alias("month"))
                    .agg(F.sum(money("total")).alias("sales")))
    return (per_customer.join(buyer.select("customer_id", "country"), "customer_id")
            .groupBy("country", "month").agg(F.sum("sales").alias("sales")))


def customer_spend_forecast(invoice: DataFrame, buyer: DataFrame, history_months: int | None = None,
                            holdout_quarters: int = 0) -> DataFrame:
    """Next-quarter header sales per market from a linear trend of monthly sales.

    For each market (stored country, NULL as one group) a line is fitted by
    least squares to all months from its first sale to the cut-off, or to the
    last ``history_months`` of them. The forecast is the line summed over the
    three following months, never below zero. Months without sales count as
    zero; they add nothing to the sums over sales, and the sums over months
    follow from their number, so one aggregate per market is enough.

    With ``holdout_quarters`` > 0 the last quarters are held out: the cut-off
    moves back and ``actual_sales`` reports what happened in the forecast
    quarter, for measuring accuracy. Otherwise actual_sales is NULL.
    """
    monthly = monthly_market_sales(invoice, buyer).withColumn("sales", as_double("sales"))
    last_month = invoice.agg(F.max(F.trunc("invoice_date", "month"))).scalar()
    t = F.round(F.months_between("month", F.add_months(last_month, -3 * holdout_quarters)))
    timed = monthly.withColumn("t", t)
    past = F.col("t") <= 0
    if history_months:
        timed = timed.filter(F.col("t") > -history_months)
    sums = timed.groupBy("country").agg(
        (1 - F.min(F.when(past, F.col("t")))).alias("n"),
        F.coalesce(F.sum(F.when(past, F.col("sales"))), F.lit(0.0)).alias("y"),
        F.coalesce(F.sum(F.when(past, F.col("sales") * F.col("t"))), F.lit(0.0)).alias("ty"),
        F.coalesce(F.sum(F.when(past & (F.col("t") > -3), F.col("sales"))), F.lit(0.0)).alias("last_quarter_sales"),
        F.coalesce(F.sum(F.when((F.col("t") > 0) & (F.col("t") <= 3), F.col("sales"))), F.lit(0.0)).alias("actual_sales"))
    # Over t = 1-n .. 0: the sum of t is -n(n-1)/2, of its square (n-1)n(2n-1)/6.
    n, sum_t = F.col("n"), -F.col("n") * (F.col("n") - 1) / 2
    sum_tt = (n - 1) * n * (2 * n - 1) / 6
    spread = n * sum_tt - sum_t * sum_t
    slope = F.when(spread > 0, (n * F.col("ty") - sum_t * F.col("y")) / spread).otherwise(0.0)
    line = 3 * (F.col("y") - slope * sum_t) / n + 6 * slope  # the line at t = 1, 2 and 3
    actual = F.col("actual_sales") if holdout_quarters > 0 else F.lit(None).cast("double")
    return sums.filter(n.isNotNull()).select(
        "country", F.add_months(last_month, 1 - 3 * holdout_quarters).alias("quarter_start"),
        n.cast("int").alias("months_used"), "last_quarter_sales",
        F.greatest(line, F.lit(0.0)).alias("forecast_sales"), actual.alias("actual_sales"))
