"""Market metrics: buyers, sales, order value and value per buyer by country.

Countries with a single customer are pooled into one labelled group. Sales
are summed per invoice first (the lines are already partitioned by invoice),
then per customer, and only then joined to the customer's market: every join
after the fact table runs on pre-aggregated rows, and no distinct count (with
its row-multiplying expand) is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import as_double, money, ratio
from tillroll.sources.store import Store

# SQL stating per pooled market: buyers, exact line sales and orders (the
# rows the market queries below are built from).
_MARKET_ROWS = """
WITH lines AS (SELECT DISTINCT invoice_line_id, invoice_id, unit_price FROM invoice_line),
sizes AS (SELECT country, count(*) AS n FROM buyer WHERE country IS NOT NULL GROUP BY country),
pooled AS (
  SELECT b.customer_id, CASE WHEN s.n = 1 THEN 'Other' ELSE b.country END AS country
  FROM buyer b LEFT JOIN sizes s ON s.country = b.country),
sold AS (
  SELECT p.country, p.customer_id, l.invoice_id, l.unit_price
  FROM lines l JOIN invoice i ON i.invoice_id = l.invoice_id
  JOIN pooled p ON p.customer_id = i.customer_id),
agg AS (
  SELECT country, count(DISTINCT customer_id) AS customers, sum(unit_price) AS sales,
         count(DISTINCT invoice_id) AS orders
  FROM sold GROUP BY country)
"""

# SQL stating market metrics with one-customer countries pooled as 'Other'.
MARKET_METRICS_SQL = _MARKET_ROWS + """
SELECT country, CAST(customers AS BIGINT) AS customers, CAST(sales AS DOUBLE) AS total_sales,
       CAST(sales AS DOUBLE) / orders AS average_order,
       CAST(sales AS DOUBLE) / customers AS customer_lifetime_value
FROM agg
ORDER BY country IS NOT DISTINCT FROM 'Other', sales DESC NULLS LAST, country ASC NULLS LAST
"""

# SQL stating each market's share of all sales.
SALES_BREAKDOWN_SQL = _MARKET_ROWS + """
SELECT country, CAST(sales AS DOUBLE) AS total_sales,
       CAST(sales AS DOUBLE) / NULLIF(CAST((SELECT sum(sales) FROM agg) AS DOUBLE), 0) AS share
FROM agg
"""

# SQL stating each market's percent of buyers and of sales.
PERCENT_OF_TOTAL_SQL = _MARKET_ROWS + """
SELECT country,
       CAST(customers * 100 AS DOUBLE) / NULLIF((SELECT sum(customers) FROM agg), 0) AS customers_pct,
       CAST(sales * 100 AS DOUBLE) / NULLIF(CAST((SELECT sum(sales) FROM agg) AS DOUBLE), 0) AS total_sales_pct
FROM agg
"""

# SQL stating value per buyer of unpooled markets.
MARKET_CUSTOMER_VALUE_SQL = _MARKET_ROWS + """
SELECT country, CAST(sales AS DOUBLE) / customers AS customer_lifetime_value
FROM agg WHERE country IS DISTINCT FROM 'Other'
"""

# SQL stating each market's average order against the unweighted mean of markets.
DEVIATION_FROM_MEAN_SQL = _MARKET_ROWS + """,
metrics AS (SELECT country, CAST(sales AS DOUBLE) / orders AS average_order FROM agg)
SELECT country, average_order * 100 / (SELECT avg(average_order) FROM metrics) - 100 AS pct_difference
FROM metrics WHERE country IS DISTINCT FROM 'Other'
"""

# SQL stating market positions with 'Other' pinned last.
SORT_PINNED_LAST_SQL = _MARKET_ROWS + """
SELECT CAST(row_number() OVER (ORDER BY country IS NOT DISTINCT FROM 'Other', sales DESC NULLS LAST,
                               country ASC NULLS LAST) AS INTEGER) AS position,
       country, CAST(sales AS DOUBLE) AS total_sales
FROM agg
"""

# SQL stating the market metrics per calendar year.
MARKET_METRICS_BY_YEAR_SQL = """
WITH lines AS (SELECT DISTINCT invoice_line_id, invoice_id, unit_price FROM invoice_line),
sizes AS (SELECT country, count(*) AS n FROM buyer WHERE country IS NOT NULL GROUP BY country),
pooled AS (
  SELECT b.customer_id, CASE WHEN s.n = 1 THEN 'Other' ELSE b.country END AS country
  FROM buyer b LEFT JOIN sizes s ON s.country = b.country),
sold AS (
  SELECT CAST(year(i.invoice_date) AS INTEGER) AS year, p.country, p.customer_id, l.invoice_id, l.unit_price
  FROM lines l JOIN invoice i ON i.invoice_id = l.invoice_id
  JOIN pooled p ON p.customer_id = i.customer_id),
agg AS (
  SELECT year, country, count(DISTINCT customer_id) AS customers, sum(unit_price) AS sales,
         count(DISTINCT invoice_id) AS orders
  FROM sold GROUP BY year, country)
SELECT year, country, CAST(customers AS BIGINT) AS customers, CAST(sales AS DOUBLE) AS total_sales,
       CAST(sales AS DOUBLE) / orders AS average_order,
       CAST(sales AS DOUBLE) / customers AS customer_lifetime_value
FROM agg
"""

# SQL stating relabelling one-customer countries as 'Other'.
POOL_RARE_GROUPS_SQL = """
WITH sizes AS (SELECT country, count(*) AS n FROM buyer WHERE country IS NOT NULL GROUP BY country)
SELECT b.customer_id, CASE WHEN s.n <= 1 THEN 'Other' ELSE b.country END AS country
FROM buyer b LEFT JOIN sizes s ON s.country = b.country
"""

# SQL stating the number of customers in each customer's market.
CORRELATED_COUNT_SQL = """
SELECT b.customer_id, b.country,
       CAST((SELECT count(*) FROM buyer o WHERE o.country = b.country) AS BIGINT) AS market_customers
FROM buyer b
"""


def pool_rare_groups(df: DataFrame, key: str = "country", max_size: int = 1,
                     label: str = "Other") -> DataFrame:
    """Relabel ``key`` as ``label`` on rows whose key value has at most ``max_size`` rows.

    Group sizes come from a partial aggregate (one row per value, small), left
    joined back, so a NULL key matches nothing and is never pooled.
    """
    sizes = (df.filter(F.col(key).isNotNull()).groupBy(key)
             .agg(F.count(F.lit(1)).alias("_group_size")))
    joined = df.join(sizes, key, "left")
    pooled = F.when(F.col("_group_size") <= max_size, F.lit(label)).otherwise(F.col(key))
    return joined.withColumn(key, pooled).select(*df.columns)


def group_sizes(df: DataFrame, key: str = "country", name: str = "market_customers") -> DataFrame:
    """Each row with the number of rows sharing its key exactly; 0 for a NULL key."""
    sizes = (df.filter(F.col(key).isNotNull()).groupBy(key)
             .agg(F.count(F.lit(1)).alias(name)))
    return (df.join(sizes, key, "left")
            .select(*df.columns, F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)))


def pinned_last_order(key: str, label: str, measure: str) -> list[Column]:
    """Sort keys: measure descending with the ``label`` row last, ties by key."""
    return [F.col(key).eqNullSafe(F.lit(label)).asc(), F.col(measure).desc_nulls_last(),
            F.col(key).asc_nulls_last()]


def customer_sales(store: Store, max_size: int = 1, label: str = "Other", by_year: bool = False) -> DataFrame:
    """Per existing customer with counted lines: pooled ``country``, exact ``sales`` and ``orders`` (and ``year``)."""
    lines = store.unique_lines()
    per_invoice = lines.groupBy("invoice_id").agg(F.sum(money("unit_price")).alias("sales"))
    header_cols = ["invoice_id", "customer_id"]
    if by_year:
        header_cols.append(F.year("invoice_date").alias("year"))
    headers = store.invoice.select(*header_cols)
    keys = ["year"] if by_year else []
    per_customer = (per_invoice.join(headers, "invoice_id")
                    .groupBy("customer_id", *keys)
                    .agg(F.sum("sales").alias("sales"), F.count(F.lit(1)).alias("orders")))
    markets = pool_rare_groups(store.buyer.select("customer_id", "country"), "country",
                               max_size, label)
    return per_customer.join(markets, "customer_id")


def market_table(store: Store, max_size: int = 1, label: str = "Other",
                 by_year: bool = False) -> DataFrame:
    """Per (pooled) market: customers, orders and exact DECIMAL sales (``sales``).

    The internal form shared by the reports; :func:`market_metrics` exposes
    the doubles.
    """
    keys = ["year"] if by_year else []
    return (customer_sales(store, max_size, label, by_year)
            .groupBy(*keys, "country")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("sales").alias("sales"),
                 F.sum("orders").alias("orders")))


def _metric_columns(table: DataFrame, keys: list[str]) -> DataFrame:
    return table.select(
        *keys, "country",
        F.col("customers").cast("bigint"),
        as_double("sales").alias("total_sales"),
        ratio("sales", "orders").alias("average_order"),
        ratio("sales", "customers").alias("customer_lifetime_value"))


def market_metrics(store: Store, max_size: int = 1, label: str = "Other") -> DataFrame:
    """Buyers, sales, average order and value per buyer by pooled market.

    Ordered by total_sales descending with ``label`` last, ties by country.
    """
    return (_metric_columns(market_table(store, max_size, label), [])
            .orderBy(*pinned_last_order("country", label, "total_sales")))


def market_metrics_by_year(store: Store, max_size: int = 1, label: str = "Other") -> DataFrame:
    """market_metrics per calendar year; pooling is decided on the whole buyer table."""
    return (_metric_columns(market_table(store, max_size, label, by_year=True), ["year"])
            .withColumn("year", F.col("year").cast("int"))
            .orderBy("year", *pinned_last_order("country", label, "total_sales")))


def _all_rows() -> Window:
    # Market tables hold one row per market, so a window over all of them is
    # a few hundred rows in one task at most.
    return Window.partitionBy()


def sales_breakdown(table: DataFrame, label: str = "Other") -> DataFrame:
    """Each market's fraction of all sales, the pooled row included."""
    return (table.select("country", as_double("sales").alias("total_sales"),
                         ratio("sales", F.sum("sales").over(_all_rows())).alias("share"))
            .orderBy(*pinned_last_order("country", label, "total_sales")))


def percent_of_total(table: DataFrame, label: str = "Other") -> DataFrame:
    """Each market's percent of all buyers and of all sales; each column sums to 100."""
    everything = _all_rows()
    return (table.select("country", "sales",
                         ratio(F.col("customers") * 100, F.sum("customers").over(everything))
                         .alias("customers_pct"),
                         ratio(F.col("sales") * 100, F.sum("sales").over(everything))
                         .alias("total_sales_pct"))
            .orderBy(*pinned_last_order("country", label, "sales"))
            .drop("sales"))


def deviation_from_mean(metrics: DataFrame, label: str = "Other") -> DataFrame:
    """Percent difference of each market's average order from the unweighted mean.

    The mean includes the pooled row, which is dropped afterwards.
    """
    mean = F.avg("average_order").over(_all_rows())
    return (metrics.select("country", "total_sales",
                           (F.try_divide(F.col("average_order") * 100, mean) - 100)
                           .alias("pct_difference"))
            .filter(~F.col("country").eqNullSafe(F.lit(label)))
            .orderBy(*pinned_last_order("country", label, "total_sales"))
            .drop("total_sales"))


def market_customer_value(metrics: DataFrame, label: str = "Other") -> DataFrame:
    """Value per buyer for each market except the pooled one, in metrics order."""
    return (metrics.filter(~F.col("country").eqNullSafe(F.lit(label)))
            .orderBy(*pinned_last_order("country", label, "total_sales"))
            .select("country", "customer_lifetime_value"))


def sort_pinned_last(metrics: DataFrame, label: str = "Other") -> DataFrame:
    """Markets numbered by sales descending, the pooled row always last."""
    position = F.row_number().over(
        Window.orderBy(*pinned_last_order("country", label, "total_sales")))
    return (metrics.select(position.cast("int").alias("position"), "country", "total_sales")
            .orderBy("position"))


def promising_markets(table: DataFrame, label: str = "Other", min_lift_pct: float = 5.0,
                      min_orders: int = 30) -> DataFrame:
    """Markets with growth potential: orders and buyers worth more than the typical market's.

    ``table`` is :func:`market_table` (customers, exact sales, orders per
    pooled market). A market is promising when its average order is at least
    ``min_lift_pct`` percent above the unweighted mean over all markets and
    its value per buyer is above that mean as well: buyers there spend more
    per order and over their lifetime. The pooled row and a NULL market are
    never picked. Markets with fewer than ``min_orders`` orders are kept but
    flagged, since a small sample gives little confidence.
    """
    everything = _all_rows()
    metrics = table.select(
        "country", F.col("customers").cast("bigint"), as_double("sales").alias("total_sales"),
        F.col("orders").cast("bigint"),
        ratio("sales", "orders").alias("average_order"),
        ratio("sales", "customers").alias("customer_lifetime_value"))
    scored = metrics.select(
        "*",
        (F.try_divide(F.col("average_order") * 100, F.avg("average_order").over(everything)) - 100)
        .alias("order_lift_pct"),
        (F.try_divide(F.col("customer_lifetime_value") * 100,
                      F.avg("customer_lifetime_value").over(everything)) - 100)
        .alias("value_lift_pct"))
    return (scored
            .filter(F.col("country").isNotNull() & (F.col("country") != F.lit(label)))
            .filter((F.col("order_lift_pct") >= min_lift_pct) & (F.col("value_lift_pct") > 0))
            .withColumn("small_sample", F.col("orders") < min_orders)
            .orderBy(F.col("order_lift_pct").desc(), F.col("country")))


# SQL stating order statistics per pooled market.
MARKET_CONFIDENCE_SQL = """
WITH lines AS (SELECT DISTINCT invoice_line_id, invoice_id, unit_price FROM invoice_line),
sizes AS (SELECT country, count(*) AS n FROM buyer WHERE country IS NOT NULL GROUP BY country),
pooled AS (
  SELECT b.customer_id, CASE WHEN s.n = 1 THEN 'Other' ELSE b.country END AS country
  FROM buyer b LEFT JOIN sizes s ON s.country = b.country),
orders AS (SELECT l.invoice_id, sum(l.unit_price) AS sales FROM lines l GROUP BY 1),
per_market AS (
  SELECT p.country, CAST(o.sales AS DOUBLE) AS sales
  FROM orders o JOIN invoice i ON i.invoice_id = o.invoice_id JOIN pooled p ON p.customer_id = i.customer_id)
SELECT country, CAST(count(*) AS BIGINT) AS orders, avg(sales) AS mean_order,
       stddev_samp(sales) AS stddev_order, stddev_samp(sales) / sqrt(count(sales)) AS standard_error,
       count(*) < 30 AS small_sample
FROM per_market GROUP BY country
"""


def market_confidence(store: Store, max_size: int = 1, label: str = "Other",
                      min_orders: int = 30) -> DataFrame:
    """Per pooled market: orders with lines, mean and spread of their line sales.

    standard_error is the sample standard deviation over the square root of
    the orders with a known amount; small_sample flags markets with fewer
    than ``min_orders`` orders, where market_metrics' averages rest on
    little data.
    """
    per_invoice = (store.unique_lines().groupBy("invoice_id")
                   .agg(F.sum(money("unit_price")).cast("double").alias("sales")))
    markets = pool_rare_groups(store.buyer.select("customer_id", "country"), "country",
                               max_size, label)
    orders = (per_invoice.join(store.invoice.select("invoice_id", "customer_id"), "invoice_id")
              .join(markets, "customer_id"))
    return (orders.groupBy("country")
            .agg(F.count(F.lit(1)).alias("orders"), F.avg("sales").alias("mean_order"),
                 F.stddev_samp("sales").alias("stddev_order"), F.count("sales").alias("_known"))
            .select("country", F.col("orders").cast("bigint"), "mean_order", "stddev_order",
                    (F.col("stddev_order") / F.sqrt("_known")).alias("standard_error"),
                    (F.col("orders") < min_orders).alias("small_sample")))
