"""How far market figures can be trusted: intervals from redrawn customers, and a check of new customers."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import money
from tillroll.operators.markets import customer_sales, pool_rare_groups
from tillroll.sources.store import Store

#: Redraws per market. The share of redraws beyond a bound then varies by a quarter of a percent.
REDRAWS = 4000
#: Customers redrawn in one task.
PART = 10_000

# SQL stating first values of new and earlier customers per pooled market.
NEW_CUSTOMER_CHECK_SQL = """
WITH lines AS (SELECT DISTINCT invoice_line_id, invoice_id, unit_price FROM invoice_line),
sizes AS (SELECT country, count(*) AS n FROM buyer WHERE country IS NOT NULL GROUP BY country),
pooled AS (SELECT customer_id, CASE WHEN n = 1 THEN 'Other' ELSE country END AS country FROM buyer LEFT JOIN sizes USING (country)),
sold AS (SELECT customer_id, country, invoice_date, unit_price FROM lines JOIN invoice USING (invoice_id) JOIN pooled USING (customer_id)),
starts AS (SELECT customer_id, country, min(invoice_date) AS start FROM sold GROUP BY 1, 2),
last AS (SELECT max(invoice_date) AS last FROM invoice),
firsts AS (SELECT s.country, start >= last - INTERVAL 730 DAY AS fresh, CAST(coalesce(sum(unit_price), 0) AS DOUBLE) AS value
  FROM starts s JOIN sold USING (customer_id), last WHERE start <= last - INTERVAL 90 DAY AND invoice_date < start + INTERVAL 90 DAY GROUP BY s.customer_id, 1, 2)
SELECT country, count(*) FILTER (fresh) AS new_customers, count(*) FILTER (NOT fresh) AS earlier_customers,
  avg(value) FILTER (fresh) AS new_value, avg(value) FILTER (NOT fresh) AS earlier_value, new_value - earlier_value AS difference,
  sqrt(var_samp(value) FILTER (fresh) / new_customers + var_samp(value) FILTER (NOT fresh) / earlier_customers) AS standard_error
FROM firsts GROUP BY country
"""


def _generator(*key) -> np.random.Generator:
    return np.random.default_rng(int.from_bytes(sha256(repr(key).encode()).digest()[:16], "little"))


def redrawn_sums(customers: pd.DataFrame, draw: np.random.Generator, redraws: int) -> np.ndarray:
    """Customers, sales and orders of each redraw, as three columns.

    A group that is a whole market is drawn exactly: as many customers as it
    has. In a part of a larger market each customer comes up a Poisson number
    of times, so that parts need not know of each other; with more than ten
    thousand customers, intervals differ by less than one in ten thousand.
    """
    values = np.stack([np.ones(len(customers)), customers["cents"], customers["orders"]], axis=1)
    sums = np.empty((redraws, 3))
    step = max(1, (1 << 20) // len(customers))
    for first in range(0, redraws, step):
        count = min(step, redraws - first)
        if customers["parts"].iloc[0] == 1:
            times = draw.multinomial(len(customers), np.full(len(customers), 1 / len(customers)), size=count)
        else:
            times = draw.poisson(1.0, size=(count, len(customers)))
        sums[first:first + count] = times @ values
    return sums


def market_value_intervals(store: Store, seed: int = 11, redraws: int = REDRAWS) -> DataFrame:
    """Value per buyer and average order of each pooled market, with 95% intervals.

    The bounds are the 2.5% and 97.5% points over redraws of the market's
    customers, each with all their orders. A market is dealt out in parts of
    bounded size, whose sums per redraw add up.
    """
    customers = customer_sales(store).withColumn("cents", (100 * F.col("sales")).cast("long"))
    sizes = customers.groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("cents").alias("all_cents"), F.sum("orders").alias("all_orders"),
        (F.floor(F.count(F.lit(1)) / PART) + 1).alias("parts"))
    dealt = (customers.join(sizes.withColumnRenamed("country", "market"), F.col("country").eqNullSafe(F.col("market")))
             .select("country", F.pmod(F.xxhash64("customer_id"), "parts").alias("part"), "parts", "customer_id",
                     F.coalesce("cents", F.lit(0)).alias("cents"), "orders"))

    def redraw(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("customer_id")
        country, number = part["country"].iloc[0], int(part["part"].iloc[0])
        sums = redrawn_sums(part, _generator(seed, country, number), redraws).astype("int64")
        return pd.DataFrame({"country": country, "redraw": range(redraws), "n": sums[:, 0], "cents": sums[:, 1], "orders": sums[:, 2]})

    sums = (dealt.groupBy("country", "part").applyInPandas(redraw, "country string, redraw int, n long, cents long, orders long")
            .groupBy("country", "redraw").agg(F.sum("n").alias("n"), F.sum("cents").alias("cents"), F.sum("orders").alias("orders")))

    def points(value) -> list:
        return [F.expr(f"percentile_disc({point}) WITHIN GROUP (ORDER BY {value})") for point in (0.025, 0.975)]

    (value_low, value_high), (order_low, order_high) = points("cents / 100 / n"), points("cents / 100 / orders")
    bounds = sums.where("n > 0").groupBy(F.col("country").alias("market")).agg(
        value_low.alias("value_low"), value_high.alias("value_high"), order_low.alias("order_low"), order_high.alias("order_high"))
    amounts = {"customer_lifetime_value": F.col("all_cents") / 100 / F.col("customers"), "value_low": F.col("value_low"), "value_high": F.col("value_high"),
               "average_order": F.col("all_cents") / 100 / F.col("all_orders"), "order_low": F.col("order_low"), "order_high": F.col("order_high")}
    return (sizes.join(bounds, F.col("country").eqNullSafe(F.col("market")))
            .select("country", "customers", *(F.when(F.col("all_cents").isNotNull(), amount).alias(name) for name, amount in amounts.items())))


def new_customer_check(store: Store, since_days: int = 730, first_days: int = 90) -> DataFrame:
    """What new customers of each pooled market spend in their first 90 days, beside earlier ones.

    New are those whose first purchase lies at most ``since_days`` before the
    latest invoice. Customers whose first days aren't over yet are left out.
    ``standard_error`` belongs to the difference of the two means.
    """
    per_invoice = store.unique_lines().groupBy("invoice_id").agg(F.sum(money("unit_price")).alias("sales"))
    sold = per_invoice.join(store.invoice.select("invoice_id", "customer_id", "invoice_date"), "invoice_id")
    starts = sold.groupBy("customer_id").agg(F.min("invoice_date").alias("start"))
    last = store.invoice.agg(F.max("invoice_date").alias("last"))

    def days(count: int):
        return F.make_dt_interval(F.lit(count))

    ready = starts.join(F.broadcast(last)).where(F.col("start") <= F.col("last") - days(first_days))
    early = F.when(F.col("invoice_date") < F.col("start") + days(first_days), F.col("sales"))
    values = sold.join(ready, "customer_id").groupBy("customer_id").agg(
        F.coalesce(F.sum(early), F.lit(0)).cast("double").alias("value"),
        F.first(F.col("start") >= F.col("last") - days(since_days)).alias("fresh"))
    fresh, value = F.col("fresh"), F.col("value")
    new, earlier = F.when(fresh, value), F.when(~fresh, value)
    spread = F.sqrt(F.try_divide(F.var_samp(new), F.count(new)) + F.try_divide(F.var_samp(earlier), F.count(earlier)))
    return (values.join(pool_rare_groups(store.buyer.select("customer_id", "country")), "customer_id").groupBy("country").agg(
        F.count(new).alias("new_customers"), F.count(earlier).alias("earlier_customers"), F.avg(new).alias("new_value"),
        F.avg(earlier).alias("earlier_value"), (F.avg(new) - F.avg(earlier)).alias("difference"), spread.alias("standard_error")))
