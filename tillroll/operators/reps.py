"""Sales representatives: header revenue credited through the customers they own.

Invoice totals are summed per customer before the customer table is joined
(the wholesale account, 2% of invoices, becomes one row), and per
representative before the employee table is joined. The employee table is
fixed and small; every join to it runs on pre-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import as_double, full_name, money, ratio
from tillroll.sources.store import Store

# SQL stating header totals per customer with the customer's representative.
CUSTOMER_SPEND_SQL = """
SELECT i.customer_id, b.support_rep_id, CAST(sum(i.total) AS DOUBLE) AS total
FROM invoice i JOIN buyer b ON b.customer_id = i.customer_id
GROUP BY i.customer_id, b.support_rep_id
"""

# SQL stating header totals credited to each representative by full name.
REP_SALES_SQL = """
SELECT e.first_name || ' ' || e.last_name AS employee, min(e.hire_date) AS hire_date,
       CAST(sum(i.total) AS DOUBLE) AS total_sales
FROM invoice i JOIN buyer b ON b.customer_id = i.customer_id
JOIN employee e ON e.employee_id = b.support_rep_id
GROUP BY 1
"""

# SQL stating representatives ordered by ascending sales.
REP_RANKING_SQL = """
WITH r AS (""" + REP_SALES_SQL + """)
SELECT employee, total_sales FROM r ORDER BY total_sales ASC NULLS LAST, employee ASC NULLS LAST
"""

# SQL stating credited sales per representative and calendar year.
REP_SALES_BY_YEAR_SQL = """
SELECT CAST(year(i.invoice_date) AS INTEGER) AS year, e.first_name || ' ' || e.last_name AS employee,
       CAST(count(*) AS BIGINT) AS invoices, CAST(sum(i.total) AS DOUBLE) AS total_sales
FROM invoice i JOIN buyer b ON b.customer_id = i.customer_id
JOIN employee e ON e.employee_id = b.support_rep_id
GROUP BY 1, 2
"""

# SQL stating credited sales per day from each hire date to the latest invoice.
REP_SALES_PER_TENURE_DAY_SQL = """
WITH r AS (""" + REP_SALES_SQL + """),
last AS (SELECT max(CAST(invoice_date AS DATE)) AS d FROM invoice)
SELECT employee, hire_date, CAST(date_diff('day', hire_date, d) AS INTEGER) AS tenure_days, total_sales,
       CASE WHEN date_diff('day', hire_date, d) > 0 THEN total_sales / date_diff('day', hire_date, d) END
         AS sales_per_day
FROM r CROSS JOIN last
"""

# SQL stating each representative's three biggest customers.
TOP_CUSTOMERS_PER_REP_SQL = """
WITH spend AS (
  SELECT i.customer_id, b.support_rep_id, CAST(sum(i.total) AS DOUBLE) AS spend
  FROM invoice i JOIN buyer b ON b.customer_id = i.customer_id
  WHERE b.support_rep_id IN (SELECT employee_id FROM employee)
  GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY support_rep_id ORDER BY spend DESC, customer_id) AS rank
           FROM spend WHERE spend IS NOT NULL)
SELECT support_rep_id, CAST(rank AS INTEGER) AS rank, customer_id, spend FROM ranked WHERE rank <= 3
"""


def customer_totals(invoice: DataFrame, by_year: bool = False) -> DataFrame:
    """Exact DECIMAL header totals (``total``) and invoice counts per customer (and year)."""
    keys = ["customer_id"]
    if by_year:
        invoice = invoice.withColumn("year", F.year("invoice_date").cast("int"))
        keys.append("year")
    return (invoice.groupBy(*keys)
            .agg(F.sum(money("total")).alias("total"), F.count(F.lit(1)).alias("invoices")))


def customer_spend(store: Store) -> DataFrame:
    """Header totals per existing customer with the customer's representative."""
    totals = customer_totals(store.invoice)
    return (totals.join(store.buyer.select("customer_id", "support_rep_id"), "customer_id")
            .select("customer_id", "support_rep_id", as_double("total").alias("total")))


def _rep_totals(store: Store, by_year: bool) -> DataFrame:
    keys = ["year"] if by_year else []
    totals = customer_totals(store.invoice, by_year)
    per_rep = (totals.join(store.buyer.select("customer_id", "support_rep_id"), "customer_id")
               .filter(F.col("support_rep_id").isNotNull())
               .groupBy("support_rep_id", *keys)
               .agg(F.sum("total").alias("total"), F.sum("invoices").alias("invoices")))
    employees = store.employee.select(F.col("employee_id").alias("support_rep_id"),
                                      full_name("first_name", "last_name").alias("employee"),
                                      "hire_date")
    return per_rep.join(employees, "support_rep_id")


def rep_sales(store: Store) -> DataFrame:
    """Header sales per representative, grouped by full name (namesakes merge).

    Columns: employee, hire_date (earliest in the group), total_sales.
    """
    return (_rep_totals(store, by_year=False)
            .groupBy("employee")
            .agg(F.min("hire_date").alias("hire_date"),
                 as_double(F.sum("total")).alias("total_sales")))


def rep_sales_per_tenure_day(store: Store) -> DataFrame:
    """Credited sales per day of tenure, counted from hire date to the latest invoice date.

    Columns: employee, hire_date, tenure_days, total_sales, sales_per_day.
    Representatives hired at different times become comparable; one hired
    on or after the latest invoice (or with no hire date) gets no rate. The
    latest invoice date is a one-row aggregate joined to every row.
    """
    last = store.invoice.agg(F.max(F.to_date("invoice_date")).alias("_last"))
    days = F.datediff(F.col("_last"), F.col("hire_date"))
    return (rep_sales(store).crossJoin(F.broadcast(last))
            .select("employee", "hire_date", days.alias("tenure_days"), "total_sales",
                    F.try_divide(F.col("total_sales"), F.when(days > 0, days).cast("double"))
                    .alias("sales_per_day")))


def rep_ranking(sales: DataFrame) -> DataFrame:
    """Representatives by ascending credited sales, NULL sales and names last."""
    return (sales.select("employee", "total_sales")
            .orderBy(F.col("total_sales").asc_nulls_last(), F.col("employee").asc_nulls_last()))


def rep_sales_by_year(store: Store) -> DataFrame:
    """Credited invoices and header sales per representative name and calendar year."""
    return (_rep_totals(store, by_year=True)
            .groupBy("year", "employee")
            .agg(F.sum("invoices").cast("bigint").alias("invoices"),
                 as_double(F.sum("total")).alias("total_sales")))


def rep_gap(sales: DataFrame) -> DataFrame:
    """Gap between the best and the worst selling representative.

    gap_pct is the bottom's shortfall as a percent of the top's sales: how
    much less the weakest representative sells than the strongest.
    """
    ranked = sales.filter(F.col("total_sales").isNotNull())
    return ranked.agg(
        F.max_by("employee", F.struct("total_sales", "employee")).alias("top_employee"),
        F.max("total_sales").alias("top_sales"),
        F.min_by("employee", F.struct("total_sales", "employee")).alias("bottom_employee"),
        F.min("total_sales").alias("bottom_sales"),
    ).select("*", (F.try_divide(F.col("top_sales") - F.col("bottom_sales"), F.col("top_sales")) * 100)
             .alias("gap_pct"),
             (ratio("top_sales", "bottom_sales")).alias("top_to_bottom_ratio"))


def top_customers_per_rep(store: Store, k: int = 3) -> DataFrame:
    """Each representative's k biggest customers by header spend.

    Ranking is a window per representative filtered to rank <= k; Spark
    inserts a partial group limit before the shuffle, so each task sends at
    most k rows per representative however many customers one owns.
    """
    spend = customer_spend(store).filter(F.col("total").isNotNull())
    reps = store.employee.select(F.col("employee_id").alias("support_rep_id"))
    owned = spend.join(reps, "support_rep_id", "left_semi")
    order = Window.partitionBy("support_rep_id").orderBy(F.col("total").desc(), F.col("customer_id"))
    return (owned.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k)
            .select("support_rep_id", F.col("rank").cast("int"), "customer_id",
                    F.col("total").alias("spend")))


# SQL stating how much of the gap to the best representative a line through sales by tenure explains.
REP_GAP_EXPLAINED_SQL = """
WITH sales AS (""" + REP_SALES_SQL + """),
tenure AS (SELECT *, CAST(date_diff('day', hire_date, (SELECT CAST(max(invoice_date) AS DATE) FROM invoice)) AS INTEGER) AS tenure_days FROM sales),
part AS (SELECT * FROM tenure WHERE hire_date IS NOT NULL AND total_sales IS NOT NULL),
line AS (SELECT CASE WHEN min(tenure_days) = max(tenure_days) THEN 0 ELSE regr_slope(total_sales, tenure_days) END AS slope,
  avg(total_sales) AS mean_sales, avg(tenure_days) AS mean_tenure FROM part),
fitted AS (SELECT employee, mean_sales + slope * (tenure_days - mean_tenure) AS expected_sales, total_sales AS own FROM part, line),
best AS (SELECT own AS best_own, expected_sales AS best_expected FROM fitted ORDER BY own DESC, employee ASC NULLS LAST LIMIT 1)
SELECT t.employee, hire_date, tenure_days, total_sales, expected_sales, best_own - own AS gap, best_expected - expected_sales AS gap_from_tenure
FROM tenure t LEFT JOIN fitted f ON f.employee IS NOT DISTINCT FROM t.employee AND f.own = t.total_sales LEFT JOIN best ON f.own IS NOT NULL
"""


def rep_gap_explained(sales: DataFrame, invoice: DataFrame) -> DataFrame:
    """How far each representative is behind the best, and how much of it follows from the hire dates.

    ``sales`` is :func:`rep_sales`. A straight line through sales by days of
    tenure gives what a representative hired then can be expected to sell;
    ``gap_from_tenure`` is the difference between the best's and one's own
    expectation. Those without a hire date or sales take no part. All windows
    run over one row per representative.
    """
    last = invoice.agg(F.max(F.to_date("invoice_date")).alias("last"))
    rows = sales.join(F.broadcast(last)).select("employee", "hire_date", F.datediff("last", "hire_date").alias("tenure_days"), "total_sales")
    part = rows.where("tenure_days IS NOT NULL AND total_sales IS NOT NULL")
    line = part.agg(F.coalesce(F.regr_slope("total_sales", "tenure_days"), F.lit(0.0)).alias("slope"),
                    F.avg("total_sales").alias("mean_sales"), F.avg("tenure_days").alias("mean_tenure"))
    takes_part = F.col("tenure_days").isNotNull() & F.col("total_sales").isNotNull()
    expected = F.when(takes_part, F.col("mean_sales") + F.col("slope") * (F.col("tenure_days") - F.col("mean_tenure")))
    fitted = rows.join(F.broadcast(line)).withColumn("expected_sales", expected)
    order = Window.partitionBy().orderBy(F.col("expected_sales").isNull(), F.desc("total_sales"), F.asc_nulls_last("employee"))
    best, best_expected = (F.first(name).over(order) for name in ("total_sales", "expected_sales"))
    return fitted.select("employee", "hire_date", "tenure_days", "total_sales", "expected_sales",
                         F.when(takes_part, best - F.col("total_sales")).alias("gap"),
                         (best_expected - F.col("expected_sales")).alias("gap_from_tenure"))
