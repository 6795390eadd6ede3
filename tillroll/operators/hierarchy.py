"""The reporting tree of employees (``reports_to`` links).

The tree is walked with a recursive common table expression, which Spark
runs as a union loop: each step joins the chain found so far to the
employee table until no employee has a manager left. The employee table is
fixed in size, so the chains (employee, ancestor, distance) are few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import as_double
from tillroll.operators.reps import customer_totals
from tillroll.sources.store import Store

# SQL stating each employee's depth, top manager and chain of managers.
EMPLOYEE_REPORTING_DEPTH_SQL = """
WITH RECURSIVE chain(employee_id, ancestor, dist) AS (
  SELECT employee_id, reports_to, 1 FROM employee WHERE reports_to IS NOT NULL
  UNION ALL
  SELECT c.employee_id, e.reports_to, c.dist + 1 FROM chain c JOIN employee e ON e.employee_id = c.ancestor
  WHERE e.reports_to IS NOT NULL)
SELECT e.employee_id, CAST(COALESCE(max(c.dist), 0) AS INTEGER) AS depth,
       COALESCE(arg_max(c.ancestor, c.dist), e.employee_id) AS top_id,
       COALESCE(list(c.ancestor ORDER BY c.dist) FILTER (WHERE c.ancestor IS NOT NULL), []) AS manager_chain
FROM employee e LEFT JOIN chain c ON c.employee_id = e.employee_id
GROUP BY e.employee_id
"""

# SQL stating own and team sales of every employee.
REP_HIERARCHY_SALES_SQL = """
WITH RECURSIVE chain(employee_id, ancestor) AS (
  SELECT employee_id, reports_to FROM employee WHERE reports_to IS NOT NULL
  UNION ALL
  SELECT c.employee_id, e.reports_to FROM chain c JOIN employee e ON e.employee_id = c.ancestor
  WHERE e.reports_to IS NOT NULL),
own AS (SELECT b.support_rep_id AS employee_id, sum(i.total) AS sales
        FROM invoice i JOIN buyer b ON b.customer_id = i.customer_id GROUP BY 1),
members AS (SELECT employee_id AS head, employee_id AS member FROM employee
            UNION ALL SELECT ancestor, employee_id FROM chain)
SELECT m.head AS employee_id, CAST(count(*) AS BIGINT) AS team_size,
       CAST(COALESCE(max(CASE WHEN m.member = m.head THEN o.sales END), 0) AS DOUBLE) AS own_sales,
       CAST(COALESCE(sum(o.sales), 0) AS DOUBLE) AS team_sales
FROM members m LEFT JOIN own o ON o.employee_id = m.member
GROUP BY m.head
"""


def manager_chains(spark: SparkSession, employee: DataFrame) -> DataFrame:
    """(employee_id, ancestor, dist): every manager above each employee, dist >= 1."""
    return spark.sql("""
        WITH RECURSIVE chain(employee_id, ancestor, dist) AS (
          SELECT employee_id, reports_to, 1 FROM {emp} WHERE reports_to IS NOT NULL
          UNION ALL
          SELECT c.employee_id, e.reports_to, c.dist + 1
          FROM chain c JOIN {emp} e ON e.employee_id = c.ancestor
          WHERE e.reports_to IS NOT NULL)
        SELECT employee_id, ancestor, dist FROM chain""",
                     emp=employee.select("employee_id", "reports_to"))


def employee_reporting_depth(spark: SparkSession, employee: DataFrame) -> DataFrame:
    """Each employee's level in the tree, top manager and managers nearest first."""
    chains = manager_chains(spark, employee)
    per_employee = (chains.groupBy("employee_id")
                    .agg(F.max("dist").alias("depth"),
                         F.max_by("ancestor", "dist").alias("top_id"),
                         F.array_sort(F.collect_list(F.struct("dist", "ancestor"))).alias("_chain")))
    return (employee.select("employee_id").join(per_employee, "employee_id", "left")
            .select("employee_id",
                    F.coalesce(F.col("depth"), F.lit(0)).cast("int").alias("depth"),
                    F.coalesce(F.col("top_id"), F.col("employee_id")).alias("top_id"),
                    F.coalesce(F.transform("_chain", lambda s: s["ancestor"]),
                               F.array().cast("array<bigint>")).alias("manager_chain")))


def rep_hierarchy_sales(spark: SparkSession, store: Store) -> DataFrame:
    """Header sales of each employee and of everyone reporting to them.

    own_sales is credited through the customers an employee represents;
    team_sales adds the own_sales of every employee below, at any depth.
    """
    employee = store.employee
    totals = customer_totals(store.invoice)
    own = (totals.join(store.buyer.select("customer_id", "support_rep_id"), "customer_id")
           .groupBy(F.col("support_rep_id").alias("member"))
           .agg(F.sum("total").alias("sales")))
    members = (employee.select(F.col("employee_id").alias("head"), F.col("employee_id").alias("member"))
               .unionByName(manager_chains(spark, employee)
                            .select(F.col("ancestor").alias("head"), F.col("employee_id").alias("member"))))
    joined = members.join(own, "member", "left")
    return (joined.groupBy(F.col("head").alias("employee_id"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("team_size"),
                 as_double(F.coalesce(F.max(F.when(F.col("member") == F.col("head"),
                                                   F.col("sales"))), F.lit(0)))
                 .alias("own_sales"),
                 as_double(F.coalesce(F.sum("sales"), F.lit(0))).alias("team_sales")))
