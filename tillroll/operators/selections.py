"""Row selections and per-row classifications over single store tables.

Each is a narrow transformation (no shuffle): the filters are pushed into
the Parquet scan, and only the named columns are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import as_double, money, ratio
from tillroll.sources.store import unique_lines

# SQL stating classifying invoices as large or small at 10.00.
CASE_WHEN_SQL = """
SELECT invoice_id, CASE WHEN total >= 10.00 THEN 'large' ELSE 'small' END AS size FROM invoice
"""

# SQL stating invoices billed to the USA or Canada.
FILTER_IN_SQL = """
SELECT invoice_id, billing_country, CAST(total AS DOUBLE) AS total
FROM invoice WHERE billing_country IN ('USA', 'Canada')
"""

# SQL stating lines sold at a positive price in a quantity above one.
PREDICATE_AND_SQL = """
SELECT DISTINCT invoice_line_id, CAST(unit_price AS DOUBLE) AS unit_price, quantity
FROM invoice_line WHERE unit_price > 0 AND quantity > 1
"""

# SQL stating the sum and mean of header totals.
COLUMN_SUMMARY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS invoices, CAST(count(total) AS BIGINT) AS counted,
       CAST(sum(total) AS DOUBLE) AS total_sum,
       CAST(sum(total) AS DOUBLE) / NULLIF(count(total), 0) AS total_mean
FROM invoice
"""


def size_classes(invoice: DataFrame, threshold: float = 10.00) -> DataFrame:
    """'large' when total >= threshold, else 'small'; a NULL total is 'small'."""
    large = money("total") >= F.lit(threshold).cast("decimal(18,2)")
    return invoice.select("invoice_id",
                          F.when(large, F.lit("large")).otherwise(F.lit("small")).alias("size"))


def billed_to(invoice: DataFrame, markets: list[str]) -> DataFrame:
    """Invoices whose billing_country equals one of ``markets`` exactly."""
    return (invoice.filter(F.col("billing_country").isin(list(markets)))
            .select("invoice_id", "billing_country", as_double("total").alias("total")))


def multi_unit_paid_lines(lines: DataFrame) -> DataFrame:
    """Lines with unit_price > 0 and quantity > 1 (NULL in either fails), each once.

    Copies of a line are equal, so they are removed after the filter.
    """
    return (unique_lines(lines.filter((F.col("unit_price") > 0) & (F.col("quantity") > 1)))
            .select("invoice_line_id", as_double("unit_price").alias("unit_price"), "quantity"))


def total_summary(invoice: DataFrame) -> DataFrame:
    """Rows, non-NULL totals, their exact sum and mean, in one aggregate."""
    summed = invoice.agg(F.count(F.lit(1)).alias("invoices"),
                         F.count("total").alias("counted"),
                         F.sum(money("total")).alias("_sum"))
    return summed.select(F.col("invoices").cast("bigint"), F.col("counted").cast("bigint"),
                         as_double("_sum").alias("total_sum"),
                         ratio("_sum", "counted").alias("total_mean"))
