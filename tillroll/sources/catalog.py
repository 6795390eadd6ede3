"""The session catalog: running SQL over the registered store tables.

Queries and commands are Spark SQL in Spark's own dialect, passed to
``spark.sql`` unchanged (with named parameters bound by Spark, never by
string formatting). Listing reports what is visible in the current
namespace, views told apart from tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def query(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Run a caller's SQL query and return its (lazy) result."""
    return spark.sql(sql, args=args or None)


def execute(spark: SparkSession, sql: str, args: dict | None = None) -> None:
    """Run one state-changing statement (CREATE, INSERT, DROP, ...).

    Spark runs commands eagerly, so the change is made when this returns;
    errors, such as creating an object that exists, reach the caller.
    """
    spark.sql(sql, args=args or None)


def list_tables(spark: SparkSession) -> DataFrame:
    """Tables and views of the current namespace: (name, type 'view' or 'table')."""
    tables = spark.sql("SHOW TABLES").select(F.col("tableName").alias("name"))
    views = (spark.sql("SHOW VIEWS").select(F.col("viewName").alias("name"))
             .withColumn("_view", F.lit(True)))
    return (tables.join(views, "name", "left")
            .select("name", F.when(F.col("_view"), F.lit("view")).otherwise(F.lit("table"))
                    .alias("type")))
