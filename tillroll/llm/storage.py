"""Tables that a job writes between its steps, in the folder all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.session import fresh_location


def saved(table: DataFrame, name: str) -> DataFrame:
    """Write a table and read it from there, so that lost executors cost no earlier step."""
    path = fresh_location(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
