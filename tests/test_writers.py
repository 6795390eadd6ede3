"""Jobs that write tables: commit, resume, and never show a partial report."""

import os

import pytest
from pyspark.sql import functions as F
from tillroll.sources.schemas import STORE_SCHEMAS
from tillroll.sources.store import load_store_tables


def test_loading_checks_every_file(spark, scratch):
    for name, schema in STORE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    assert {row.rows_read for row in load_store_tables(spark, scratch).collect()} == {0}
    narrow = spark.createDataFrame([], STORE_SCHEMAS["genre"]).withColumn("genre_id", F.col("genre_id").cast("int"))
    narrow.write.mode("append").parquet(f"{scratch}/genre.parquet")
    with pytest.raises(Exception, match="genre|merge"):
        load_store_tables(spark, scratch)
