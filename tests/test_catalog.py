"""Loading, SQL queries and commands, and catalog listing."""

import os
import shutil

import pytest
from pyspark.errors import AnalysisException

from tillroll.plans import jobs
from tillroll.sources import catalog
from tillroll.sources.store import SchemaMismatch, load_store, register_store


def test_load_store_tables_counts(spark, data_dir):
    got = {r[0]: (r[1], r[2]) for r in jobs.load_store_tables(spark, os.path.join(data_dir, "odd"))
           .collect()}
    assert set(got) == {"genre", "employee", "buyer", "track", "invoice", "invoice_line"}
    for name, (rows, keys) in got.items():
        if name == "invoice_line":
            assert rows > keys
        else:
            assert rows == keys
    assert spark.table("invoice").count() == got["invoice"][0]


def test_missing_table_or_wrong_type_fails(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.001")
    for name in ["genre", "employee", "buyer", "track", "invoice"]:
        shutil.copy(os.path.join(src, f"{name}.parquet"), scratch)
    with pytest.raises(AnalysisException):
        load_store(spark, scratch)
    spark.read.parquet(os.path.join(src, "invoice_line.parquet")) \
        .selectExpr("invoice_line_id", "invoice_id", "CAST(track_id AS STRING) AS track_id",
                    "unit_price", "quantity") \
        .write.parquet(os.path.join(scratch, "invoice_line.parquet"))
    with pytest.raises(SchemaMismatch):
        load_store(spark, scratch)


def test_sql_query_binds_parameters(spark, data_dir):
    register_store(load_store(spark, os.path.join(data_dir, "sf0.001")))
    got = catalog.query(spark, "SELECT count(*) FROM invoice WHERE total >= :t", {"t": 0}).first()[0]
    assert got == spark.table("invoice").filter("total >= 0").count()


def test_sql_command_repeated_create_fails(spark, scratch):
    name = "tillroll_cmd_" + os.path.basename(scratch).replace("-", "_")
    catalog.execute(spark, f"CREATE TEMPORARY VIEW {name} AS SELECT 1 AS x")
    with pytest.raises(AnalysisException):
        catalog.execute(spark, f"CREATE TEMPORARY VIEW {name} AS SELECT 1 AS x")
    catalog.execute(spark, f"DROP VIEW {name}")
    with pytest.raises(AnalysisException):
        catalog.execute(spark, f"DROP VIEW {name}")


def test_sql_command_job_writes_table(spark, data_dir):
    df = jobs.sql_command(spark, os.path.join(data_dir, "sf0.001"))
    assert df.columns == ["genre", "lines"] and df.count() > 0


def test_list_tables_shows_the_six_views(spark, data_dir):
    got = sorted(tuple(r) for r in jobs.list_tables(spark, os.path.join(data_dir, "sf0.001"))
                 .collect())
    assert got == sorted((n, "view") for n in
                         ["genre", "employee", "buyer", "track", "invoice", "invoice_line"])


def test_list_tables_tells_tables_from_views(spark, scratch):
    own = spark.newSession()
    spark.range(3).write.parquet(os.path.join(scratch, "t"))
    own.sql(f"CREATE TABLE listed_table USING parquet LOCATION '{scratch}/t'")
    own.range(2).createOrReplaceTempView("listed_view")
    got = dict(tuple(r) for r in catalog.list_tables(own).collect())
    assert got["listed_table"] == "table" and got["listed_view"] == "view"
    own.sql("DROP TABLE listed_table")
