"""Relational steps against a plain recount of the sample, the order of a sort, and reports after a change of input."""
import os

import pandas as pd
from pyspark.sql import functions as F

from tillroll.plans import jobs, steps
from tillroll.sources.schemas import STORE_SCHEMAS
from tillroll.streaming import feeds


def tables(root):
    return {name: pd.read_parquet(os.path.join(root, f"{name}.parquet")) for name in STORE_SCHEMAS}


def test_usa_lines_and_their_genres(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    t = tables(root)
    customers = set(t["buyer"].customer_id[t["buyer"].country == "USA"])
    invoices = set(t["invoice"].invoice_id[t["invoice"].customer_id.isin(customers)])
    lines = t["invoice_line"].drop_duplicates("invoice_line_id")
    lines = lines[lines.invoice_id.isin(invoices)]
    found = steps.project_star(spark, root).toPandas()
    assert list(found.columns) == list(lines.columns)
    assert sorted(found.invoice_line_id) == sorted(lines.invoice_line_id)
    names = dict(zip(t["genre"].genre_id, t["genre"].name))
    genre_of = {track: names.get(genre) for track, genre in zip(t["track"].track_id, t["track"].genre_id)}
    expected = lines.track_id.map(genre_of).value_counts().to_dict()
    assert {(r.genre, r.tracks_sold, r.market_lines) for r in steps.cte_reuse(spark, root).collect()} == {
        (genre, count, len(lines)) for genre, count in expected.items()}


def test_markets_come_in_order_of_sales(spark, data_dir):
    rows = [tuple(row) for row in steps.sort_by_measure(spark, os.path.join(data_dir, "sf0.001")).collect()]
    sales = [value for value in (row[-1] for row in rows) if value is not None]
    assert len(rows) > 5 and sales in (sorted(sales), sorted(sales, reverse=True))


def test_reports_follow_a_changed_table(spark, data_dir, scratch):
    for name in STORE_SCHEMAS:
        spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet")).write.parquet(f"{scratch}/{name}.parquet")
    before = {r.report_name: r.rows for r in jobs.store_report_run(spark, scratch).collect()}
    buyers = spark.read.parquet(f"{data_dir}/sf0.001/buyer.parquet").where(F.col("country") == "USA")
    buyers.write.mode("overwrite").parquet(f"{scratch}/buyer.parquet")
    after = {r.report_name: r.rows for r in jobs.store_report_run(spark, scratch).collect()}
    assert before["market_metrics"] > after["market_metrics"] == 1


def test_a_feed_reads_its_own_files_only(spark, data_dir, scratch):
    for name in ("invoice", "invoice-2", "invoice_line"):
        table = spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name.split('-')[0]}.parquet")).limit(5)
        os.makedirs(f"{scratch}/feed", exist_ok=True)
        table.toPandas().to_parquet(f"{scratch}/feed/{name}.parquet")
    query = (feeds.feed(spark, f"{scratch}/feed", "invoice").select(F.input_file_name().alias("file")).writeStream
             .format("memory").queryName("feed_files").trigger(availableNow=True).start())
    query.awaitTermination()
    assert {os.path.basename(row.file) for row in spark.table("feed_files").distinct().collect()} == {"invoice.parquet", "invoice-2.parquet"}
