"""Streaming jobs: a feed split into files, stopped and resumed, equals the batch answer."""

import os

import pyarrow.parquet as pq
import pytest
from tillroll.sources.store import load_store
from tillroll.streaming import feeds
from compare import assert_same, duck, sorted_rows


def split_table(src_folder, table, dest, parts):
    """Write ``table`` as ``parts`` files in file order; return their paths."""
    data = pq.read_table(os.path.join(src_folder, f"{table}.parquet"))
    step = -(-data.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"{table}-{i:03d}.parquet")
        paths.append((path, data.slice(i * step, step)))
    return paths


def deliver(paths, upto):
    for path, chunk in paths[:upto]:
        if not os.path.exists(path):
            pq.write_table(chunk, path)


@pytest.fixture
def sample(data_dir):
    return os.path.join(data_dir, "odd")


def test_merge_lines_resumes_without_repeats(spark, sample, scratch):
    feed_dir, out = os.path.join(scratch, "feed"), os.path.join(scratch, "out")
    os.makedirs(feed_dir)
    paths = split_table(sample, "invoice_line", feed_dir, 4)
    deliver(paths, 2)
    first = feeds.merge_lines(spark, feed_dir, out)
    first_ids = {r[0] for r in first.select("invoice_line_id").collect()}
    deliver(paths, 4)
    merged = feeds.merge_lines(spark, feed_dir, out)
    again = feeds.merge_lines(spark, feed_dir, out)
    expected = load_store(spark, sample).invoice_line.distinct()
    assert merged.count() == merged.select("invoice_line_id").distinct().count()
    assert sorted_rows(merged.collect()) == sorted_rows(expected.collect())
    assert again.count() == merged.count()
    assert first_ids <= {r[0] for r in merged.select("invoice_line_id").collect()}


def test_invoice_feeds_count_every_row_once(spark, sample, scratch):
    """The odd sample's rows come in no order, years apart; each file is a batch, with a stop in between."""
    feed_dir = os.path.join(scratch, "feed")
    os.makedirs(feed_dir)
    paths = split_table(sample, "invoice", feed_dir, 5)[::-1]
    hourly_out, daily_out = os.path.join(scratch, "hourly"), os.path.join(scratch, "daily")
    for upto in (2, 5, 5):
        deliver(paths, upto)
        hourly = feeds.hourly_country_revenue(spark, feed_dir, hourly_out, files_per_batch=1)
        daily = feeds.daily_rep_sales(spark, feed_dir, sample, daily_out, files_per_batch=1)
    con = duck(sample)
    assert sum(r["invoices"] for r in hourly.collect()) == pq.read_metadata(os.path.join(sample, "invoice.parquet")).num_rows
    assert_same(hourly, con, feeds.STREAMING_HOURLY_COUNTRY_REVENUE_SQL)
    assert_same(daily, con, feeds.STREAMING_DAILY_REP_SALES_SQL)


def test_orders_come_together_in_any_order(spark, sample, scratch):
    """Lines arrive before, between and after their headers; a stop after each round of deliveries."""
    feed_dir, out = os.path.join(scratch, "feed"), os.path.join(scratch, "out")
    os.makedirs(feed_dir)
    headers, lines = split_table(sample, "invoice", feed_dir, 4), split_table(sample, "invoice_line", feed_dir, 4)[::-1]
    states = []
    for n_headers, n_lines in ((0, 1), (2, 1), (4, 4), (4, 4)):
        deliver(headers, n_headers)
        deliver(lines, n_lines)
        orders = feeds.order_assembly(spark, feed_dir, feed_dir, out, files_per_batch=1)
        states.append({row["state"] for row in orders.select("state").distinct().collect()})
    assert states[0] == {"no_header"} and states[1] == states[3] == {"no_header", "no_lines", "complete"}
    assert_same(orders, duck(sample), feeds.STREAMING_ORDER_ASSEMBLY_SQL)
