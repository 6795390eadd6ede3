"""Late invoices against a running maximum computed row by row in id order.

Small block widths send the sample through many blocks and super-blocks;
made-up ids with a huge gap check that sparse ids stay correct.
"""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import types as T

from tillroll.operators import timeline
from tillroll.sources.store import read_table

SCHEMA = T.StructType([
    T.StructField("invoice_id", T.LongType()),
    T.StructField("invoice_date", T.TimestampNTZType()),
])


def brute_force(rows):
    late, prior = [], None
    for invoice_id, date in sorted(rows):
        if prior is not None and date < prior:
            late.append((invoice_id, date, prior))
        prior = date if prior is None else max(prior, date)
    return late


def late_of(df):
    return sorted((r["invoice_id"], r["invoice_date"], r["prior_max"]) for r in df.collect())


@pytest.mark.parametrize("rows_per_block", [1, 2, 7, 1_000_000])
def test_sample_invoices(spark, data_dir, rows_per_block):
    invoice = read_table(spark, os.path.join(data_dir, "odd"), "invoice")
    rows = [tuple(r) for r in invoice.select("invoice_id", "invoice_date").collect()]
    got = late_of(timeline.late_invoice_report(invoice, rows_per_block=rows_per_block))
    assert got == brute_force(rows)


@pytest.mark.parametrize("rows_per_block", [1, 3, 1000])
def test_made_up_sparse_ids(spark, rows_per_block):
    # Made-up invoices: a dense run of ids, then ids far beyond it.
    rnd = random.Random(5)
    start = dt.datetime(2020, 1, 1)
    ids = list(range(1, 60)) + [10**15 + k for k in range(0, 40, 3)] + [4 * 10**17, 4 * 10**17 + 1]
    rows = [(i, start + dt.timedelta(days=rnd.randint(0, 400))) for i in ids]
    invoice = spark.createDataFrame(rows, SCHEMA)
    got = late_of(timeline.late_invoice_report(invoice, rows_per_block=rows_per_block))
    assert got == brute_force(rows)
