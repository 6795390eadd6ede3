"""Physical plans: no Python in the hot path, no Cartesian products, filters pushed down."""

import os

import pytest
from tillroll.plans import jobs

CORE = ["category_share", "rep_sales", "market_metrics", "bundle_purchase_mix",
        "classify_baskets", "category_share_by_market", "track_copurchase_pairs",
        "late_invoice_report", "validate_store", "set_equality"]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_no_python_or_cartesian(spark, data_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_market_filter_reaches_the_scan(spark, data_dir):
    df = jobs.category_share(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_of(df)
    assert "EqualTo(country,USA)" in plan
    assert "ReadSchema: struct<customer_id:bigint,country:string>" in plan


def test_fact_scan_reads_only_needed_columns(spark, data_dir):
    plan = plan_of(jobs.rep_sales(spark, os.path.join(data_dir, "sf0.001")))
    assert "struct<invoice_id" not in plan or "billing_city" not in plan
    assert "ReadSchema: struct<customer_id:bigint,total:decimal(10,2)>" in plan


def test_validation_reads_the_lines_once(spark, data_dir):
    plan = plan_of(jobs.validate_store(spark, os.path.join(data_dir, "sf0.001")))
    assert plan.count("invoice_line.parquet") == 1


def test_cube_rolls_customers_up_where_they_are(spark, data_dir):
    """Rolled-up rows outnumber the sales they come from, so only their sums over all customers should move."""
    from tillroll.operators import cubes
    from tillroll.sources.store import load_store

    plan = plan_of(cubes.sales_cube(load_store(spark, f"{data_dir}/odd")))
    moves = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert moves and not [line for line in moves if "by_year" in line and "customer_id" in line], plan
