"""Invariants that hold for any store: totals kept, percents summing to 100, layout-free results."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.operators import markets
from tillroll.sources.store import Store, load_store
from store_fixture import make_store

countries = st.sampled_from(["USA", "usa", "Chile", "India", "Other", None])


@settings(max_examples=8, deadline=None)
@given(st.lists(countries, min_size=1, max_size=8))
def test_pooling_keeps_sales_and_percents_sum_to_100(spark, buyer_countries):
    buyer = [(c + 1, country, 1) for c, country in enumerate(buyer_countries)]
    invoice = [(100 + c, c + 1, 1) for c in range(len(buyer))]
    line = [(lid, 100 + (lid % len(buyer)), 1 + lid % 8, 1 + lid % 3) for lid in range(1, 25)]
    store = make_store(spark, buyer=buyer, invoice=invoice, line=line)
    table = markets.market_table(store)
    total = sum(r["sales"] for r in table.collect())
    assert float(total) == sum(p for *_, p in line)
    pct = markets.percent_of_total(table).collect()
    assert sum(r["customers_pct"] for r in pct) == pytest.approx(100.0)
    assert sum(r["total_sales_pct"] for r in pct) == pytest.approx(100.0)
    shares_ = markets.sales_breakdown(table).collect()
    assert sum(r["share"] for r in shares_) == pytest.approx(1.0)


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    return load_store(spark, os.path.join(data_dir, "odd"))


def relaid(store: Store, parts: int) -> Store:
    tables = {name: df.repartition(parts) for name, df in store.tables().items()}
    return Store(**tables)
