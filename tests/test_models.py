"""Segments, recommendations and the forecast: checked on planted data and held-out months."""

import datetime as dt
import os

import pytest

from tillroll.operators import timeline
from tillroll.sources.store import load_store
from store_fixture import make_store


def test_forecast_treats_the_market_without_a_name_like_others(spark):
    dates = {i: dt.datetime(2020 + i % 100 // 12, i % 12 + 1, 5) for i in range(100, 136)} | {
        i + 100: dt.datetime(2020 + i % 100 // 12, i % 12 + 1, 5) for i in range(100, 136)}
    store = make_store(spark, buyer=[(1, "USA", 1), (2, None, 1), (3, "Chile", 1)], dates=dates | {300: dt.datetime(2020, 1, 5)},
                       invoice=[(i, 1 if i < 200 else 2, 30) for i in dates] + [(300, 3, 9)])
    rows = {r.country: r for r in timeline.customer_spend_forecast(store.invoice, store.buyer).collect()}
    assert set(rows) == {"USA", None, "Chile"}
    assert rows[None][1:] == rows["USA"][1:] and rows["USA"].months_used == 36
    assert rows["USA"].forecast_sales == pytest.approx(90) and rows["USA"].last_quarter_sales == 90


def test_forecast_beats_nothing_on_held_out_quarter(spark, data_dir):
    store = load_store(spark, os.path.join(data_dir, "sf0.01"))
    got = timeline.customer_spend_forecast(store.invoice, store.buyer, holdout_quarters=1)
    rows = got.collect()
    forecast = sum(r["forecast_sales"] for r in rows)
    actual = sum(r["actual_sales"] for r in rows)
    assert actual > 0
    assert abs(forecast - actual) / actual < 0.25
    start = rows[0]["quarter_start"]
    assert isinstance(start, dt.date) and start.day == 1
