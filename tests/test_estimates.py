"""Approximate and sampled queries stay within their stated error of the exact answer."""

import os

import pytest
from pyspark.sql import functions as F

from tillroll.operators import approx, shares
from store_fixture import make_store
from tillroll.sources.store import load_store


@pytest.fixture(scope="module")
def store(spark, data_dir):
    return load_store(spark, os.path.join(data_dir, "sf0.01"))


def test_approx_buyers_within_five_percent(store):
    got = {r[0]: r[1] for r in approx.approx_buyers_per_market(store.invoice, store.buyer).collect()}
    exact = {r[0]: r[1] for r in store.invoice.join(store.buyer, "customer_id")
             .groupBy("country").agg(F.count_distinct("customer_id")).collect()}
    assert set(got) == set(exact)
    for country, n in exact.items():
        assert abs(got[country] - n) <= 0.05 * n, country


def test_approx_top_tracks_guarantees(store):
    lines = store.unique_lines().filter(F.col("track_id").isNotNull())
    total = lines.count()
    exact = {r[0]: r[1] for r in lines.groupBy("track_id").count().collect()}
    got = {r[0]: r[1] for r in approx.approx_top_tracks(store).collect()}
    for track, n in exact.items():
        if n >= 0.02 * total:
            assert track in got
        if n < 0.005 * total:
            assert track not in got
    for track, estimate in got.items():
        assert abs(estimate - exact[track]) <= 0.001 * total


def test_few_counters_still_find_heavy_tracks(spark):
    # Many distinct tracks and two heavy ones, far more than the sketch can hold.
    ids = [1] * 500 + [2] * 300 + list(range(100, 400))
    store = make_store(spark, line=[(i, i, track, 1) for i, track in enumerate(ids)])
    got = {r[0]: r[1] for r in approx.approx_top_tracks(store, min_share=0.1, counters=64).collect()}
    assert set(got) == {1, 2}
    assert all(abs(got[track] - n) <= len(ids) / 32 for track, n in ((1, 500), (2, 300)))


def test_price_percentiles_rank_within_one_percent(store):
    got = {r[0]: (r[1], r[2]) for r in approx.approx_price_percentiles_by_genre(store).collect()}
    genres = store.genre.select("genre_id", F.col("name").alias("genre"))
    prices = (store.unique_lines().filter(F.col("unit_price").isNotNull())
              .join(store.track.select("track_id", "genre_id"), "track_id").join(genres, "genre_id")
              .select("genre", F.col("unit_price").cast("double").alias("p")))
    groups = {}
    for genre, p in prices.collect():
        groups.setdefault(genre, []).append(p)
    assert set(got) == set(groups)
    for genre, values in groups.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.9), got[genre]):
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (genre, q)


def test_sampled_category_share(store):
    exact = {r[0]: r[2] for r in shares.category_share(store, "USA", k=100).collect()}
    top = shares.category_share(store, "USA").collect()
    tenth = top[-1][2]
    first = [tuple(r) for r in shares.sampled_category_share(store, "USA", 0.1, seed=17).collect()]
    again = [tuple(r) for r in shares.sampled_category_share(store, "USA", 0.1, seed=17).collect()]
    assert first == again
    got = {g: s for g, _, s in first}
    for genre, share in got.items():
        assert abs(share - exact[genre]) <= 0.02
    for genre, share in exact.items():
        if share > tenth + 0.04:
            assert genre in got
