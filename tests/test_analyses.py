"""The four analyses and their steps on the hand-made store."""

import datetime as dt

import pytest

from tillroll.operators import markets, reps, shares
from store_fixture import BUYER, EMPLOYEE, LINE, make_store


def rows(df):
    return [tuple(r) for r in df.collect()]


def approx_rows(got, expected):
    assert len(got) == len(expected), (got, expected)
    for g, e in zip(got, expected):
        assert len(g) == len(e)
        for a, b in zip(g, e):
            if isinstance(b, float):
                assert a == pytest.approx(b, rel=1e-9, abs=1e-12), (g, e)
            else:
                assert a == b, (g, e)


def test_category_share_counts_every_market_line(spark):
    store = make_store(spark)
    got = rows(shares.category_share(store, "USA"))
    approx_rows(got, [("Rock", 5, 5 / 9), ("Jazz", 2, 2 / 9), ("Pop", 1, 1 / 9)])


def test_category_share_merges_same_named_genres(spark):
    genre = [(1, "Rock"), (2, "Rock"), (3, "Pop"), (4, "Folk")]
    got = rows(shares.category_share(make_store(spark, genre=genre), "USA"))
    approx_rows(got, [("Rock", 7, 7 / 9), ("Pop", 1, 1 / 9)])


def test_category_share_limit_and_ties(spark):
    got = rows(shares.category_share(make_store(spark), "USA", k=2))
    assert [g for g, _, _ in got] == ["Rock", "Jazz"]
    genre = [(1, "b"), (2, "a"), (3, "c"), (4, "d")]
    line = [(1, 100, 1, 1), (2, 100, 4, 1), (3, 100, 6, 1)]
    got = rows(shares.category_share(make_store(spark, genre=genre, line=line), "USA"))
    assert [g for g, _, _ in got] == ["a", "b", "c"]


def test_category_share_market_is_exact_and_repeats_count_once(spark):
    line = LINE + [(1, 100, 1, 1), (2, 100, 2, 1)]  # repeated deliveries
    got = rows(shares.category_share(make_store(spark, line=line), "USA"))
    approx_rows(got, [("Rock", 5, 5 / 9), ("Jazz", 2, 2 / 9), ("Pop", 1, 1 / 9)])
    assert rows(shares.category_share(make_store(spark), "usa")) == []


def test_customer_spend(spark):
    got = sorted(rows(reps.customer_spend(make_store(spark))))
    assert got == [(1, 1, 5.0), (2, 2, 4.0), (3, 1, 3.0), (4, None, 1.0), (5, 2, 7.0)]


def test_rep_sales(spark):
    got = sorted(rows(reps.rep_sales(make_store(spark))))
    assert got == [("Ana Ruiz", dt.date(2020, 1, 1), 8.0), ("Bo Lind", dt.date(2020, 7, 1), 11.0)]


def test_rep_sales_namesakes_merge_and_null_names_group(spark):
    same = [(1, "Ana", "Ruiz", "2020-01-01"), (2, "Ana", "Ruiz", "2020-07-01"), EMPLOYEE[2]]
    assert rows(reps.rep_sales(make_store(spark, employee=same))) == [
        ("Ana Ruiz", dt.date(2020, 1, 1), 19.0)]
    nameless = [EMPLOYEE[0], (2, "Bo", None, "2020-07-01"), EMPLOYEE[2]]
    got = sorted(rows(reps.rep_sales(make_store(spark, employee=nameless))),
                 key=lambda r: (r[0] is None, r[0]))
    assert got == [("Ana Ruiz", dt.date(2020, 1, 1), 8.0), (None, dt.date(2020, 7, 1), 11.0)]


def test_rep_ranking_ascending(spark):
    got = rows(reps.rep_ranking(reps.rep_sales(make_store(spark))))
    assert got == [("Ana Ruiz", 8.0), ("Bo Lind", 11.0)]


def test_pool_rare_groups(spark):
    buyer = make_store(spark).buyer.select("customer_id", "country")
    got = dict(rows(markets.pool_rare_groups(buyer)))
    assert got == {1: "USA", 2: "USA", 3: "Other", 4: "Other", 5: "India", 6: "India"}


def test_pool_rare_groups_never_pools_null(spark):
    buyer = [(1, "USA", 1), (2, "USA", 2), (3, None, 1), (4, "Chile", None)]
    df = make_store(spark, buyer=buyer).buyer.select("customer_id", "country")
    assert dict(rows(markets.pool_rare_groups(df))) == {1: "USA", 2: "USA", 3: None, 4: "Other"}


def test_market_metrics_order_and_values(spark):
    got = rows(markets.market_metrics(make_store(spark)))
    approx_rows(got, [("USA", 2, 9.0, 2.25, 4.5), ("India", 1, 2.0, 2.0, 2.0),
                      ("Other", 2, 4.0, 2.0, 2.0)])


def test_market_metrics_null_country_sorts_among_rows(spark):
    buyer = [b if b[0] != 4 else (4, None, None) for b in BUYER]
    got = [r[0] for r in rows(markets.market_metrics(make_store(spark, buyer=buyer)))]
    assert got == ["USA", "India", None, "Other"]


def test_market_metrics_real_other_merges(spark):
    buyer = [b if b[0] not in (5, 6) else (b[0], "Other", 2) for b in BUYER]
    got = {r[0]: r for r in rows(markets.market_metrics(make_store(spark, buyer=buyer)))}
    assert got["Other"][1:3] == (3, 6.0)


def test_market_metrics_without_pool(spark):
    buyer = [b if b[0] != 4 else (4, "Chile", None) for b in BUYER]
    store = make_store(spark, buyer=buyer)
    got = [r[0] for r in rows(markets.market_metrics(store))]
    assert "Other" not in got
    assert len(rows(markets.deviation_from_mean(markets.market_metrics(store)))) == 3
    assert len(rows(markets.market_customer_value(markets.market_metrics(store)))) == 3


def test_promising_markets_picks_above_mean(spark):
    store = make_store(spark)
    got = rows(markets.promising_markets(markets.market_table(store), min_lift_pct=5.0))
    # Mean average order over USA 2.25, India 2, Other 2 is 2.0833; only USA is 8% above it.
    assert [(r[0], r[3], r[-1]) for r in got] == [("USA", 4, True)]
