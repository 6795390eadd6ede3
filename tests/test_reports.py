"""Report tables derived from the analyses, on the hand-made store."""

import pytest

from tillroll.operators import markets, shares
from store_fixture import make_store


def rows(df):
    return [tuple(r) for r in df.collect()]


def check(got, expected):
    assert len(got) == len(expected), got
    for g, e in zip(got, expected):
        for a, b in zip(g, e):
            if isinstance(b, float):
                assert a == pytest.approx(b, rel=1e-9), (g, e)
            else:
                assert a == b, (g, e)


def test_share_labels_truncate(spark):
    got = rows(shares.share_labels(shares.category_share(make_store(spark), "USA")))
    assert got == [("Rock", 5, "55%"), ("Jazz", 2, "22%"), ("Pop", 1, "11%")]


def test_lookup_by_label(spark):
    top = shares.category_share(make_store(spark), "USA")
    check(rows(shares.lookup_by_label(top, "Rock")), [("Rock", 5 / 9)])
    assert rows(shares.lookup_by_label(top, "rock")) == []


def test_sales_breakdown(spark):
    got = rows(markets.sales_breakdown(markets.market_table(make_store(spark))))
    check(got, [("USA", 9.0, 9 / 15), ("India", 2.0, 2 / 15), ("Other", 4.0, 4 / 15)])


def test_percent_of_total(spark):
    got = rows(markets.percent_of_total(markets.market_table(make_store(spark))))
    check(got, [("USA", 40.0, 60.0), ("India", 20.0, 200 / 15), ("Other", 40.0, 400 / 15)])


def test_deviation_from_mean(spark):
    got = rows(markets.deviation_from_mean(markets.market_metrics(make_store(spark))))
    check(got, [("USA", 8.0), ("India", -4.0)])


def test_market_customer_value(spark):
    got = rows(markets.market_customer_value(markets.market_metrics(make_store(spark))))
    check(got, [("USA", 4.5), ("India", 2.0)])


def test_sort_pinned_last(spark):
    got = rows(markets.sort_pinned_last(markets.market_metrics(make_store(spark))))
    assert got == [(1, "USA", 9.0), (2, "India", 2.0), (3, "Other", 4.0)]
