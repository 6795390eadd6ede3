"""Estimates that SQL can't state: intervals, chances to return, levels of a series; and odd cases of the others."""

import datetime as dt
import os
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tillroll.operators import catalogue, evidence, outlook, quality, reps, similar_sets
from tillroll.plans import steps
from tillroll.sources.store import load_store
from store_fixture import make_store


def test_intervals_bound_the_share_of_redraws(spark):
    """Bounds on made-up markets against a long row of independent redraws."""
    sizes = {"A": 1, "B": 2, "C": 5, "D": 40, "E": 300}
    buyer = [(1000 * k + i, country, None) for k, (country, n) in enumerate(sizes.items(), 1) for i in range(n)]
    buyer += [(9000, "A2", None)]  # pooled with A
    draw = np.random.default_rng(1)
    invoice, line = [], []
    for customer, *_ in buyer:
        for _ in range(draw.integers(1, 5)):
            invoice.append((len(invoice), customer, 1))
            for _ in range(draw.integers(1, 4)):
                line.append((len(line), invoice[-1][0], 1, round(float(draw.pareto(2)), 2)))
    store = make_store(spark, buyer=buyer, invoice=invoice, line=line)
    found = {row.country: row for row in evidence.market_value_intervals(store).collect()}
    assert set(found) == {"Other", "B", "C", "D", "E"} and found["Other"].customers == 2

    sales = pd.DataFrame(line, columns=["l", "invoice", "t", "price"]).groupby("invoice").price.sum()
    orders = pd.DataFrame(invoice, columns=["invoice", "customer", "t"]).assign(sales=lambda t: t.invoice.map(sales))
    per_customer = orders.groupby("customer").sales.agg(["sum", "size"])
    for country in "BCDE":
        own = per_customer.loc[[c for c, market, _ in buyer if market == country]].to_numpy()
        picked = own[draw.integers(0, len(own), (40_000, len(own)))].sum(axis=1)
        row = found[country]
        assert row.customer_lifetime_value == pytest.approx(own[:, 0].mean())
        for values, low, high in ((picked[:, 0] / len(own), row.value_low, row.value_high), (picked[:, 0] / picked[:, 1], row.order_low, row.order_high)):
            assert (values < low - 1e-9).mean() <= 0.05 and (values <= low + 1e-9).mean() >= 0.01
            assert (values > high + 1e-9).mean() <= 0.05 and (values >= high - 1e-9).mean() >= 0.01


def test_parts_of_a_large_market_add_up(spark, monkeypatch):
    buyer = [(i, "X", None) for i in range(600)]
    store = make_store(spark, buyer=buyer, invoice=[(i, i, 1) for i in range(600)], line=[(i, i, 1, 1 + i % 7) for i in range(600)])
    whole = evidence.market_value_intervals(store).first()
    monkeypatch.setattr(evidence, "PART", 100)
    parts = evidence.market_value_intervals(store).first()
    assert evidence.market_value_intervals(store).first() == parts
    assert parts.value_low == pytest.approx(whole.value_low, rel=0.01) and parts.value_high == pytest.approx(whole.value_high, rel=0.01)


def test_markets_without_prices_have_no_amounts(spark):
    store = make_store(spark, buyer=[(1, None, None), (2, None, None)], invoice=[(1, 1, 1), (2, 2, 1)], line=[(1, 1, 1, None), (2, 2, 1, None)])
    assert [tuple(row) for row in evidence.market_value_intervals(store).collect()] == [(None, 2) + (None,) * 6]


def ranking(chance, returned):
    """Area under the ROC curve."""
    ranks = pd.Series(chance).rank()
    n = returned.sum()
    return (ranks[returned].sum() - n * (n + 1) / 2) / (n * (len(returned) - n))


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_return_chances_rank_and_match_the_share_that_returned(spark, data_dir, name):
    invoice = load_store(spark, os.path.join(data_dir, name)).invoice
    rows = outlook.customer_return_chance(invoice).toPandas().set_index("customer_id")
    table = invoice.select("customer_id", "invoice_date").toPandas()
    as_of = table.invoice_date.max() - pd.Timedelta(days=90)
    past = table[table.invoice_date <= as_of].groupby("customer_id").size()
    assert past.to_dict() == rows.past_invoices.to_dict()
    returned = rows.index.isin(table.customer_id[table.invoice_date > as_of])
    assert ranking(rows.return_chance.to_numpy(), returned) >= ranking(rows.past_invoices.to_numpy(), returned) - 0.02
    assert abs(rows.return_chance.mean() - returned.mean()) <= 0.1
    known = invoice.where(f"invoice_date <= timestamp_ntz '{as_of}'")
    again = outlook.customer_return_chance(known, as_of=as_of.to_pydatetime()).toPandas().set_index("customer_id")
    assert again.return_chance.to_dict() == rows.return_chance.to_dict()


def test_return_chance_without_a_past(spark):
    store = make_store(spark)
    found = outlook.customer_return_chance(store.invoice, as_of=dt.datetime(2024, 1, 1, 13))
    assert [tuple(row) for row in found.collect()] == [(1, 2, 0.5)]


def cheapest(series):
    n = len(series)
    price = 2 * np.mean(np.diff(series) ** 2) * np.log(n)
    options = []
    for count in range(n // 3):
        for cuts in combinations(range(3, n - 2), count):
            starts = [0, *cuts]
            parts = [series[a:b] for a, b in zip(starts, [*cuts, n])]
            if min(map(len, parts)) >= 3:
                options.append((round(count * price + sum(((p - p.mean()) ** 2).sum() for p in parts), 9), len(starts), starts))
    return min(options)[2]


def test_levels_are_the_cheapest_division():
    draw = np.random.default_rng(6)
    for i in range(60):
        steps_of = np.repeat(draw.integers(0, 3, 4), 4)[:draw.integers(6, 15)]
        series = np.round(steps_of + draw.normal(0, 0.15 * (i % 3), len(steps_of)), 2)
        if np.ptp(series):
            assert [first for first, _ in outlook.levels_of(series)] == cheapest(series), series
    assert outlook.levels_of(np.ones(30)) == [(0, 30)] and outlook.levels_of(np.arange(5.0)) == [(0, 5)]


def test_a_planted_break_is_found(spark):
    """Rock goes from a quarter to three quarters of the lines in the eighth month; Folk never sells."""
    invoice = [(i, 1, 1) for i in range(14)]
    dates = {i: dt.datetime(2023 + i // 12, i % 12 + 1, 31 if i % 12 == 0 else 5) for i in range(14)}
    line = [(10 * i + k, i, 1 if k < (1 if i < 7 else 3) else 4, 1) for i in range(14) for k in range(4)]
    found = outlook.genre_trend_breaks(make_store(spark, invoice=invoice, line=line, dates=dates)).collect()
    rock = sorted(tuple(row)[1:] for row in found if row.genre == "Rock")
    assert rock == [(dt.date(2023, 1, 1), dt.date(2023, 7, 1), 7, 0.25), (dt.date(2023, 8, 1), dt.date(2024, 2, 1), 7, 0.75)]
    assert {row.genre for row in found} == {"Rock", "Jazz"}


@pytest.mark.parametrize("per_task", [1000, 3])
def test_near_copies_of_sets(spark, monkeypatch, per_task):
    monkeypatch.setattr(similar_sets, "COPIES_PER_TASK", per_task)
    draw = np.random.default_rng(8)
    sets = {1: set(range(2000)), 2: {5}, 3: {5}, 4: set(range(10)), 5: set(range(8)), 6: set(range(7)), 7: set()}
    for i in range(10, 60):
        base = sets[draw.integers(10, i)] if i > 12 and draw.random() < 0.7 else set(draw.integers(0, 60, draw.integers(1, 40)).tolist())
        sets[i] = {item for item in base if draw.random() > 0.06}
    rows = [(number, item) for number, items in sets.items() for item in items] + [(4, 1), (4, None), (7, None)]
    expected = {(a, b, len(x & y)) for (a, x), (b, y) in combinations(sorted(sets.items()), 2) if x and y and 10 * len(x & y) >= 8 * len(x | y)}
    entries = spark.createDataFrame([(int(a), None if b is None else int(b)) for a, b in rows], "playlist_id long, track_id long")
    found = similar_sets.playlist_near_copies(entries).collect()
    assert {tuple(row)[:3] for row in found} == expected and len(found) == len(expected) and (4, 5, 8) in expected
    assert all(row.similarity == row.shared / len(sets[row.playlist_a] | sets[row.playlist_b]) for row in found)


def test_gap_follows_a_planted_effect_of_hire_dates(spark):
    """Sales of exactly two a day since hiring, but for one who sells 10 more."""
    employee = [(1, "Ana", "Ruiz", "2023-12-22"), (2, "Bo", "Lind", "2023-12-12"), (3, "Cy", "Oke", "2023-12-02"), (4, "Di", None, "2023-12-02"), (5, "Ed", "Roe", None)]
    invoice = [(1, 1, 20), (2, 2, 40), (3, 3, 60), (5, 5, 7)]
    store = make_store(spark, employee=employee, buyer=[(i, "USA", i) for i in range(1, 6)], invoice=invoice)
    rows = {row.employee: row for row in reps.rep_gap_explained(reps.rep_sales(store), store.invoice).collect()}
    assert [(r.tenure_days, round(r.expected_sales, 6), r.gap, round(r.gap_from_tenure, 6)) for r in map(rows.get, ("Ana Ruiz", "Bo Lind", "Cy Oke"))] == [
        (10, 20, 40, 40), (20, 40, 20, 20), (30, 60, 0, 0)]
    assert tuple(rows["Ed Roe"]) == ("Ed Roe", None, None, 7.0, None, None, None)


def test_rep_gap_values(spark):
    row = reps.rep_gap(reps.rep_sales(make_store(spark))).first()
    assert (row.top_employee, row.top_sales, row.bottom_employee, row.bottom_sales) == ("Bo Lind", 11.0, "Ana Ruiz", 8.0)
    assert row.gap_pct == pytest.approx(300 / 11) and row.top_to_bottom_ratio == 11 / 8


def test_lines_meet_markets_and_genres(spark, scratch):
    store = make_store(spark, line=[(1, 100, 1, 1), (1, 100, 1, 1), (2, 104, 4, 1), (3, 105, 7, 1), (4, 999, 1, 1), (5, 100, 99, 1)])
    for name, table in store.tables().items():
        table.write.parquet(f"{scratch}/{name}.parquet")
    assert sorted(map(tuple, steps.join_chain(spark, scratch).collect())) == [(1, 100, "USA", "Rock"), (2, 104, "Chile", "Jazz")]


def test_checks_of_a_faulty_store(spark):
    """One line twice, one without an invoice, one with an unknown track; invoice 100 has 2 of its 3 in lines."""
    store = make_store(spark, line=[(1, 100, 1, 1), (1, 100, 1, 1), (2, 104, 4, 3), (3, 105, 7, 1), (4, 999, 1, 1), (5, 100, 99, 1), (6, 107, None, None)])
    checks = {row.check_name: row.violations for row in quality.validate_store(store).collect()}
    assert checks == {
        "repeated_line_delivery": 1, "line_unknown_invoice": 1, "line_null_track": 1, "line_unknown_track": 1, "line_null_price": 1,
        "track_null_album": 1, "track_bad_genre": 1, "customer_null_country": 0, "customer_bad_rep": 1, "invoice_null_total": 0,
        "invoice_without_lines": 4}
    found = {row.invoice_id: tuple(row)[1:] for row in quality.header_line_reconciliation(store).collect()}
    assert found == {100: (3, 2, 1), 101: (2, 0, 2), 102: (3, 0, 3), 103: (1, 0, 1), 106: (2, 0, 2), 107: (5, 0, 5)}
    empty = make_store(spark, line=[], invoice=[], buyer=[], track=[])
    assert {row.violations for row in quality.validate_store(empty).collect()} == {0}


def test_artists_and_protected_media_on_a_few_rows(spark):
    track = make_store(spark).track
    entries = spark.createDataFrame([(1, 1), (1, 1), (1, 4), (2, 5), (3, 7), (9, 1), (2, 99)], "playlist_id long, track_id long")
    playlists = spark.createDataFrame([(1,), (2,), (3,)], "playlist_id long")
    albums = spark.createDataFrame([(10, 70), (20, 80), (30, 70), (40, None)], "album_id long, artist_id long")
    artists = spark.createDataFrame([(70, "Ida"), (80, "Duo")], "artist_id long, name string")
    reach = catalogue.artist_reach(entries, playlists, track, albums, artists)
    assert sorted(map(tuple, reach.collect())) == [(70, "Ida", 1, 1, 2), (80, "Duo", 2, 2, 1)]
    media = spark.createDataFrame([(1, 1), (2, 1), (3, 2), (4, 3), (5, None)], "track_id long, media_type_id long")
    types = spark.createDataFrame([(1, True), (2, False), (3, None)], "media_type_id long, protected boolean")
    sold = catalogue.popularity_by_protection(track, media, types, make_store(spark).invoice_line)
    # Lines per track: 2, 3 and 1 for the first three, 4, 2, 2, 1 and 0 for the rest.
    assert sorted(map(tuple, sold.collect()), key=str) == [(False, 1, 1, 1, 1.0, 1.0), (None, 5, 4, 9, 1.8, 2.0), (True, 2, 2, 5, 2.5, 2.5)]
