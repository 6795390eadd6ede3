"""A small hand-made store, and helpers to build variants of it.

Rows are given in short form: genre (id, name); track (id, album, genre);
employee (id, first, last, hire date); buyer (id, country, rep);
invoice (id, customer, total); invoice_line (id, invoice, track, price).
The remaining columns are filled with neutral values.
"""

import datetime as dt
from decimal import Decimal

from tillroll.sources.schemas import STORE_SCHEMAS
from tillroll.sources.store import Store

GENRE = [(1, "Rock"), (2, "Jazz"), (3, "Pop"), (4, "Folk")]
TRACK = [(1, 10, 1), (2, 10, 1), (3, 10, 1), (4, 20, 2), (5, 20, 2), (6, 30, 3), (7, None, None),
         (8, 40, 4)]
EMPLOYEE = [(1, "Ana", "Ruiz", "2020-01-01"), (2, "Bo", "Lind", "2020-07-01"),
            (3, "Cy", "Oke", "2020-10-01")]
BUYER = [(1, "USA", 1), (2, "USA", 2), (3, "Chile", 1), (4, "Norway", None), (5, "India", 2),
         (6, "India", 2)]
INVOICE = [(100, 1, 3), (101, 1, 2), (102, 2, 3), (103, 2, 1), (104, 3, 3), (105, 4, 1),
           (106, 5, 2), (107, 5, 5)]
LINE = [(1, 100, 1, 1), (2, 100, 2, 1), (3, 100, 3, 1), (4, 101, 1, 1), (5, 101, 2, 1),
        (6, 102, 4, 1), (7, 102, 5, 1), (8, 102, 6, 1), (9, 103, 7, 1), (10, 104, 4, 1),
        (11, 104, 4, 1), (12, 104, 5, 1), (13, 105, 6, 1), (14, 106, 2, 1), (15, 106, 4, 1)]


def _money(v):
    return None if v is None else Decimal(str(v)).quantize(Decimal("0.01"))


def _date(v):
    return None if v is None else dt.date.fromisoformat(v)


def make_store(spark, genre=GENRE, track=TRACK, employee=EMPLOYEE, buyer=BUYER, invoice=INVOICE,
               line=LINE, dates=None):
    """A Store from short rows; ``dates`` maps invoice id -> datetime."""
    dates = dates or {}
    base = dt.datetime(2024, 1, 1, 12, 0, 0)
    rows = {
        "genre": [(g, n) for g, n in genre],
        "employee": [(e, f, l, None, None, _date(h), None) for e, f, l, h in employee],
        "buyer": [(c, "F", "L", None, None, country, None, rep) for c, country, rep in buyer],
        "track": [(t, f"t{t}", a, g, None, 1000, 100, _money(0.99)) for t, a, g in track],
        "invoice": [(i, c, dates.get(i, base + dt.timedelta(hours=k)), None, None, None, _money(tot))
                    for k, (i, c, tot) in enumerate(invoice)],
        "invoice_line": [(lid, i, t, _money(p), 1) for lid, i, t, p in line],
    }
    return Store(**{name: spark.createDataFrame(r, STORE_SCHEMAS[name]) for name, r in rows.items()})
