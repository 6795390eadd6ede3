"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same folder."""

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb


def duck(folder):
    """A connection in which every table of the folder is a view."""
    con = duckdb.connect()
    for file in Path(folder).glob("*.parquet"):
        con.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM read_parquet('{file}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else str(x)) for x in row)


def sorted_rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=_key)


def assert_same(spark_df, con, sql):
    res = con.execute(sql)
    expected = sorted_rows(res.fetchall())
    columns = [d[0] for d in res.description]
    assert spark_df.columns == columns
    got = sorted_rows(tuple(r) for r in spark_df.collect())
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        for a, b in zip(g, e):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None, (g, e)
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (g, e)
            else:
                assert a == b, (g, e)
