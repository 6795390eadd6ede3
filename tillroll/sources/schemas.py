"""Declared schemas of the six store tables.

Column names and types are what the jobs expect to find in each table's
files. Loading checks the files against these and fails on a mismatch rather
than coercing values.
"""

from __future__ import annotations

from pyspark.sql import types as T

_MONEY = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


STORE_SCHEMAS: dict[str, T.StructType] = {
    "genre": _schema(
        ("genre_id", T.LongType()),
        ("name", T.StringType()),
    ),
    "employee": _schema(
        ("employee_id", T.LongType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("title", T.StringType()),
        ("reports_to", T.LongType()),
        ("hire_date", T.DateType()),
        ("email", T.StringType()),
    ),
    "buyer": _schema(
        ("customer_id", T.LongType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("company", T.StringType()),
        ("city", T.StringType()),
        ("country", T.StringType()),
        ("email", T.StringType()),
        ("support_rep_id", T.LongType()),
    ),
    "track": _schema(
        ("track_id", T.LongType()),
        ("name", T.StringType()),
        ("album_id", T.LongType()),
        ("genre_id", T.LongType()),
        ("composer", T.StringType()),
        ("milliseconds", T.IntegerType()),
        ("bytes", T.LongType()),
        ("unit_price", _MONEY),
    ),
    "invoice": _schema(
        ("invoice_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("invoice_date", T.TimestampNTZType()),
        ("billing_city", T.StringType()),
        ("billing_country", T.StringType()),
        ("billing_postal_code", T.StringType()),
        ("total", _MONEY),
    ),
    "invoice_line": _schema(
        ("invoice_line_id", T.LongType()),
        ("invoice_id", T.LongType()),
        ("track_id", T.LongType()),
        ("unit_price", _MONEY),
        ("quantity", T.IntegerType()),
    ),
}

# The first column of each table is its key.
STORE_KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in STORE_SCHEMAS.items()}

STORE_TABLES: tuple[str, ...] = tuple(STORE_SCHEMAS)
