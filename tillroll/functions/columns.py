"""Column helpers built from ``pyspark.sql.functions`` (JVM-side, codegen'd)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """A money amount widened to DECIMAL(18,2) so sums stay exact."""
    return _col(c).cast("decimal(18,2)")


def as_double(c: Column | str) -> Column:
    return _col(c).cast("double")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Fractional division; NULL instead of an error when the denominator is 0."""
    return F.try_divide(as_double(numerator), as_double(denominator))


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by a space; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def percent_label(share: Column | str) -> Column:
    """A fraction as a whole percent label, truncated: 0.5556 -> '55%'."""
    return F.concat((_col(share) * 100).cast("int").cast("string"), F.lit("%"))


def fold_text(c: Column | str) -> Column:
    """Surrounding white space removed and letters lower-cased; accents kept."""
    return F.lower(F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", ""))
