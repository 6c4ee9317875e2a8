"""Numeric parsing and exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.common import as_col

# A whole string that is an optional sign then ASCII digits. \z, unlike $,
# does not match before a final line break.
_SIGNED_INTEGER = r"^[+-]?[0-9]+\z"


def _div(a: Column, b: Column) -> Column:
    """Exact integer division of longs (SQL ``a div b``)."""
    return F.call_function("div", a, b)


def is_signed_integer_text(col) -> Column:
    """True when the whole text is an optional sign then digits (no spaces)."""
    return as_col(col).rlike(_SIGNED_INTEGER)


def lenient_int(col) -> Column:
    """The whole string as a signed 64-bit integer, else NULL."""
    c = as_col(col)
    return F.when(is_signed_integer_text(c), c.try_cast("long"))


def percent(n, d) -> Column:
    """100 * n / d rounded half up to 2 decimals, as a double; NULL when d is 0.

    Integer arithmetic keeps the rounding exact: floor((20000 n + d) / (2 d)) / 100.
    """
    n, d = as_col(n).cast("long"), as_col(d).cast("long")
    return F.when(d != 0, (_div(n * 20000 + d, d * 2) / 100).cast("double"))


def rounded_mean(total, count) -> Column:
    """total / count rounded half up to 2 decimals; NULL when count is 0."""
    t, c = as_col(total).cast("long"), as_col(count).cast("long")
    return F.when(c != 0, (_div(t * 200 + c, c * 2) / 100).cast("double"))


def percent_text(n, d) -> Column:
    """A rounded percent written with exactly two decimals, e.g. '12.30'."""
    return percent(n, d).cast("decimal(20,2)").cast("string")
