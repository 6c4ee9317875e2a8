"""Text functions on Columns. NULL in gives NULL out unless stated."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.common import as_col

# A word starts after any character that is neither a letter nor a digit.
_AFTER_NON_ALNUM = r"(?<=[^\p{L}\p{N}])"


def title_case(col, boundary: str = "non_alnum") -> Column:
    """Upper-case the first letter of each word and lower-case the others.

    With ``boundary="non_alnum"`` a word starts at the beginning of the text
    or after any character that is neither letter nor digit, so
    ``CÔTE-D'OR`` becomes ``Côte-D'Or``. With ``boundary="space"`` only
    white space separates words (``Côte-d'or``).
    """
    c = as_col(col)
    if boundary == "space":
        return F.initcap(c)
    if boundary != "non_alnum":
        raise ValueError(f"unknown boundary {boundary!r}")
    return F.array_join(F.transform(F.split(c, _AFTER_NON_ALNUM), F.initcap), "")


def char_length(col) -> Column:
    """Length in Unicode code points."""
    return F.char_length(as_col(col))


def prefix(col, n: int) -> Column:
    """The first ``n`` characters."""
    return F.substring(as_col(col), 1, n)


def trim_spaces(col) -> Column:
    """Remove outer U+0020 spaces only; tabs and line breaks stay."""
    return F.trim(as_col(col))


def ellipsize(col, n: int, marker: str = "...") -> Column:
    """Text longer than ``n`` code points becomes its first ``n`` plus a marker."""
    c = as_col(col)
    return F.when(F.char_length(c) > n, F.concat(F.substring(c, 1, n), F.lit(marker))).otherwise(c)


def lowercase(col) -> Column:
    """Unicode lower-casing."""
    return F.lower(as_col(col))
