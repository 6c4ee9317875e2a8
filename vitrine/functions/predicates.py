"""Predicates that never return NULL or keep three-valued logic on purpose."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.common import as_col


def is_present(col) -> Column:
    """True for any non-NULL value, even an empty string; never NULL."""
    return as_col(col).isNotNull()


def outside(col, lo, hi) -> Column:
    """Negated inclusive range; NULL on NULL input."""
    return ~as_col(col).between(lo, hi)


def not_in(col, values) -> Column:
    """Negated membership in a short literal list; NULL on NULL input.

    For a large domain, join against a domain table instead (see
    ``vitrine.operators.quality.with_domain_flag``).
    """
    return ~as_col(col).isin(list(values))


def differs(a, b, sentinel) -> Column:
    """Inequality after NULL is replaced by a sentinel; never NULL."""
    return F.coalesce(as_col(a), F.lit(sentinel)) != F.coalesce(as_col(b), F.lit(sentinel))
