"""Year and date readings of free text, and the run clock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.common import as_col

_YMD = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_BARE_YEAR = r"^[0-9]{4}\z"


def first_year(col) -> Column:
    """The first run of four ASCII digits anywhere in the text, as a long.

    'vers 1889' gives 1889, '12345' gives 1234 and '-3500' gives 3500.
    """
    return F.regexp_substr(as_col(col), F.lit("[0-9]{4}")).try_cast("long")


def leading_year(col, trim: bool = True) -> Column:
    """The first four characters as an int when all are ASCII digits, else NULL.

    With ``trim`` outer spaces are removed first (' 1889' gives 1889);
    without it ' 1889' gives NULL.
    """
    c = as_col(col)
    if trim:
        c = F.trim(c)
    head = F.substring(c, 1, 4)
    return F.when(head.rlike(r"^[0-9]{4}\z"), head.try_cast("int"))


def plausible_year(col, current_year: int) -> Column:
    """The leading year of the trimmed text when it lies in 1000..current_year."""
    year = leading_year(col, trim=True)
    return F.when(year.between(1000, current_year), year)


def strict_date(col) -> Column:
    """The whole text as year-month-day with one- or two-digit month and day.

    Anything else, impossible days included ('2025-02-30'), gives NULL.
    """
    c = as_col(col)
    return F.when(c.rlike(_YMD), F.try_to_date(c, "yyyy-M-d"))


def date_or_bare_year(col) -> Column:
    """A trimmed date written yyyy-m-d, or a bare four-digit year read as 1 January."""
    c = F.trim(as_col(col))
    return (F.when(c.rlike(_BARE_YEAR), F.try_to_date(F.concat(c, F.lit("-01-01")), "yyyy-M-d"))
            .otherwise(strict_date(c)))


def utc_date(col) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(as_col(col)) / 86_400_000_000).cast("int"))


def utc_year(col) -> Column:
    return F.year(utc_date(col))


class RunClock:
    """One instant captured once per run, so every action stamps the same value."""

    def __init__(self, now: dt.datetime | None = None):
        now = now or dt.datetime.now(dt.timezone.utc)
        if now.tzinfo is None:
            now = now.replace(tzinfo=dt.timezone.utc)
        self.now = now.astimezone(dt.timezone.utc)

    @property
    def timestamp(self) -> Column:
        return F.lit(self.now).cast("timestamp")

    @property
    def date(self) -> Column:
        return F.lit(self.now.date())

    @property
    def year(self) -> int:
        return self.now.year
