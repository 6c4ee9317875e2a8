"""Column functions used by the catalogue jobs."""

from vitrine.functions.dates import (RunClock, date_or_bare_year, first_year, leading_year,
                                     plausible_year, strict_date, utc_date, utc_year)
from vitrine.functions.numbers import (is_signed_integer_text, lenient_int, percent, percent_text,
                                       rounded_mean)
from vitrine.functions.predicates import differs, is_present, not_in, outside
from vitrine.functions.text import char_length, ellipsize, lowercase, prefix, title_case, trim_spaces

__all__ = [
    "RunClock", "char_length", "date_or_bare_year", "differs", "ellipsize", "first_year",
    "is_present", "is_signed_integer_text", "leading_year", "lenient_int", "lowercase", "not_in", "outside",
    "percent", "percent_text", "plausible_year", "prefix", "rounded_mean", "strict_date",
    "title_case", "trim_spaces", "utc_date", "utc_year",
]
