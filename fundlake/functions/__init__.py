"""Column expressions shared by every operator."""

from fundlake.functions.dates import (
    days_between,
    format_iso_date,
    months_back,
    parse_feed_date,
    parse_iso_date,
    previous_year_end,
    wall_clock,
)
from fundlake.functions.numbers import (
    DAYS_PER_YEAR,
    PLAIN_DECIMAL,
    annualised,
    finite_or_null,
    growth,
    is_plain_decimal,
    nan_to_null,
    parse_decimal,
)
from fundlake.functions.text import (
    clean_isin,
    contains_any,
    is_ascii_digits,
    is_blank_isin,
    isin_or_null,
    master_code,
    normalize_code,
    strip_ws,
)

__all__ = [
    "DAYS_PER_YEAR", "PLAIN_DECIMAL", "annualised", "clean_isin", "contains_any",
    "days_between", "finite_or_null", "format_iso_date", "growth", "is_ascii_digits",
    "is_blank_isin", "is_plain_decimal", "isin_or_null", "master_code", "months_back",
    "nan_to_null", "normalize_code", "parse_decimal", "parse_feed_date", "parse_iso_date",
    "previous_year_end", "strip_ws", "wall_clock",
]
