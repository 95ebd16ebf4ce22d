"""Numeric parsing and return maths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction part.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# Days per year used to annualise returns.
DAYS_PER_YEAR = 365.25


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_plain_decimal(col: Column | str) -> Column:
    return _c(col).rlike(PLAIN_DECIMAL)


def parse_decimal(col: Column | str) -> Column:
    """Text to double when it is a plain decimal; ``N.A.``, ``NaN``, ``inf``,
    ``1d``, ``1,024.50`` and the like give null."""
    c = _c(col)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))


def finite_or_null(col: Column) -> Column:
    """Null for NaN and infinities."""
    return F.when(~F.isnan(col) & (F.abs(col) != F.lit(float("inf"))), col)


def nan_to_null(col: Column | str) -> Column:
    c = _c(col)
    return F.when(~F.isnan(c), c)


def growth(nav: Column, past_nav: Column) -> Column:
    """``nav / past_nav - 1``; null for a zero anchor or a non-finite result."""
    return finite_or_null(F.try_divide(nav, past_nav) - F.lit(1.0))


def annualised(nav: Column, past_nav: Column, days: Column) -> Column:
    """``(nav / past_nav) ^ (365.25 / days) - 1``; null when not finite."""
    ratio = F.try_divide(nav, past_nav)
    exponent = F.try_divide(F.lit(DAYS_PER_YEAR), days.cast("double"))
    return finite_or_null(F.pow(ratio, exponent) - F.lit(1.0))
