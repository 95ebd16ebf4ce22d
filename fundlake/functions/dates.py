"""Date parsing and calendar shifts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed dates: one- or two-digit day, English month abbreviation, four-digit year.
_FEED_DATE_SHAPE = r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}$"
# Stored and landed dates: ISO calendar dates.
_ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_feed_date(col: Column | str) -> Column:
    """``3-Dec-2026`` / ``03-DEC-2026`` to a date; anything else, or a day that
    does not exist, gives null."""
    c = _c(col)
    # initcap makes the month match the pattern's "Dec" spelling in any input case.
    return F.when(c.rlike(_FEED_DATE_SHAPE), F.try_to_date(F.initcap(c), "d-MMM-yyyy"))


def parse_iso_date(col: Column | str) -> Column:
    """``yyyy-MM-dd`` to a date; other formats and impossible days give null."""
    c = _c(col)
    return F.when(c.rlike(_ISO_DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))


def format_iso_date(col: Column | str) -> Column:
    return F.date_format(_c(col), "yyyy-MM-dd")


def months_back(col: Column | str, months: int) -> Column:
    """Calendar months earlier, clamping the day to a shorter month's end."""
    return F.add_months(_c(col), -months)


def previous_year_end(col: Column | str) -> Column:
    """31 December of the year before the date's year."""
    return F.date_sub(F.trunc(_c(col), "year"), 1)


def days_between(later: Column | str, earlier: Column | str) -> Column:
    return F.datediff(_c(later), _c(earlier))


def wall_clock(ts) -> Column:
    """A naive timestamp literal (``TIMESTAMP_NTZ``), independent of the session time zone."""
    text = ts.isoformat(sep=" ") if hasattr(ts, "isoformat") else str(ts)
    return F.lit(text).cast("timestamp_ntz")
