"""String column expressions: stripping, splitting, codes and placeholders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed at both ends of a line or ISIN: the Unicode White_Space set
# plus the four ASCII separator controls that Python's str.strip also removes.
WHITESPACE_CLASS = (
    r"[\s\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
_STRIP_PATTERN = rf"(?U)^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# A scheme code written as a whole number with a zero fraction, e.g. 2000123.0.
_ZERO_FRACTION_CODE = r"^([0-9]+)\.0+$"

# Placeholders that mean "no scheme code" in a master list read from CSV.
CODE_NULL_SENTINELS = ["nan", "None"]

# Placeholder for a missing ISIN in the daily feed.
ISIN_NULL_SENTINEL = "-"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and Unicode spaces included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _STRIP_PATTERN, "")


def is_ascii_digits(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(r"^[0-9]+\z")


def normalize_code(col: Column | str) -> Column:
    """Canonical scheme code: ``2000123.0`` becomes ``2000123``; others stay as given."""
    c = F.col(col) if isinstance(col, str) else col
    # Only codes with a dot can carry a zero fraction; the rest skip the regex.
    return F.when(F.instr(c, ".") > 0, F.regexp_replace(c, _ZERO_FRACTION_CODE, "$1")).otherwise(c)


def master_code(col: Column | str) -> Column:
    """Scheme code of a master-list row: blank or placeholder codes become null."""
    c = F.col(col) if isinstance(col, str) else col
    blank = c.isNull() | (strip_ws(c) == "") | c.isin(*CODE_NULL_SENTINELS)
    return F.when(~blank, normalize_code(c))


def isin_or_null(col: Column | str) -> Column:
    """A feed ISIN field: empty or ``-`` means no ISIN."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when((c != "") & (c != ISIN_NULL_SENTINEL), c)


def clean_isin(col: Column | str) -> Column:
    """ISIN trimmed of surrounding white space (null stays null)."""
    return strip_ws(col)


def is_blank_isin(col: Column | str) -> Column:
    """True when a trimmed ISIN is null, empty or the text ``nan`` in any case."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (c == "") | (F.lower(c) == "nan")


def contains_any(text: Column, needles: list[str]) -> Column:
    """Case-insensitive literal substring test against a list of needles."""
    if not needles:
        return F.lit(False)
    lowered = F.lower(text)
    arr = F.array(*[F.lower(F.lit(n)) for n in needles])
    return F.exists(arr, lambda k: F.contains(lowered, k))
