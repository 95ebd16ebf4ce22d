"""The daily NAV feed: raw snapshot lines to six text fields.

A snapshot is a ``;``-separated text file with one quote line per scheme:
``code;payout_isin;reinvest_isin;name;nav;date``. Files also hold a header,
blank lines and fund-house / section lines, which are not quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.functions import is_ascii_digits, isin_or_null, strip_ws
from fundlake.session import stage

FEED_FIELDS = ["scheme_code", "isin_payout", "isin_reinvest", "scheme_name", "nav_text", "date_text"]

# Feed file paths carry their snapshot day as yyyy-MM-dd (the last one in the path counts).
_FILE_DATE = r".*([0-9]{4}-[0-9]{2}-[0-9]{2})"


def read_feed_text(spark: SparkSession, path: str) -> DataFrame:
    """Read landed snapshot text files into ``(feed_date, line_no, line)``.

    Line numbers (1-based) follow file order, and the snapshot day comes from the file path. A large
    file is read by several tasks: lines are numbered within each task's part of the file, and the line
    counts of the parts before it (one row per part) are added. The lines are checkpointed
    once, so that both steps see the same parts.
    """
    raw = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(path)
    lines = stage(raw.select(
        F.regexp_replace("value", r"\r\z", "").alias("line"), F.monotonically_increasing_id().alias("_id"),
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start")))
    parts = lines.groupBy("_file", "_start").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = F.sum("_lines").over(Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1))
    shifts = parts.select("_file", "_start", (F.coalesce(before, F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return lines.join(shifts, ["_file", "_start"]).select(
        _file_day("_file").alias("feed_date"), (F.col("_id") + F.col("_shift")).alias("line_no"), "line")


def _file_day(path: str) -> Column:
    return F.to_date(F.regexp_extract(path, _FILE_DATE, 1))


def text_files_to_lines(raw: DataFrame) -> DataFrame:
    """Whole-file text rows (``value``) to one row per line with the file's day, for streaming sources."""
    files = raw.select(F.col("value"), F.col("_metadata.file_path").alias("file_path"))
    lines = files.select(
        _file_day("file_path").alias("feed_date"),
        F.posexplode(F.split(F.regexp_replace("value", r"\r?\n$", ""), r"\r?\n", -1)).alias("pos", "line"),
    )
    return lines.select("feed_date", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def split_fields(line: Column) -> Column:
    """Split a stripped line on ``;`` (no quoting, fields not trimmed)."""
    return F.split(strip_ws(line), ";", -1)


def feed_scan(lines: DataFrame) -> DataFrame:
    """Quote lines as six text fields.

    Keeps lines with at least six fields whose first field is all digits, which
    drops the header, blank, section and short lines; extra fields are ignored.
    ISIN fields that are empty or ``-`` become null.
    """
    parts = lines.select("feed_date", "line_no", split_fields(F.col("line")).alias("f"))
    kept = parts.where((F.size("f") >= 6) & is_ascii_digits(F.get(F.col("f"), 0)))
    return kept.select(
        "feed_date",
        "line_no",
        F.get(F.col("f"), 0).alias("scheme_code"),
        isin_or_null(F.get(F.col("f"), 1)).alias("isin_payout"),
        isin_or_null(F.get(F.col("f"), 2)).alias("isin_reinvest"),
        F.get(F.col("f"), 3).alias("scheme_name"),
        F.get(F.col("f"), 4).alias("nav_text"),
        F.get(F.col("f"), 5).alias("date_text"),
    )


def snapshot(df: DataFrame, run_date) -> DataFrame:
    """Rows of the snapshot taken on ``run_date``."""
    return df.where(F.col("feed_date") == F.lit(run_date).cast("date"))
