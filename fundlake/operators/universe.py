"""Which funds to track and what the day's feed says about them.

Every operator here takes ``feed_scan`` rows (usually one snapshot) and
returns a keyed DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions import (
    contains_any,
    is_ascii_digits,
    is_plain_decimal,
    parse_decimal,
    parse_feed_date,
    strip_ws,
)
from fundlake.operators.common import global_positions, latest_by
from fundlake.sources.feed import split_fields

# Plan names that are never tracked: direct plans, IDCW (dividend) options,
# exchange-traded funds and bonus options.
EXCLUDED_PLAN_WORDS = ["Direct", "IDCW", "ETF", "Bonus Option"]


def keyword_filter(feed: DataFrame, keywords: list[str],
                   exclude: list[str] = EXCLUDED_PLAN_WORDS) -> DataFrame:
    """Lines whose name contains a keyword and none of the excluded words.

    Case-insensitive literal substrings, also inside words; exclusion wins and
    an empty keyword list keeps nothing.
    """
    name = F.col("scheme_name")
    keep = contains_any(name, keywords) & ~contains_any(name, exclude)
    return feed.where(keep)


def preferred_isin(feed: DataFrame) -> DataFrame:
    """One ISIN per line: payout or growth, else reinvestment; lines with neither drop."""
    isin = F.coalesce("isin_payout", "isin_reinvest")
    return (feed.select("line_no", isin.alias("isin"), "scheme_code", "scheme_name")
            .where(F.col("isin").isNotNull()))


def generate_master(feed: DataFrame, keywords: list[str],
                    exclude: list[str] = EXCLUDED_PLAN_WORDS) -> DataFrame:
    """Keyword-selected master list in feed order, numbered by ``pos``."""
    chosen = preferred_isin(keyword_filter(feed, keywords, exclude))
    return global_positions(chosen, ["line_no"]).select("pos", "line_no", "isin", "scheme_code", "scheme_name")


def isin_code_map(feed: DataFrame) -> DataFrame:
    """Every ISIN of the snapshot with its scheme code; the last line naming it wins."""
    pairs = feed.select(
        "line_no", "scheme_code",
        F.explode(F.array("isin_payout", "isin_reinvest")).alias("isin"),
    ).where(F.col("isin").isNotNull())
    return latest_by(pairs, ["isin"], F.col("line_no"), ["scheme_code"])


def valid_quotes(feed: DataFrame) -> DataFrame:
    """Feed rows with a plain-decimal NAV and a real ``d-MMM-yyyy`` date."""
    return (feed.select("*", parse_feed_date("date_text").alias("quote_date"),
                        parse_decimal("nav_text").alias("nav"))
            .where(F.col("quote_date").isNotNull() & F.col("nav").isNotNull()))


def latest_quotes(feed: DataFrame) -> DataFrame:
    """Each scheme's quote from its last valid line, even when its date is older."""
    return latest_by(valid_quotes(feed), ["scheme_code"], F.col("line_no"), ["quote_date", "nav"])


def latest_quotes_by_day(feed: DataFrame) -> DataFrame:
    """``latest_quotes`` of every snapshot at once, keyed by feed day and code."""
    return latest_by(valid_quotes(feed), ["feed_date", "scheme_code"], F.col("line_no"), ["quote_date", "nav"])


def feed_rejects(lines: DataFrame) -> DataFrame:
    """Lines that look like quotes but give no valid quote, with the first reason.

    Blank lines and lines without ``;`` are structure, not rejects.
    """
    stripped = strip_ws(F.col("line"))
    f = split_fields(F.col("line"))
    candidates = lines.where((stripped != "") & stripped.contains(";")).select(
        "feed_date", "line_no", "line", f.alias("f"))
    reason = (F.when(F.size("f") < 6, "short")
              .when(~is_ascii_digits(F.get(F.col("f"), 0)), "bad_code")
              .when(~is_plain_decimal(F.get(F.col("f"), 4)), "bad_nav")
              .when(parse_feed_date(F.get(F.col("f"), 5)).isNull(), "bad_date"))
    return (candidates.select("feed_date", "line_no", reason.alias("reason"), "line")
            .where(F.col("reason").isNotNull()))


def master_fill_codes(master: DataFrame, code_map: DataFrame) -> DataFrame:
    """Fill null codes of ``master_scan`` rows from the ISIN map.

    Existing codes are never changed; rows keep their count (the map has one
    row per ISIN, so the left join cannot multiply them).
    """
    mapped = code_map.select("isin", F.col("scheme_code").alias("_mapped"))
    return (master.join(mapped, "isin", "left")
            .select("isin", F.coalesce("scheme_code", "_mapped").alias("scheme_code"), "scheme_name"))


def master_code_conflicts(master: DataFrame, code_map: DataFrame) -> DataFrame:
    """Tracked rows whose stored code disagrees with the feed's code for their ISIN."""
    mapped = code_map.select("isin", F.col("scheme_code").alias("feed_code"))
    return (master.where(F.col("scheme_code").isNotNull())
            .join(mapped, "isin", "inner")
            .where(F.col("scheme_code") != F.col("feed_code"))
            .select("isin", F.col("scheme_code").alias("master_code"), "feed_code", "scheme_name"))


def refresh_master(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Master list rebuilt from ``registered_lines``, numbered by ``pos`` in code-point name order."""
    return global_positions(registered_lines(lines, registry), ["scheme_name", "isin", "line_no"]).select(
        "pos", "isin", "scheme_code", "scheme_name")


def registered_lines(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Snapshot lines with a registered ISIN, in no order: payout ISIN first, else reinvestment ISIN."""
    f = split_fields(F.col("line"))
    parts = lines.select("line_no", f.alias("f")).where(F.size("f") >= 6).select(
        "line_no",
        F.get(F.col("f"), 0).alias("scheme_code"), F.get(F.col("f"), 1).alias("payout"),
        F.get(F.col("f"), 2).alias("reinvest"), F.get(F.col("f"), 3).alias("scheme_name"))
    reg = registry.select("isin").where(F.col("isin").isNotNull()).distinct()
    pay = reg.select(F.col("isin").alias("_pay"))
    rei = reg.select(F.col("isin").alias("_rei"))
    return (parts.join(pay, parts["payout"] == pay["_pay"], "left")
            .join(rei, parts["reinvest"] == rei["_rei"], "left")
            .select(F.coalesce("_pay", "_rei").alias("isin"), "scheme_code", "scheme_name", "line_no")
            .where(F.col("isin").isNotNull()))


def registry_unmatched(registry: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Distinct registry ISINs that no refreshed master row carries."""
    reg = registry.select("isin").where(F.col("isin").isNotNull()).distinct()
    return reg.join(refreshed.select("isin"), "isin", "left_anti")


def master_sort(master: DataFrame) -> DataFrame:
    """Master rows numbered by code-point name order, then ISIN, then code (nulls first)."""
    order = [F.col("scheme_name").asc(), F.col("isin").asc(), F.col("scheme_code").asc_nulls_first()]
    return global_positions(master, order).select("pos", "isin", "scheme_code", "scheme_name")


def master_stats(before: DataFrame, after: DataFrame, refreshed: DataFrame,
                 registry: DataFrame, unmatched: DataFrame) -> DataFrame:
    """One row of upkeep counts for the tracked-fund list.

    The inputs are tagged and stacked, then counted in a single aggregate.
    """
    null_code = F.col("scheme_code").isNull()
    stacked = (
        before.select(F.lit("before").alias("_src"), null_code.alias("_null"), F.lit(None).cast("string").alias("_isin"))
        .unionByName(after.select(F.lit("after").alias("_src"), null_code.alias("_null"), F.lit(None).cast("string").alias("_isin")))
        .unionByName(refreshed.select(F.lit("refreshed").alias("_src"), F.lit(False).alias("_null"), F.lit(None).cast("string").alias("_isin")))
        .unionByName(registry.select(F.lit("registry").alias("_src"), F.lit(False).alias("_null"), F.col("isin").alias("_isin")))
        .unionByName(unmatched.select(F.lit("unmatched").alias("_src"), F.lit(False).alias("_null"), F.lit(None).cast("string").alias("_isin")))
    )
    src = F.col("_src")
    counts = stacked.agg(
        F.count_if((src == "before") & F.col("_null")).alias("_nb"),
        F.count_if((src == "after") & F.col("_null")).alias("codes_missing"),
        F.count_if(src == "after").alias("master_rows"),
        F.count_if(src == "refreshed").alias("refreshed_rows"),
        F.count_distinct(F.when(src == "registry", F.col("_isin"))).alias("registry_isins"),
        F.count_if(src == "unmatched").alias("unmatched_isins"),
    )
    return counts.select(
        (F.col("_nb") - F.col("codes_missing")).cast("bigint").alias("codes_filled"),
        F.col("codes_missing").cast("bigint").alias("codes_missing"),
        F.col("master_rows").cast("bigint").alias("master_rows"),
        F.col("refreshed_rows").cast("bigint").alias("refreshed_rows"),
        F.col("registry_isins").cast("bigint").alias("registry_isins"),
        F.col("unmatched_isins").cast("bigint").alias("unmatched_isins"))
