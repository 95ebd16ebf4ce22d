"""Keeping one clean price history per scheme current.

The clean history has one row per ``(scheme_code, nav_date)``. It is built by
an aggregate on that key (so repeated landings of a hot scheme spread over
tasks by date), and later changes are *overlaid*: a small
table of winning rows replaces matching keys through an anti-join, so the large
clean history, already hash-partitioned on its key, is never reshuffled to
apply a day's changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions import parse_decimal, parse_iso_date
from fundlake.operators.common import latest_by
from fundlake.sources.payloads import parsed_responses

KEY = ["scheme_code", "nav_date"]

# Update routes of a tracked scheme.
ROUTE_FULL, ROUTE_APPEND, ROUTE_CURRENT, ROUTE_BACKFILL = "full", "append", "current", "backfill"

# Defaults of the daily update: a quote at most 4 days after the last stored
# date is appended; a first load looks back 3,650 days; the history service
# answers windows of at most 1,819 days.
MAX_GAP_DAYS = 4
LOOKBACK_DAYS = 3650
WINDOW_DAYS = 1819


def history_dedup(scanned: DataFrame) -> DataFrame:
    """One row per scheme and date: the stored row that arrived last (largest ``row_seq``).

    Rows move to their key's task before they are combined. Most keys occur once, so combining them
    where they are read would fill the memory with nearly all rows, and spill them.
    """
    return latest_by(scanned.repartition(*KEY), KEY, F.col("row_seq"), ["nav", "row_seq"])


def series_bounds(clean: DataFrame) -> DataFrame:
    """Per scheme: first and last date, the price on each, and the row count."""
    return clean.groupBy("scheme_code").agg(
        F.min("nav_date").alias("first_date"),
        F.min_by("nav", "nav_date").alias("first_nav"),
        F.max("nav_date").alias("last_date"),
        F.max_by("nav", "nav_date").alias("last_nav"),
        F.count(F.lit(1)).alias("row_count"),
    )


def updated_bounds(bounds: DataFrame, changes: DataFrame) -> DataFrame:
    """``series_bounds`` after ``changes``: one row per scheme and date, ``is_new`` where the date had no price before.

    Equals counting the changed history anew, but reads only the summary and the changes.
    """
    first, last, count = "first_date", "last_date", "row_count"
    changed = series_bounds(changes).drop(count).join(changes.groupBy("scheme_code").agg(F.count_if("is_new").alias(count)), "scheme_code")
    new = changed.select("scheme_code", *[F.col(c).alias(f"_{c}") for c in changed.columns[1:]])

    def outer(side: str, is_further: Column) -> list[Column]:
        take_new = F.col(f"{side}_date").isNull() | F.coalesce(is_further, F.lit(False))
        return [F.when(take_new, F.col(f"_{side}_{c}")).otherwise(F.col(f"{side}_{c}")).alias(f"{side}_{c}") for c in ("date", "nav")]

    return bounds.join(new, "scheme_code", "full_outer").select(
        "scheme_code", *outer("first", F.col(f"_{first}") <= F.col(first)), *outer("last", F.col(f"_{last}") >= F.col(last)),
        (F.coalesce(count, F.lit(0)) + F.coalesce(f"_{count}", F.lit(0))).alias(count))


def last_dates(clean: DataFrame) -> DataFrame:
    """Each scheme's last date; the rows need not be deduplicated."""
    return clean.groupBy("scheme_code").agg(F.max("nav_date").alias("last_date"))


def history_sort(clean: DataFrame) -> DataFrame:
    """Each scheme's rows with ``pos``, the 1-based rank of the date within the scheme.

    The window is per scheme, and a clean scheme holds at most one row per
    calendar day, so no window partition grows with the data volume.
    """
    w = Window.partitionBy("scheme_code").orderBy("nav_date")
    return clean.select("scheme_code", "nav_date", "nav", F.row_number().over(w).cast("int").alias("pos"))


def history_clean(records: DataFrame, keep_window: bool = False) -> DataFrame:
    """Typed price rows from ``payload_scan`` records.

    Keeps records with a real ISO date and a plain-decimal NAV; zero and
    negative NAVs pass. No deduplication. ``keep_window`` also keeps the
    request window, which the daily update matches against fetch ranges.
    """
    window = ["from_date", "to_date"] if keep_window else []
    typed = records.select(
        "payload_id", "record_pos", "scheme_code",
        parse_iso_date("date_text").alias("nav_date"),
        parse_decimal("nav_text").alias("nav"),
        "fetched_at", *window,
    )
    return typed.where(F.col("nav_date").isNotNull() & F.col("nav").isNotNull())


def payload_rejects(payloads: DataFrame) -> DataFrame:
    """Responses and records that give no price, with the reason; see ``response_rejects``."""
    return response_rejects(parsed_responses(payloads))


def response_rejects(parsed: DataFrame) -> DataFrame:
    """What of ``parsed_responses`` gives no price, with the reason.

    Response level (``record_pos`` null): ``no_body``, ``bad_json``, ``no_records``. Record level: ``bad_date``, else
    ``bad_nav``. Records of a second NAV group are ignored.
    """
    def reject(record: Column, pos: Column) -> Column:
        reason = F.when(parse_iso_date(record["date"]).isNull(), "bad_date").when(parse_decimal(record["nav"]).isNull(), "bad_nav")
        return F.struct(pos.cast("int").alias("record_pos"), reason.alias("reason"))

    whole = F.array(F.struct(F.lit(None).cast("int").alias("record_pos"), F.col("problem").alias("reason")))
    records = F.filter(F.transform("records", reject), lambda found: found["reason"].isNotNull())
    rejects = F.when(F.col("problem").isNotNull(), whole).otherwise(records)
    return parsed.select("payload_id", "scheme_code", F.inline(rejects)).select("payload_id", "record_pos", "scheme_code", "reason")


def history_union(scanned: DataFrame, landed: DataFrame) -> DataFrame:
    """Stored rows (``source_rank`` 0) and landed records (1) with their precedence fields."""
    stored = scanned.select(
        *KEY, "nav", F.lit(0).alias("source_rank"), F.col("row_seq").cast("bigint").alias("row_seq"),
        F.lit(None).cast("timestamp_ntz").alias("fetched_at"), F.lit(None).cast("bigint").alias("payload_id"),
        F.lit(None).cast("int").alias("record_pos"))
    records = landed.select(
        *KEY, "nav", F.lit(1).alias("source_rank"), F.lit(None).cast("bigint").alias("row_seq"),
        F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
        F.col("payload_id").cast("bigint").alias("payload_id"), F.col("record_pos").cast("int").alias("record_pos"))
    return stored.unionByName(records)


def landed_precedence() -> Column:
    """Among landed records: later fetch, then larger payload id, then later record."""
    return F.struct("fetched_at", "payload_id", "record_pos")


def overlay(base: DataFrame, winners: DataFrame) -> DataFrame:
    """``base`` with ``winners`` replacing or adding rows by ``(scheme_code, nav_date)``.

    ``winners`` holds at most one row per key. The anti-join needs only the
    small side to move when the base is already partitioned on the key.
    """
    keep = base.select(*KEY, "nav").join(winners.select(*KEY), KEY, "left_anti")
    # In this order the union keeps the buckets of a base whose codes a later step filters.
    return winners.select(*KEY, "nav").unionByName(keep)


def backfill_merge(clean: DataFrame, landed: DataFrame) -> DataFrame:
    """The whole history after merging every landed record; landed records win.

    Among landed records for one key the later fetch wins, then the larger
    payload id, then the later record. Records are not clipped to their window
    and may start new series.
    """
    winners = latest_by(landed, KEY, landed_precedence(), ["nav"])
    return overlay(clean, winners)


def snapshot_append(clean: DataFrame, quotes: DataFrame, max_gap: int = MAX_GAP_DAYS, bounds: DataFrame | None = None) -> DataFrame:
    """The history plus each quote that is 1..max_gap days after its scheme's last date.

    ``bounds`` are the last dates, where they are known without counting ``clean``.
    """
    return clean.select(*KEY, "nav").unionByName(appendable_quotes(last_dates(clean) if bounds is None else bounds, quotes, max_gap))


def appendable_quotes(bounds: DataFrame, quotes: DataFrame, max_gap: int = MAX_GAP_DAYS) -> DataFrame:
    gap = F.datediff("quote_date", "last_date")
    return (quotes.join(bounds, "scheme_code")
            .where((gap >= 1) & (gap <= max_gap))
            .select("scheme_code", F.col("quote_date").alias("nav_date"), "nav"))


def update_route(codes: DataFrame, bounds: DataFrame, quotes: DataFrame, run_date: dt.date,
                 max_gap: int = MAX_GAP_DAYS, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Route each tracked code: ``full``, ``append``, ``current`` or ``backfill``.

    ``codes`` holds one row per code; ``bounds`` the last stored date per code;
    ``quotes`` the day's latest quote per code.
    """
    run = F.lit(run_date).cast("date")
    r = (codes.join(bounds.select("scheme_code", "last_date"), "scheme_code", "left")
         .join(quotes.select("scheme_code", "quote_date"), "scheme_code", "left"))
    gap = F.datediff("quote_date", "last_date")
    route = (F.when(F.col("last_date").isNull(), ROUTE_FULL)
             .when((gap >= 1) & (gap <= max_gap), ROUTE_APPEND)
             .when(F.col("last_date") >= run, ROUTE_CURRENT)
             .otherwise(ROUTE_BACKFILL))
    r = r.select("scheme_code", "last_date", "quote_date", gap.cast("int").alias("gap"), route.alias("route"))
    fetch_from = (F.when(F.col("route") == ROUTE_FULL, F.date_sub(run, lookback_days))
                  .when(F.col("route") == ROUTE_BACKFILL, F.date_add("last_date", 1)))
    fetch_to = F.when(F.col("route").isin(ROUTE_FULL, ROUTE_BACKFILL), run)
    return r.select("*", fetch_from.alias("fetch_from"), fetch_to.alias("fetch_to"))


def backfill_windows(routes: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Consecutive inclusive request windows of at most ``window_days`` per fetch range."""
    r = routes.where(F.col("route").isin(ROUTE_FULL, ROUTE_BACKFILL) & F.col("fetch_from").isNotNull())
    n = F.floor(F.datediff("fetch_to", "fetch_from") / F.lit(window_days)).cast("int")
    k = r.select("scheme_code", "route", "fetch_from", "fetch_to",
                 F.explode(F.sequence(F.lit(0), F.greatest(n, F.lit(0)))).alias("k"))
    start = F.date_add("fetch_from", F.col("k") * F.lit(window_days))
    return k.select(
        "scheme_code", "route", (F.col("k") + 1).cast("int").alias("window_no"),
        start.alias("from_date"),
        F.least(F.date_add(start, window_days - 1), F.col("fetch_to")).alias("to_date"),
    )


def missing_payload_windows(windows: DataFrame, payloads: DataFrame) -> DataFrame:
    """Windows that no landed response with a body overlaps (same code).

    Repeated requests of the same window collapse (map-side) before the join,
    so a scheme that is fetched again and again does not pile up in one task.
    """
    got = payloads.where(F.col("body").isNotNull()).select(
        F.col("scheme_code").alias("_code"), F.col("from_date").alias("_pf"), F.col("to_date").alias("_pt")
    ).distinct()
    cond = ((windows["scheme_code"] == got["_code"]) & (got["_pf"] <= windows["to_date"])
            & (got["_pt"] >= windows["from_date"]))
    return windows.join(got, cond, "left_anti")


def fetched_records(routes: DataFrame, landed: DataFrame, requests: DataFrame) -> DataFrame:
    """Landed records of payloads whose window lies inside a code's fetch range.

    Only the ``requests`` (one row per payload) are matched by code. The records follow by
    payload, so those of a code that is fetched again and again spread over many tasks.
    """
    r = routes.where(F.col("route").isin(ROUTE_FULL, ROUTE_BACKFILL)).select(
        "scheme_code", "fetch_from", "fetch_to")
    inside = (F.col("from_date") >= F.col("fetch_from")) & (F.col("to_date") <= F.col("fetch_to"))
    wanted = requests.select("payload_id", "scheme_code", "from_date", "to_date").join(r, "scheme_code").where(inside)
    return landed.join(wanted.select("payload_id"), "payload_id", "left_semi")


def day_changes(routes: DataFrame, quotes: DataFrame, landed: DataFrame, requests: DataFrame | None = None) -> DataFrame:
    """The rows one daily update writes, one per key: appended quotes and fetched records.

    ``landed`` are ``history_clean(..., keep_window=True)`` rows. ``requests`` are the payloads that they come from; without
    them, the requests are taken from the records. Precedence among fetched records is the landed order.
    """
    appended = (routes.where(F.col("route") == ROUTE_APPEND).select("scheme_code")
                .join(quotes, "scheme_code")
                .select("scheme_code", F.col("quote_date").alias("nav_date"), "nav",
                        F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
                        F.lit(None).cast("bigint").alias("payload_id"),
                        F.lit(None).cast("int").alias("record_pos")))
    fetched = fetched_records(routes, landed, landed if requests is None else requests).select(
        *KEY, "nav", F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
        "payload_id", "record_pos")
    fetched = latest_by(fetched, KEY, landed_precedence(), ["nav", "fetched_at", "payload_id", "record_pos"])
    return appended.unionByName(fetched)


def history_update(clean: DataFrame, codes: DataFrame, quotes: DataFrame, landed: DataFrame,
                   run_date: dt.date, max_gap: int = MAX_GAP_DAYS,
                   lookback_days: int = LOOKBACK_DAYS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Route tracked codes and apply the day's quotes and landed records.

    Returns ``(history, routes, changes)``: the whole history afterwards, the
    routes, and the changed rows. Unrouted codes keep their rows.
    """
    routes = update_route(codes, last_dates(clean), quotes, run_date, max_gap, lookback_days)
    changes = day_changes(routes, quotes, landed)
    return overlay(clean, changes), routes, changes


def tracked_codes(filled_master: DataFrame) -> DataFrame:
    """Distinct non-null codes of a filled master list."""
    return filled_master.where(F.col("scheme_code").isNotNull()).select("scheme_code").distinct()


def weekdays_until(day: Column) -> Column:
    """Number of Mondays to Fridays from Monday 1 January 1900 up to and including ``day``."""
    days = F.datediff(day, F.lit(dt.date(1900, 1, 1))) + 1
    return (F.floor(days / 7) * 5 + F.least(F.pmod(days, F.lit(7)), F.lit(5))).cast("int")


def stale_schemes(routes: DataFrame, run_date: dt.date, max_age: int = MAX_GAP_DAYS) -> DataFrame:
    """Tracked schemes whose last stored price is over ``max_age`` business days old, with their route.

    Schemes without any stored price are listed with a null age. Holidays count as business days.
    """
    age = F.greatest(weekdays_until(F.lit(run_date)) - weekdays_until(F.col("last_date")), F.lit(0))
    aged = routes.withColumn("business_days", F.when(F.col("last_date").isNotNull(), age))
    return aged.where(F.col("business_days").isNull() | (F.col("business_days") > max_age)).select(
        "scheme_code", "last_date", "quote_date", "business_days", "route")


def trading_calendar(clean: DataFrame) -> DataFrame:
    """Every stored date with ``is_trading`` and the number of trading days up to it.

    A trading day has prices of at least half of the schemes whose histories enclose it. The
    running sums see one row per calendar day.
    """
    spans = clean.groupBy("scheme_code").agg(F.min("nav_date").alias("a"), F.max("nav_date").alias("b"))
    steps = spans.select(F.inline(F.array(
        F.struct(F.col("a").alias("nav_date"), F.lit(1).alias("step")),
        F.struct(F.date_add("b", 1).alias("nav_date"), F.lit(-1).alias("step")))), F.lit(0).alias("rows"))
    priced = clean.select("nav_date", F.lit(0).alias("step"), F.lit(1).alias("rows"))
    days = steps.unionByName(priced).groupBy("nav_date").agg(F.sum("step").alias("step"), F.sum("rows").alias("rows"))
    so_far = Window.orderBy("nav_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    trading = ((F.col("rows") > 0) & (2 * F.col("rows") >= F.sum("step").over(so_far))).cast("int")
    return days.select("nav_date", "rows", trading.alias("is_trading")).withColumn(
        "trading_days", F.sum("is_trading").over(so_far)).where(F.col("rows") > 0).drop("rows")


def history_gaps(clean: DataFrame, codes: DataFrame) -> DataFrame:
    """Date ranges inside tracked schemes' histories that lack at least one trading day.

    The calendar is broadcast: it has one row per calendar day, however many schemes there are.
    """
    tracked = clean.select("scheme_code", "nav_date").join(codes.select("scheme_code"), "scheme_code", "left_semi")
    dated = tracked.join(F.broadcast(trading_calendar(clean)), "nav_date")
    by_date = Window.partitionBy("scheme_code").orderBy("nav_date")
    missing = F.col("trading_days") - F.col("is_trading") - F.lag("trading_days").over(by_date)
    return (dated.select("scheme_code", F.date_add(F.lag("nav_date").over(by_date), 1).alias("from_date"),
                         F.date_sub("nav_date", 1).alias("to_date"), missing.cast("int").alias("missing_days"))
            .where(F.col("missing_days") > 0))
