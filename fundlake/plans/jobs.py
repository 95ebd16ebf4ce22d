"""End-to-end jobs: the daily run, publishing, first-time setup and list upkeep.

Each job takes input DataFrames, parameters and an output folder, writes what a
scheduled run must leave behind, and returns its main result as a DataFrame.
Writes go to fresh paths under the output folder, never over an input.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.operators import history as H
from fundlake.operators.common import latest_by
from fundlake.operators.publish import (
    STATUS_ACCEPTED,
    history_attach_isin,
    nav_full_refresh,
    nav_import_stats,
    nav_load,
    nav_upsert,
    nav_validate,
    publish_stats,
    registry_filter,
    report_latest_nav,
    returns_project,
    returns_source,
    returns_upsert,
)
from fundlake.operators.returns import returns_report
from fundlake.operators.universe import (
    generate_master as select_master_by_keywords,
    isin_code_map,
    latest_quotes,
    master_fill_codes,
    master_stats,
    refresh_master as rebuild_master,
    registered_lines,
    registry_unmatched,
)
from fundlake.session import newest_version, path_exists, stage
from fundlake.sinks import (
    read_archive,
    read_price_months,
    write_history,
    write_master,
    write_price_months,
    write_report,
    write_table,
)
from fundlake.sinks.history_table import HistoryTable
from fundlake.sources import feed_scan, history_scan, master_scan, payload_scan, read_report_csv, report_scan, snapshot


def clean_history(nav_history: DataFrame) -> DataFrame:
    """The clean history: canonical codes, no null prices, one row per scheme and date."""
    return H.history_dedup(history_scan(nav_history))


def landed_records(payloads: DataFrame) -> DataFrame:
    """Typed landed records with their request window."""
    return H.history_clean(payload_scan(payloads), keep_window=True)


def default_run_ts(run_date: dt.date) -> dt.datetime:
    """The scheduled run time of a day: 20:00 UTC."""
    return dt.datetime.combine(run_date, dt.time(20, 0))


def changed_schemes(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Rows of the schemes that a day's changes touched."""
    return history.join(changes.select("scheme_code").distinct(), "scheme_code", "left_semi")


def archived_report(spark: SparkSession, out: str, run_date: dt.date) -> DataFrame:
    """The report that a daily run for ``run_date`` wrote under ``out``."""
    return read_archive(spark, f"{out}/report/archive").where(F.col("run_date") == F.lit(run_date).cast("date")).drop("run_date")


@dataclass
class DailyUpdate:
    master: DataFrame
    history: DataFrame
    routes: DataFrame
    missing_windows: DataFrame
    report: DataFrame


def daily_update(master_raw: DataFrame, lines: DataFrame, nav_history: DataFrame, payloads: DataFrame,
                 run_date: dt.date, out: str, max_gap: int = H.MAX_GAP_DAYS,
                 lookback_days: int = H.LOOKBACK_DAYS, window_days: int = H.WINDOW_DAYS) -> DailyUpdate:
    """Fill master codes, bring tracked histories up to ``run_date`` and compute the report.

    Writes under ``out``: ``master`` (CSV), ``routes``, ``changes``,
    ``history_changes`` (the changed schemes' histories sorted by code and
    date), ``missing_windows`` (requests with no
    landed payload) and the report (``report/latest`` CSV and
    ``report/archive`` by run date; skipped when empty). Last dates come from the stored
    rows as they are; only the tracked schemes' histories, which two outputs need, are deduplicated and kept for the run.
    """
    spark = lines.sparkSession
    feed = feed_scan(snapshot(lines, run_date)).persist()
    master = master_scan(master_raw)
    filled = stage(master_fill_codes(master, isin_code_map(feed)))
    write_master(filled, f"{out}/master")

    clean, tracked = clean_history(nav_history), []
    try:
        quotes = latest_quotes(feed)
        routes = H.update_route(H.tracked_codes(filled), H.last_dates(history_scan(nav_history)), quotes, run_date, max_gap,
                                lookback_days)
        routes = write_table(routes, f"{out}/routes")
        changes = write_table(H.day_changes(routes, quotes, landed_records(payloads), payloads), f"{out}/changes")
        history = H.overlay(clean, changes)
        tracked.append(H.overlay(clean.join(H.tracked_codes(filled), "scheme_code", "left_semi"), changes).persist())
        write_history(changed_schemes(tracked[0], changes), f"{out}/history_changes")
        missing = write_table(H.missing_payload_windows(H.backfill_windows(routes, window_days), payloads),
                              f"{out}/missing_windows")
        wrote = write_report(returns_report(filled, tracked[0]), f"{out}/report/latest", f"{out}/report/archive",
                             run_date)
    finally:
        for kept in (feed, *tracked):
            kept.unpersist()
    if wrote:
        report = archived_report(spark, out, run_date)
    else:
        report = spark.createDataFrame([], returns_report(filled, clean).schema)
    return DailyUpdate(filled, history, routes, missing, report)


def update_history_table(table: HistoryTable, master_raw: DataFrame, lines: DataFrame, payloads: DataFrame,
                         run_date: dt.date, out: str, max_gap: int = H.MAX_GAP_DAYS,
                         lookback_days: int = H.LOOKBACK_DAYS) -> DataFrame:
    """The daily run over a history that is kept as a table; returns the report of every tracked fund.

    Same routes, prices and report as ``daily_update``, but routes come from the table's summary, only rows that changed are
    written, and the report reads the history bucket by bucket. Writes ``routes`` and, if it has rows, the ``report``
    under ``out``. A second run for the same day changes nothing.
    """
    feed = feed_scan(snapshot(lines, run_date))
    filled = stage(master_fill_codes(master_scan(master_raw), isin_code_map(feed)))
    quotes = latest_quotes(feed)
    routes = H.update_route(H.tracked_codes(filled), table.bounds(), quotes, run_date, max_gap, lookback_days)
    routes = write_table(routes, f"{out}/routes")
    table.merge(H.day_changes(routes, quotes, landed_records(payloads), payloads))
    report = returns_report(filled, table.read())
    wrote = write_report(report, f"{out}/report/latest", f"{out}/report/archive", run_date)
    return archived_report(feed.sparkSession, out, run_date) if wrote else report


@dataclass
class HistoryUpdate:
    history: DataFrame
    routes: DataFrame
    changes: DataFrame
    missing_windows: DataFrame


def history_update(master_raw: DataFrame, lines: DataFrame, nav_history: DataFrame, payloads: DataFrame,
                   run_date: dt.date, out: str, max_gap: int = H.MAX_GAP_DAYS,
                   lookback_days: int = H.LOOKBACK_DAYS, window_days: int = H.WINDOW_DAYS) -> HistoryUpdate:
    """Route tracked schemes and apply the day's quote or landed records.

    Writes the changed schemes' histories and the request windows that have
    no landed payload under ``out``.
    """
    feed = feed_scan(snapshot(lines, run_date))
    filled = master_fill_codes(master_scan(master_raw), isin_code_map(feed))
    clean = clean_history(nav_history)
    quotes = latest_quotes(feed)
    routes = H.update_route(H.tracked_codes(filled), H.last_dates(history_scan(nav_history)), quotes, run_date, max_gap, lookback_days)
    routes = write_table(routes, f"{out}/routes")
    changes = write_table(H.day_changes(routes, quotes, landed_records(payloads), payloads), f"{out}/changes")
    history = H.overlay(clean, changes)
    write_history(changed_schemes(history, changes), f"{out}/history_changes")
    missing = write_table(H.missing_payload_windows(H.backfill_windows(routes, window_days), payloads),
                          f"{out}/missing_windows")
    return HistoryUpdate(history, routes, changes, missing)


def daily_replay(master_raw: DataFrame, lines: DataFrame, nav_history: DataFrame, payloads: DataFrame,
                 out: str, max_gap: int = H.MAX_GAP_DAYS, lookback_days: int = H.LOOKBACK_DAYS) -> DataFrame:
    """Run the daily history update once per feed day, in day order, each on the previous result.

    Only each day's changed rows are written (``changes/feed_date=<day>``), and each scheme's last
    date after it (``last_dates/<day>``), from which the next day goes on. So a day costs the size of its feed and
    landed records, not of the history or of the days before. A day whose last dates are already
    written is skipped, so a stopped replay resumes at the next day. Returns the history after the last day.
    """
    spark = lines.sparkSession
    master = master_scan(master_raw)
    bounds_root = f"{out}/last_dates"
    if not newest_version(spark, bounds_root):
        write_table(H.last_dates(history_scan(nav_history)), f"{bounds_root}/0000-00-00")
    if path_exists(spark, f"{out}/landed/_SUCCESS"):
        landed = spark.read.parquet(f"{out}/landed")
    else:
        landed = write_table(landed_records(payloads), f"{out}/landed")

    days = [r["feed_date"] for r in lines.select("feed_date").distinct().orderBy("feed_date").collect()]
    changes_root = f"{out}/changes"
    for day in days:
        if path_exists(spark, f"{bounds_root}/{day}/_SUCCESS"):
            continue
        feed = feed_scan(snapshot(lines, day))
        codes = H.tracked_codes(master_fill_codes(master, isin_code_map(feed)))
        quotes = latest_quotes(feed)
        bounds = spark.read.parquet(newest_version(spark, bounds_root))
        routes = H.update_route(codes, bounds, quotes, day, max_gap, lookback_days)
        changes = write_table(H.day_changes(routes, quotes, landed, payloads), f"{changes_root}/feed_date={day}")
        moved = bounds.unionByName(H.last_dates(changes)).groupBy("scheme_code").agg(F.max("last_date").alias("last_date"))
        write_table(moved, f"{bounds_root}/{day}")

    return replayed_history(nav_history, out)


def replayed_history(nav_history: DataFrame, out: str, as_of: dt.date | None = None) -> DataFrame:
    """The history after the replayed day ``as_of`` (default: the last) of the ``daily_replay`` in ``out``."""
    spark, clean, changes_root = nav_history.sparkSession, clean_history(nav_history), f"{out}/changes"
    if not path_exists(spark, changes_root):
        return clean.select(*H.KEY, "nav")
    everything = spark.read.parquet(changes_root)
    if as_of:
        everything = everything.where(F.col("feed_date") <= F.lit(as_of))
    winners = latest_by(everything, H.KEY, F.struct("feed_date", "fetched_at", "payload_id", "record_pos"), ["nav"])
    return H.overlay(clean, winners)


def daily_publish(runs: DataFrame, registry: DataFrame, nav_target: DataFrame, returns_target: DataFrame,
                  run_ts: dt.datetime, out: str) -> DataFrame:
    """Publish the newest archived report; see ``publish_report``."""
    return publish_report(report_scan(runs), registry, nav_target, returns_target, run_ts, out)


def publish_prices(validated: DataFrame, target: DataFrame, run_ts: dt.datetime, path: str) -> DataFrame:
    """Upsert accepted prices into the price table kept by month under ``path``; returns the whole table.

    Only the months that the prices fall into are read and rewritten. The first run creates the table from
    ``target``. The new months are checkpointed before they replace the old ones.
    """
    spark = validated.sparkSession
    if not path_exists(spark, f"{path}/_SUCCESS"):
        write_price_months(nav_upsert(target, validated, run_ts), path, whole=True)
        return read_price_months(spark, path)
    accepted = validated.where(F.col("status") == STATUS_ACCEPTED)
    months = [r[0] for r in accepted.select(F.date_format("nav_date", "yyyy-MM")).distinct().collect()]  # as many as the calendar has
    touched = read_price_months(spark, path).where(F.col("month").isin(months))
    write_price_months(stage(nav_upsert(touched, validated, run_ts)), path)
    return read_price_months(spark, path)


def publish_report(report: DataFrame, registry: DataFrame, nav_target: DataFrame, returns_target: DataFrame,
                   run_ts: dt.datetime, out: str) -> DataFrame:
    """Upsert a report's latest prices and returns; return the counts row.

    ``report`` is ``report_scan`` or ``read_report_csv`` rows. Writes ``nav_table`` (see ``publish_prices``: a
    later run with the same ``out`` updates it by month), ``returns_table`` and ``counts``; prices and returns
    commit separately. Never clears a table. An ISIN reported under several scheme codes takes the
    returns of the smallest code.
    """
    prices = report_latest_nav(report)
    validated = nav_validate(prices, registry)
    publish_prices(validated, nav_target, run_ts, f"{out}/nav_table")
    filtered = registry_filter(returns_project(returns_source(report)), registry)
    write_table(returns_upsert(returns_target, filtered, run_ts), f"{out}/returns_table")
    return write_table(publish_stats(prices, validated, report, registry, returns_target), f"{out}/counts")


def daily_sync(master_raw: DataFrame, lines: DataFrame, nav_history: DataFrame, payloads: DataFrame,
               registry: DataFrame, nav_target: DataFrame, returns_target: DataFrame, run_date: dt.date,
               run_ts: dt.datetime, out: str) -> DataFrame:
    """The scheduled run: ``daily_update``, then publish the report from its saved CSV.

    Returns the published returns table afterwards. An empty report saves and publishes nothing.
    """
    daily_update(master_raw, lines, nav_history, payloads, run_date, out)
    spark = lines.sparkSession
    if not newest_version(spark, f"{out}/report/latest"):
        return returns_target
    report = read_report_csv(spark, f"{out}/report/latest")
    publish_report(report, registry, nav_target, returns_target, run_ts, out)
    return spark.read.parquet(f"{out}/returns_table")


def historical_load(master: DataFrame, clean: DataFrame, registry: DataFrame, target: DataFrame,
                    run_ts: dt.datetime, out: str, clear: bool = False) -> DataFrame:
    """Load every stored price of every tracked fund into the price table.

    ``master`` is ``master_scan`` rows (codes filled or not). Writes ``nav_validated`` (every incoming price with
    its status), ``nav_table`` (a new location) and ``nav_stats``; returns the new table.
    """
    rows = history_attach_isin(master, clean).select("isin", "nav_date", "nav")
    validated = write_table(nav_validate(rows, registry), f"{out}/nav_validated")
    table = nav_full_refresh(target, validated, run_ts) if clear else nav_load(target, validated, run_ts)
    write_table(nav_import_stats(validated), f"{out}/nav_stats")
    return write_table(table, f"{out}/nav_table")


def historical_setup(master_raw: DataFrame, lines: DataFrame, nav_history: DataFrame, payloads: DataFrame,
                     registry: DataFrame, target: DataFrame, run_date: dt.date, run_ts: dt.datetime,
                     out: str) -> DataFrame:
    """First-time setup: build histories from landed responses, then load all prices.

    Writes the request windows, the built histories, the price table and its
    counts under ``out``; returns the price table.
    """
    feed = feed_scan(snapshot(lines, run_date))
    filled = stage(master_fill_codes(master_scan(master_raw), isin_code_map(feed)))
    clean = clean_history(nav_history)
    quotes = latest_quotes(feed)
    routes = H.update_route(H.tracked_codes(filled), H.last_dates(history_scan(nav_history)), quotes, run_date)
    routes = write_table(routes, f"{out}/routes")
    write_table(H.backfill_windows(routes), f"{out}/windows")
    changes = write_table(H.day_changes(routes, quotes, landed_records(payloads), payloads), f"{out}/changes")
    history = H.overlay(clean, changes)
    write_history(changed_schemes(history, changes), f"{out}/history_built")
    return historical_load(filled, history, registry, target, run_ts, out, clear=False)


def fill_master(master_raw: DataFrame, lines: DataFrame, registry: DataFrame, run_date: dt.date, out: str) -> DataFrame:
    """Fill missing codes of the tracked list from the day's feed; writes ``master`` and the upkeep ``counts``."""
    filled = stage(master_fill_codes(master_scan(master_raw), isin_code_map(feed_scan(snapshot(lines, run_date)))))
    write_master(filled, f"{out}/master")
    write_table(master_upkeep_counts(master_raw, lines, registry, run_date), f"{out}/counts")
    return filled


def refresh_master(master_raw: DataFrame, lines: DataFrame, registry: DataFrame, run_date: dt.date, out: str) -> DataFrame:
    """Rebuild the master list from registered ISINs in the day's feed, sorted by name.

    Fails without writing when the registry is empty. Writes ``master`` (kept
    when the new list is empty), ``unmatched`` registry ISINs and the upkeep
    ``counts``, in which ``master_raw`` is the list before.
    """
    if registry.select("isin").isEmpty():
        raise ValueError("the fund registry is empty; refusing to rebuild the master list")
    refreshed = stage(rebuild_master(snapshot(lines, run_date), registry))
    write_master(refreshed.select("isin", "scheme_code", "scheme_name"), f"{out}/master")
    unmatched = write_table(registry_unmatched(registry, refreshed), f"{out}/unmatched")
    before = master_scan(master_raw)
    filled = master_fill_codes(before, isin_code_map(feed_scan(snapshot(lines, run_date))))
    write_table(master_stats(before, filled, refreshed, registry, unmatched), f"{out}/counts")
    return refreshed


def master_upkeep_counts(master_raw: DataFrame, lines: DataFrame, registry: DataFrame,
                         run_date: dt.date) -> DataFrame:
    """Counts of filling codes and rebuilding the list for one day."""
    before = master_scan(master_raw)
    feed_lines = snapshot(lines, run_date)
    after = master_fill_codes(before, isin_code_map(feed_scan(feed_lines)))
    refreshed = registered_lines(feed_lines, registry)
    return master_stats(before, after, refreshed, registry, registry_unmatched(registry, refreshed))


def generate_master(lines: DataFrame, keywords: list[str], run_date: dt.date, out: str) -> DataFrame:
    """Build the master list from name keywords in feed order and overwrite the stored list.

    An empty selection keeps the old list.
    """
    chosen = select_master_by_keywords(feed_scan(snapshot(lines, run_date)), keywords)
    write_master(chosen.select("isin", "scheme_code", "scheme_name"), f"{out}/master")
    return chosen
