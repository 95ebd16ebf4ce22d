"""Runnable queries over a directory of the project's tables.

Every function takes ``(spark, root)``: ``root`` holds one Parquet table per
name (``nav_feed_lines.parquet``, ``nav_history.parquet``, ...). Run dates, run
times and keywords are parameters with the defaults below. Jobs that write
output use a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.operators import analytics as A
from fundlake.operators import constraints as C
from fundlake.operators import funds as FU
from fundlake.operators import history as H
from fundlake.operators import publish as P
from fundlake.operators import returns as R
from fundlake.operators import risk as K
from fundlake.operators import universe as U
from fundlake.operators.common import latest_by
from fundlake.plans import jobs as J
from fundlake.session import work_dir
from fundlake.sinks import export_history_csv, read_archive, write_history, write_master, write_report
from fundlake.sinks.history_table import HistoryTable
from fundlake.sources import (
    feed_scan as scan_feed,
    history_scan as scan_history,
    latest_run,
    master_scan as scan_master,
    payload_scan as scan_payloads,
    read_history_csv,
    read_master_csv,
    read_table,
    registry_keys as read_registry_keys,
    report_scan as scan_report,
    snapshot,
)

# The day that jobs run for unless told otherwise, and the daily schedule's time on it.
RUN_DATE = dt.date(2026, 12, 18)
RUN_TS = J.default_run_ts(RUN_DATE)

# Name keywords of the standard keyword-built tracked list.
TRACKED_KEYWORDS = ["liquid", "quant", "gilt"]

# Window that the published price table covers and is reconciled over.
RECONCILE_FROM = dt.date(2024, 7, 1)
RECONCILE_TO = dt.date(2026, 6, 30)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _day_feed(spark: SparkSession, root: str, run_date: dt.date) -> DataFrame:
    lines = _t(spark, root, "nav_feed_lines")
    return scan_feed(snapshot(lines, run_date))


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return J.clean_history(_t(spark, root, "nav_history"))


def _master(spark: SparkSession, root: str) -> DataFrame:
    return scan_master(_t(spark, root, "scheme_master"))


def _filled_master(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    return U.master_fill_codes(_master(spark, root), U.isin_code_map(_day_feed(spark, root, run_date)))


def _report(spark: SparkSession, root: str) -> DataFrame:
    return scan_report(_t(spark, root, "returns_report_runs"))


def _validated_latest_prices(spark: SparkSession, root: str) -> DataFrame:
    rows = latest_run(_t(spark, root, "returns_report_runs")).select("isin", "nav_date", "nav")
    return P.nav_validate(rows, _t(spark, root, "fund_registry"))


def _registered_returns(spark: SparkSession, root: str) -> DataFrame:
    return P.registry_filter(P.returns_project(_report(spark, root)), _t(spark, root, "fund_registry"))


def _routes(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    feed = _day_feed(spark, root, run_date)
    filled = U.master_fill_codes(_master(spark, root), U.isin_code_map(feed))
    return H.update_route(H.tracked_codes(filled), H.last_dates(history_scan(spark, root)), U.latest_quotes(feed), run_date)


# --- sources -----------------------------------------------------------------

def feed_scan(spark: SparkSession, root: str) -> DataFrame:
    """Quote lines of every snapshot as six text fields."""
    return scan_feed(_t(spark, root, "nav_feed_lines"))


def history_scan(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows with canonical codes, null prices dropped."""
    return scan_history(_t(spark, root, "nav_history"))


def payload_scan(spark: SparkSession, root: str) -> DataFrame:
    """One row per record of each landed response's first NAV group."""
    return scan_payloads(_t(spark, root, "history_payloads"))


def master_scan(spark: SparkSession, root: str) -> DataFrame:
    """The tracked-fund list with canonical codes."""
    return _master(spark, root)


def report_scan(spark: SparkSession, root: str) -> DataFrame:
    """The newest saved returns report, typed."""
    return _report(spark, root)


def registry_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key values of the registry and of the published returns table."""
    return read_registry_keys(_t(spark, root, "fund_registry"), _t(spark, root, "fund_returns"))


# --- feed and tracked list ------------------------------------------------

def keyword_filter(spark: SparkSession, root: str, keywords: Sequence[str] = TRACKED_KEYWORDS,
                   run_date: dt.date = RUN_DATE) -> DataFrame:
    """Day's feed lines matching the tracked keywords, excluded plans dropped."""
    return U.keyword_filter(_day_feed(spark, root, run_date), list(keywords)).select(
        "line_no", "scheme_code", "scheme_name", "isin_payout", "isin_reinvest")


def preferred_isin(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """One ISIN per line of the day's feed."""
    return U.preferred_isin(_day_feed(spark, root, run_date))


def isin_code_map(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """ISIN to scheme code from the day's feed; the last line wins."""
    return U.isin_code_map(_day_feed(spark, root, run_date))


def latest_quotes(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Each scheme's latest valid quote in the day's feed."""
    return U.latest_quotes(_day_feed(spark, root, run_date))


def feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quote-like feed lines that give no valid quote, with the reason."""
    return U.feed_rejects(_t(spark, root, "nav_feed_lines"))


def quote_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Feed quotes that contradict a stored price for the same scheme and date."""
    quotes = U.latest_quotes_by_day(scan_feed(_t(spark, root, "nav_feed_lines")))
    clean = _clean(spark, root).select("scheme_code", F.col("nav_date").alias("quote_date"),
                                       F.col("nav").alias("stored_nav"))
    return (quotes.join(clean, ["scheme_code", "quote_date"])
            .where(F.col("stored_nav") != F.col("nav"))
            .select("feed_date", "scheme_code", "quote_date", "stored_nav", F.col("nav").alias("quoted_nav")))


def master_fill_codes(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Tracked list with missing codes filled from the day's feed (also writes the list and its counts)."""
    return J.fill_master(_t(spark, root, "scheme_master"), _t(spark, root, "nav_feed_lines"),
                         _t(spark, root, "fund_registry"), run_date, work_dir(spark, "master_fill_codes"))


def master_code_conflicts(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Tracked rows whose code disagrees with the day's feed."""
    return U.master_code_conflicts(_master(spark, root), U.isin_code_map(_day_feed(spark, root, run_date)))


def master_sort(spark: SparkSession, root: str) -> DataFrame:
    """Tracked list numbered in name order."""
    return U.master_sort(_master(spark, root))


def generate_master(spark: SparkSession, root: str, keywords: Sequence[str] = TRACKED_KEYWORDS,
                    run_date: dt.date = RUN_DATE) -> DataFrame:
    """Keyword-built tracked list in feed order (also overwrites the stored list)."""
    return J.generate_master(_t(spark, root, "nav_feed_lines"), list(keywords), run_date,
                             work_dir(spark, "generate_master"))


def refresh_master(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Tracked list rebuilt from registered ISINs of the day's feed."""
    return J.refresh_master(_t(spark, root, "scheme_master"), _t(spark, root, "nav_feed_lines"),
                            _t(spark, root, "fund_registry"), run_date, work_dir(spark, "refresh_master"))


def registry_unmatched(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Registry ISINs that found no line in the rebuilt list."""
    registry = _t(spark, root, "fund_registry")
    lines = snapshot(_t(spark, root, "nav_feed_lines"), run_date)
    return U.registry_unmatched(registry, U.registered_lines(lines, registry))


def master_stats(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Counts of the tracked-list upkeep."""
    return J.master_upkeep_counts(_t(spark, root, "scheme_master"), _t(spark, root, "nav_feed_lines"),
                                  _t(spark, root, "fund_registry"), run_date)


# --- histories -----------------------------------------------------------

def history_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One stored price per scheme and date, the last to arrive."""
    return _clean(spark, root)


def series_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First and last date and price, and row count, per scheme."""
    return H.series_bounds(_clean(spark, root))


def history_sort(spark: SparkSession, root: str) -> DataFrame:
    """Clean history with each row's position within its scheme."""
    return H.history_sort(_clean(spark, root))


def history_clean(spark: SparkSession, root: str) -> DataFrame:
    """Typed landed records."""
    return H.history_clean(scan_payloads(_t(spark, root, "history_payloads")))


def payload_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Landed responses and records that give no price, with the reason."""
    return H.payload_rejects(_t(spark, root, "history_payloads"))


def history_union(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows and landed records stacked with their precedence."""
    landed = H.history_clean(scan_payloads(_t(spark, root, "history_payloads")))
    return H.history_union(scan_history(_t(spark, root, "nav_history")), landed)


def backfill_merge(spark: SparkSession, root: str) -> DataFrame:
    """Whole history after merging every landed record."""
    landed = H.history_clean(scan_payloads(_t(spark, root, "history_payloads")))
    return H.backfill_merge(_clean(spark, root), landed)


def snapshot_append(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Whole history after appending the day's fresh quotes."""
    return H.snapshot_append(_clean(spark, root), U.latest_quotes(_day_feed(spark, root, run_date)),
                             bounds=H.last_dates(history_scan(spark, root)))


def update_route(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Route of every tracked scheme for the day."""
    return _routes(spark, root, run_date)


def backfill_windows(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """History requests to make for the day's fetch routes."""
    return H.backfill_windows(_routes(spark, root, run_date))


def missing_payload_windows(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Request windows with no usable landed response."""
    return H.missing_payload_windows(H.backfill_windows(_routes(spark, root, run_date)), _t(spark, root, "history_payloads"))


def history_update(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Whole history after the day's routed update."""
    res = J.history_update(_t(spark, root, "scheme_master"), _t(spark, root, "nav_feed_lines"),
                           _t(spark, root, "nav_history"), _t(spark, root, "history_payloads"),
                           run_date, work_dir(spark, "history_update"))
    return res.history


def daily_replay(spark: SparkSession, root: str) -> DataFrame:
    """History after replaying every feed day in order."""
    return J.daily_replay(_t(spark, root, "scheme_master"), _t(spark, root, "nav_feed_lines"),
                          _t(spark, root, "nav_history"), _t(spark, root, "history_payloads"),
                          work_dir(spark, "daily_replay"))


def history_sink(spark: SparkSession, root: str) -> DataFrame:
    """Clean history written sorted (with per-scheme CSV export) and read back with positions."""
    out = work_dir(spark, "history_sink")
    write_history(_clean(spark, root), f"{out}/history", f"{out}/csv")
    return H.history_sort(spark.read.parquet(f"{out}/history"))


def history_compaction(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """History kept as a table, after the day's fresh quotes, then every landed record, then compaction."""
    table = HistoryTable(spark, work_dir(spark, "history_table")).write(_clean(spark, root))
    table.append(U.latest_quotes(_day_feed(spark, root, run_date)))
    landed = H.history_clean(scan_payloads(_t(spark, root, "history_payloads")))
    table.merge(latest_by(landed, H.KEY, H.landed_precedence(), ["nav"]))
    return table.compact().read()


def history_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Clean history exported as per-scheme Date,NAV CSV files and read back by file."""
    out = work_dir(spark, "history_csv")
    export_history_csv(_clean(spark, root), f"{out}/csv")
    return read_history_csv(spark, f"{out}/csv").select("scheme_code", "nav_date", "nav")


# --- returns -------------------------------------------------------------

def period_targets(spark: SparkSession, root: str) -> DataFrame:
    """Eleven look-back dates per scheme."""
    return R.period_targets(_clean(spark, root))


def trailing_returns(spark: SparkSession, root: str) -> DataFrame:
    """Absolute trailing returns with anchors."""
    return R.trailing_returns(_clean(spark, root))


def ytd_return(spark: SparkSession, root: str) -> DataFrame:
    """Year-to-date return per scheme."""
    return R.ytd_return(_clean(spark, root))


def trailing_cagr(spark: SparkSession, root: str) -> DataFrame:
    """Annualised trailing returns."""
    return R.trailing_cagr(_clean(spark, root))


def inception_return(spark: SparkSession, root: str) -> DataFrame:
    """Return since each scheme's first stored price."""
    return R.inception_return(_clean(spark, root))


def table_returns_report(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """The daily run's returns report over a history kept as a bucketed table that takes the day's changes."""
    table = HistoryTable(spark, work_dir(spark, "history_table")).write(_clean(spark, root))
    return J.update_history_table(table, _t(spark, root, "scheme_master"), _t(spark, root, "nav_feed_lines"),
                                  _t(spark, root, "history_payloads"), run_date, work_dir(spark, "table_returns_report"))


def returns_report(spark: SparkSession, root: str) -> DataFrame:
    """Wide returns report of every tracked fund."""
    return R.returns_report(_master(spark, root), _clean(spark, root))


def rolling_returns_1y(spark: SparkSession, root: str) -> DataFrame:
    """One-year return as of every stored date."""
    return R.rolling_returns_1y(_clean(spark, root))


def month_end_nav(spark: SparkSession, root: str) -> DataFrame:
    """Each scheme's as-of price at every month end of its life."""
    return R.month_end_nav(_clean(spark, root))


def report_sink(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """The archive after writing today's report into its run-date partition."""
    out = work_dir(spark, "report_sink")
    archive = f"{out}/archive"
    runs = _t(spark, root, "returns_report_runs")
    runs.write.mode("overwrite").partitionBy("run_date").parquet(archive)
    report = R.returns_report(_master(spark, root), _clean(spark, root))
    write_report(report, f"{out}/latest", archive, run_date)
    return read_archive(spark, archive)


# --- publishing ----------------------------------------------------------

def report_latest_nav(spark: SparkSession, root: str) -> DataFrame:
    """Latest price of each newest-report row."""
    return P.report_latest_nav(latest_run(_t(spark, root, "returns_report_runs")))


def nav_validate(spark: SparkSession, root: str) -> DataFrame:
    """Newest report's prices labelled accepted or with the failed rule."""
    return _validated_latest_prices(spark, root)


def nav_import_stats(spark: SparkSession, root: str) -> DataFrame:
    """Counts of a price import of the newest report."""
    return P.nav_import_stats(_validated_latest_prices(spark, root))


def nav_upsert(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Published price table after upserting the newest report's prices."""
    return P.nav_upsert(_t(spark, root, "nav_published"), _validated_latest_prices(spark, root),
                        run_ts)


def nav_full_refresh(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Published price table replaced by the newest report's accepted prices."""
    return P.nav_full_refresh(_t(spark, root, "nav_published"), _validated_latest_prices(spark, root),
                              run_ts)


def returns_project(spark: SparkSession, root: str) -> DataFrame:
    """Newest report's metrics as published return columns."""
    return P.returns_project(_report(spark, root))


def registry_filter(spark: SparkSession, root: str) -> DataFrame:
    """Projected returns of registered ISINs."""
    return _registered_returns(spark, root)


def upsert_classify(spark: SparkSession, root: str) -> DataFrame:
    """Insert or update label of each registered incoming returns row."""
    return P.upsert_classify(_registered_returns(spark, root), _t(spark, root, "fund_returns"))


def returns_upsert(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Published returns table after upserting the newest report."""
    return P.returns_upsert(_t(spark, root, "fund_returns"), _registered_returns(spark, root),
                            run_ts)


def returns_replace(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Published returns table with the incoming ISINs replaced."""
    return P.returns_replace(_t(spark, root, "fund_returns"), _registered_returns(spark, root),
                             run_ts)


def returns_import_stats(spark: SparkSession, root: str) -> DataFrame:
    """Counts of a returns import of the newest report."""
    return P.returns_import_stats(_report(spark, root), _t(spark, root, "fund_registry"),
                                  _t(spark, root, "fund_returns"))


def history_attach_isin(spark: SparkSession, root: str) -> DataFrame:
    """Stored prices with the ISINs of the tracked list."""
    return P.history_attach_isin(_master(spark, root), _clean(spark, root))


def publish_reconcile(spark: SparkSession, root: str, from_date: dt.date = RECONCILE_FROM,
                      to_date: dt.date = RECONCILE_TO) -> DataFrame:
    """Published prices missing, extra or different against stored histories."""
    attached = P.history_attach_isin(_master(spark, root), _clean(spark, root))
    return P.publish_reconcile(_t(spark, root, "nav_published"), attached, _t(spark, root, "fund_registry"),
                               from_date, to_date)


def daily_update(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """The daily run's returns report."""
    res = J.daily_update(_t(spark, root, "scheme_master"), _t(spark, root, "nav_feed_lines"),
                         _t(spark, root, "nav_history"), _t(spark, root, "history_payloads"),
                         run_date, work_dir(spark, "daily_update"))
    return res.report


def daily_publish(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Counts of publishing the newest report."""
    return J.daily_publish(_t(spark, root, "returns_report_runs"), _t(spark, root, "fund_registry"),
                           _t(spark, root, "nav_published"), _t(spark, root, "fund_returns"),
                           run_ts, work_dir(spark, "daily_publish"))


def historical_load(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS, clear: bool = False) -> DataFrame:
    """Price table after loading every stored price of every tracked fund."""
    return J.historical_load(_master(spark, root), _clean(spark, root), _t(spark, root, "fund_registry"),
                             _t(spark, root, "nav_published"), run_ts,
                             work_dir(spark, "historical_load"), clear=clear)


def historical_setup(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE,
                     run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Price table after first-time setup from landed responses."""
    return J.historical_setup(_t(spark, root, "scheme_master"), _t(spark, root, "nav_feed_lines"),
                              _t(spark, root, "nav_history"), _t(spark, root, "history_payloads"),
                              _t(spark, root, "fund_registry"), _t(spark, root, "nav_published"),
                              run_date, run_ts, work_dir(spark, "historical_setup"))


def master_sink(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """The filled master list written as CSV and read back."""
    out = work_dir(spark, "master_sink")
    path = f"{out}/master"
    wrote = write_master(_filled_master(spark, root, run_date), path)
    if not wrote:
        return _master(spark, root)
    return read_master_csv(spark, path)


def daily_sync(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE,
               run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Published returns after the scheduled run: daily update, then publishing from the saved report."""
    tables = ["scheme_master", "nav_feed_lines", "nav_history", "history_payloads", "fund_registry", "nav_published",
              "fund_returns"]
    return J.daily_sync(*[_t(spark, root, name) for name in tables], run_date, run_ts, work_dir(spark, "daily_sync"))


# --- rule checks ---------------------------------------------------------

def nav_constraint_check(spark: SparkSession, root: str) -> DataFrame:
    """Rule violations of the published price table."""
    return C.nav_constraint_check(_t(spark, root, "nav_published"), _t(spark, root, "fund_registry"))


def returns_constraint_check(spark: SparkSession, root: str) -> DataFrame:
    """Rule violations of the published returns table."""
    return C.returns_constraint_check(_t(spark, root, "fund_returns"), _t(spark, root, "fund_registry"))


def registry_constraint_check(spark: SparkSession, root: str) -> DataFrame:
    """Rule violations of the registry."""
    return C.registry_constraint_check(_t(spark, root, "fund_registry"))


def holdings_constraint_check(spark: SparkSession, root: str) -> DataFrame:
    """Rule violations of the holdings table."""
    return C.holdings_constraint_check(_t(spark, root, "fund_holdings"), _t(spark, root, "fund_registry"))


# --- analytics -----------------------------------------------------------

def return_quantiles_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of one-year returns per fund type."""
    report = R.returns_report(_master(spark, root), _clean(spark, root))
    return A.return_quantiles_by_type(report, _t(spark, root, "fund_registry"))


def priced_schemes_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of priced schemes per day."""
    return A.priced_schemes_per_day(history_scan(spark, root))


def fund_type_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Predicted fund types of all feed schemes without a registered ISIN."""
    return A.fund_type_classifier(feed_scan(spark, root), _t(spark, root, "fund_registry"))


def returns_by_fund_house(spark: SparkSession, root: str) -> DataFrame:
    """Count, median and spread of one- and three-year returns per fund house."""
    return FU.returns_by_fund_house(returns_report(spark, root), _t(spark, root, "fund_registry"))


def peer_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Every tracked fund's rank by return within its category."""
    return FU.peer_ranking(returns_report(spark, root), _t(spark, root, "fund_registry"))


def holdings_sector_weights(spark: SparkSession, root: str) -> DataFrame:
    """Every fund's portfolio weight by sector, from valid holdings."""
    return FU.holdings_sector_weights(_t(spark, root, "fund_holdings"), _t(spark, root, "fund_registry"))


def fund_factsheet(spark: SparkSession, root: str) -> DataFrame:
    """Facts, returns, risk, rank and largest holdings of every tracked, registered fund."""
    return FU.fund_factsheet(returns_report(spark, root), _t(spark, root, "fund_registry"),
                             _t(spark, root, "fund_holdings"), risk_report(spark, root))


def risk_report(spark: SparkSession, root: str) -> DataFrame:
    """Volatility and worst fall of every tracked scheme."""
    return K.risk_report(_clean(spark, root), H.tracked_codes(_master(spark, root)))


def sip_returns(spark: SparkSession, root: str) -> DataFrame:
    """Annualised return of monthly instalments into every tracked scheme."""
    return K.sip_returns(_clean(spark, root), H.tracked_codes(_master(spark, root)))


def history_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Date ranges missing inside tracked schemes' histories."""
    return H.history_gaps(_clean(spark, root), H.tracked_codes(_master(spark, root)))


def stale_schemes(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE,
                  max_age: int = H.MAX_GAP_DAYS) -> DataFrame:
    """Tracked schemes without a recent stored price, with their route."""
    return H.stale_schemes(_routes(spark, root, run_date), run_date, max_age)
