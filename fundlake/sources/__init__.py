"""Readers: every source returns a typed DataFrame."""

from fundlake.sources.feed import FEED_FIELDS, feed_scan, read_feed_text, snapshot, split_fields
from fundlake.sources.history import history_scan, read_history_csv
from fundlake.sources.master import MASTER_CSV_HEADER, master_scan, read_master_csv
from fundlake.sources.registry import registry_isins, registry_keys
from fundlake.sources.report import (
    ABS_PERIODS,
    CAGR_PERIODS,
    METRIC_COLUMNS,
    REPORT_COLUMNS,
    REPORT_CSV_HEADER,
    latest_run,
    read_report_csv,
    report_scan,
)
from fundlake.sources.tables import TABLES, read_table, table_path

__all__ = [
    "ABS_PERIODS", "CAGR_PERIODS", "FEED_FIELDS", "MASTER_CSV_HEADER", "METRIC_COLUMNS",
    "REPORT_COLUMNS", "REPORT_CSV_HEADER", "TABLES", "feed_scan", "history_scan", "latest_run",
    "master_scan", "read_feed_text", "read_history_csv",
    "read_master_csv", "read_report_csv", "read_table", "registry_isins", "registry_keys",
    "report_scan", "snapshot", "split_fields", "table_path",
]
