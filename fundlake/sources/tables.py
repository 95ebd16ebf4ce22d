"""Named Parquet tables in a table directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The project's tables and what each holds.
TABLES = {
    "nav_feed_lines": "daily snapshot files, one row per text line",
    "nav_history": "stored price histories, one row per landed record",
    "history_payloads": "landed history-service responses, one row per request",
    "scheme_master": "tracked-fund list",
    "fund_registry": "registered funds",
    "nav_published": "published price table",
    "fund_returns": "published returns table",
    "returns_report_runs": "archived returns reports by run date",
    "fund_holdings": "portfolio holdings",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one named table from ``root``; a missing table fails the job."""
    return spark.read.parquet(table_path(root, name))
