"""Saved returns reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions import nan_to_null, normalize_code
from fundlake.session import newest_version

# Return periods of the report, in column order.
ABS_PERIODS = ["1d", "1m", "3m", "6m", "ytd", "1y", "2y", "3y", "5y", "10y", "inception"]
CAGR_PERIODS = ["1y", "2y", "3y", "5y", "10y", "inception"]

METRIC_COLUMNS = [f"abs_{p}" for p in ABS_PERIODS] + [f"cagr_{p}" for p in CAGR_PERIODS]
REPORT_COLUMNS = ["nav_date", "nav"] + METRIC_COLUMNS + ["isin", "scheme_name", "scheme_code"]

# CSV header of an exported report (22 columns), paired with the column names used inside Spark.
REPORT_CSV_HEADER = [
    ("Date", "nav_date"), ("NAV", "nav"),
    ("1D_Abs", "abs_1d"), ("1M_Abs", "abs_1m"), ("3M_Abs", "abs_3m"), ("6M_Abs", "abs_6m"),
    ("YTD_Abs", "abs_ytd"), ("1Y_Abs", "abs_1y"), ("1Y_CAGR", "cagr_1y"), ("2Y_Abs", "abs_2y"),
    ("2Y_CAGR", "cagr_2y"), ("3Y_Abs", "abs_3y"), ("3Y_CAGR", "cagr_3y"), ("5Y_Abs", "abs_5y"),
    ("5Y_CAGR", "cagr_5y"), ("10Y_Abs", "abs_10y"), ("10Y_CAGR", "cagr_10y"),
    ("Inception_Abs", "abs_inception"), ("Inception_CAGR", "cagr_inception"),
    ("ISIN", "isin"), ("Scheme Name", "scheme_name"), ("Scheme Code", "scheme_code"),
]


def latest_run(runs: DataFrame) -> DataFrame:
    """Rows of the newest archived run (greatest ``run_date``)."""
    newest = runs.agg(F.max("run_date").alias("newest_run"))
    return runs.join(newest, runs["run_date"] == newest["newest_run"], "left_semi")


def report_scan(runs: DataFrame, run_date=None) -> DataFrame:
    """One saved report, typed by column name.

    ``run_date`` picks the run (default: the newest). NaN values become null,
    absent metric columns count as null and scheme codes are normalised.
    """
    return typed_report(latest_run(runs) if run_date is None else runs.where(
        F.col("run_date") == F.lit(run_date).cast("date")))


def typed_report(chosen: DataFrame) -> DataFrame:
    """Report rows with clean codes, numbers that are not NaN, and every metric column."""
    cols = []
    for name in REPORT_COLUMNS:
        if name in ("nav",) or name in METRIC_COLUMNS:
            value = nan_to_null(F.col(name).cast("double")) if name in chosen.columns else F.lit(None).cast("double")
        elif name == "scheme_code":
            value = normalize_code(F.col(name))
        else:
            value = F.col(name)
        cols.append(value.alias(name))
    return chosen.select(*cols)


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the newest version of an exported report CSV, typed like ``report_scan``.

    Columns are found by header name, in any order. ``path`` may also be a plain CSV file or folder.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(newest_version(spark, path) or path)
    cols = {}
    for header, name in REPORT_CSV_HEADER:
        src = F.col(f"`{header}`") if header in raw.columns else F.lit(None).cast("string")
        if name == "nav_date":
            src = F.try_to_date(src, "yyyy-MM-dd")
        elif name in ("nav",) or name in METRIC_COLUMNS:
            src = src.try_cast("double")
        cols[name] = src.alias(name)
    return typed_report(raw.select(*[cols[name] for name in REPORT_COLUMNS]))
