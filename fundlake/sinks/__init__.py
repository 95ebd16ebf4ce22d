"""Writers for histories, master lists, reports and relational tables.

Every sink writes with Spark's commit protocol, so a lost executor retries its
task. The master list and the latest report are written as new versions beside
the old ones, and readers take the newest complete version, so a failed write
leaves the old one readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions import format_iso_date
from fundlake.session import new_version, stage
from fundlake.sources.master import MASTER_CSV_HEADER
from fundlake.sources.report import REPORT_COLUMNS, REPORT_CSV_HEADER

# Rows that one JDBC statement sends.
JDBC_BATCH_ROWS = 10000

PRICE_SCHEMA = "isin string, nav_date date, nav double, created_at timestamp_ntz, updated_at timestamp_ntz"

# CSV writer options that keep values exactly: Spark trims white space on write by default.
CSV_EXACT = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_history(history: DataFrame, path: str, csv_path: str | None = None) -> None:
    """Write the clean history sorted by scheme and date, replacing any earlier write.

    Parquet output is range-partitioned on ``(scheme_code, nav_date)``, so even
    a very long series spreads over several files while the files stay in key
    order. ``csv_path`` also exports one ``Date,NAV`` CSV per scheme, from the written files.
    """
    cols = history.select("scheme_code", "nav_date", "nav")
    cols.orderBy("scheme_code", "nav_date").write.mode("overwrite").parquet(path)
    if csv_path:
        export_history_csv(history.sparkSession.read.parquet(path), csv_path)


def export_history_csv(history: DataFrame, path: str) -> None:
    """One ``Date,NAV`` CSV per scheme (folder ``scheme_code=<code>``), ISO dates, date order.

    Each scheme's rows go to one task; a clean scheme holds at most one row
    per calendar day, so that task stays small however large the table is.
    """
    export = (history.repartition("scheme_code").sortWithinPartitions("scheme_code", "nav_date")
              .select("scheme_code", format_iso_date("nav_date").alias("Date"),
                      F.col("nav").cast("string").alias("NAV")))
    (export.write.mode("overwrite").option("partitionOverwriteMode", "static").options(**CSV_EXACT)
     .partitionBy("scheme_code").csv(path))


def write_master(master: DataFrame, path: str) -> bool:
    """Replace the master list by a new CSV version; an empty list leaves the old one in place.

    ``read_master_csv`` reads the newest version. Returns whether anything was written.
    """
    names = dict(zip(["isin", "scheme_code", "scheme_name"], MASTER_CSV_HEADER))
    staged = stage(master.select(*[F.col(c).alias(h) for c, h in names.items()]))
    if staged.isEmpty():
        return False
    staged.write.options(**CSV_EXACT).csv(new_version(path))
    return True


def write_report(report: DataFrame, latest_path: str, archive_path: str, run_date) -> bool:
    """Write the report as a new CSV version under ``latest_path`` and into the archive's ``run_date`` partition.

    Only that partition of the Parquet archive is replaced (dynamic partition
    overwrite). An empty report writes nothing. Returns whether it wrote.
    """
    staged = stage(report.select(*REPORT_COLUMNS))
    if staged.isEmpty():
        return False
    header = [F.col(name).alias(h) for h, name in REPORT_CSV_HEADER]
    staged.select(*header).write.options(**CSV_EXACT).csv(new_version(latest_path))
    (staged.select(F.lit(run_date).cast("date").alias("run_date"), *REPORT_COLUMNS)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_date").parquet(archive_path))
    return True


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    return spark.read.parquet(archive_path).select("run_date", *REPORT_COLUMNS)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a whole new table to ``path`` (never the path being read) and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_price_months(spark: SparkSession, path: str) -> DataFrame:
    """The price table in the monthly folders under ``path``."""
    return spark.read.schema(f"{PRICE_SCHEMA}, month string").parquet(path)


def write_price_months(prices: DataFrame, path: str, whole: bool = False) -> None:
    """Write a price table with a folder for each month, replacing only the months that ``prices`` has rows of.

    ``whole`` replaces all months. Large months spread over several tasks, small ones share one.
    """
    rows = prices.withColumn("month", F.date_format("nav_date", "yyyy-MM"))
    (rows.hint("rebalance", F.col("month")).write.mode("overwrite").option("partitionOverwriteMode", "static" if whole else "dynamic")
     .partitionBy("month").parquet(path))


def jdbc_sink(df: DataFrame, url: str, table: str, properties: dict | None = None,
              batch_rows: int = JDBC_BATCH_ROWS, partitions: int | None = None) -> None:
    """Append rows to a relational table, ``batch_rows`` per statement and one commit per partition.

    Upserts are delivered as the new rows of a staging table; the database
    merges them into the target with its own statement afterwards, because
    Spark's JDBC writer has no upsert mode.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_rows))
    props.setdefault("isolationLevel", "READ_COMMITTED")
    out = df.repartition(partitions) if partitions else df
    out.write.mode("append").jdbc(url, table, properties=props)
