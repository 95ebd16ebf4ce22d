"""The tracked-fund (master) list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions import master_code
from fundlake.session import newest_version

# CSV header of an exported master list, in file order.
MASTER_CSV_HEADER = ["ISIN", "Scheme Code", "Scheme Name"]


def master_scan(master: DataFrame) -> DataFrame:
    """Master rows with canonical codes; blank, ``nan`` and ``None`` codes become null."""
    return master.select("isin", master_code("scheme_code").alias("scheme_code"), "scheme_name")


def read_master_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the newest version of an exported master list by header; a missing code column counts as null.

    ``path`` may also be a plain CSV file or folder.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(newest_version(spark, path) or path)
    code = F.col("`Scheme Code`") if "Scheme Code" in raw.columns else F.lit(None).cast("string")
    return master_scan(raw.select(
        F.col("ISIN").alias("isin"), code.alias("scheme_code"), F.col("`Scheme Name`").alias("scheme_name"),
    ))
