"""Stored price histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.functions import normalize_code

HISTORY_CSV_SCHEMA = T.StructType([
    T.StructField("Date", T.StringType()),
    T.StructField("NAV", T.StringType()),
])


def history_scan(nav_history: DataFrame) -> DataFrame:
    """Stored rows with canonical scheme codes; rows without a price are dropped.

    No deduplication: the same scheme may appear under two spellings of its
    code, which normalise to one.
    """
    return (nav_history
            .where(F.col("nav").isNotNull())
            .select(normalize_code("scheme_code").alias("scheme_code"), "nav_date", "nav", "row_seq"))


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read exported per-scheme ``Date,NAV`` CSV files into the stored-row layout.

    The scheme code comes from the ``scheme_code=<code>`` folder (or a
    ``<code>.csv`` file name). NAVs are read as any finite number, since
    exports may print large or small values in exponent form; rows without a
    date or a number are dropped.
    """
    from fundlake.functions import finite_or_null, parse_iso_date

    raw = (spark.read.schema(HISTORY_CSV_SCHEMA).option("header", True)
           .option("recursiveFileLookup", True).csv(path)
           .select("Date", "NAV", F.col("_metadata.file_path").alias("file_path")))
    code = F.coalesce(
        F.nullif(F.regexp_extract("file_path", r"scheme_code=([^/]+)/", 1), F.lit("")),
        F.regexp_extract("file_path", r"([^/]+)\.csv$", 1),
    )
    return (raw.select(normalize_code(code).alias("scheme_code"),
                       parse_iso_date("Date").alias("nav_date"),
                       finite_or_null(F.col("NAV").try_cast("double")).alias("nav"),
                       F.monotonically_increasing_id().alias("row_seq"))
            .where(F.col("nav_date").isNotNull() & F.col("nav").isNotNull()))
