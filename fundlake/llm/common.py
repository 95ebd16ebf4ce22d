"""Helpers shared by the corpus operators: tables in the shared folder, row numbers, text keys."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.session import work_dir

#: One word: a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"

# monotonically_increasing_id keeps a row's index within its partition below this bit.
_INDEX_BITS = 33


def saved(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """``df`` written as a Parquet table in the session's shared folder and read back.

    Cuts the lineage, so a lost executor costs no recomputation of earlier steps.
    """
    path = f"{work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def number_rows(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add a gapless 0-based ``name`` in the given order, without one task seeing all rows.

    Rows are range-partitioned and sorted; each gets its index in its partition plus the
    number of rows in earlier partitions. That offset table has one row per partition.
    """
    ordered = saved(df.orderBy(*order).withColumns(
        {"_part": F.spark_partition_id(), "_index": F.monotonically_increasing_id()}), "ordered")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ordered.groupBy("_part").count().select(
        "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    index = F.col("_index").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    return ordered.join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.col("_before") + index).alias(name))
