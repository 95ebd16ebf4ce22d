"""A clean price history kept as a table that daily changes update in place of rewriting it.

Under the table's folder are

- ``base``: the whole history in buckets by scheme code, sorted by code and date;
- ``changes``: the rows that each later change added or revised;
- ``bounds``: a summary of every scheme after each change (first and last date and price, number of dates).

A change counts once its summary is complete, so a job that stops halfway leaves the table as it was. Every
version is written beside the ones before it.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.operators.common import latest_by
from fundlake.operators.history import KEY, MAX_GAP_DAYS, appendable_quotes, series_bounds, updated_bounds
from fundlake.session import newest_version
from fundlake.sinks import write_table

CHANGE = "scheme_code string, nav_date date, nav double, is_new boolean, version int"


def _name(version: int) -> str:
    return f"version-{version:08d}"


class HistoryTable:
    """The history table in the folder ``path``; ``write`` creates it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    @property
    def version(self) -> int:
        """The number of the last complete change; 0 before the first ``write``."""
        newest = newest_version(self.spark, f"{self.path}/bounds")
        return int(newest[-8:]) if newest else 0

    def _base(self) -> tuple[str, int, int]:
        """Folder, version and number of buckets of the newest base that counts."""
        folder = newest_version(self.spark, f"{self.path}/base", f"{_name(self.version)}-buckets-a")
        if not folder:
            raise ValueError(f"there is no history table in {self.path}")
        version, buckets = re.search(r"version-(\d+)-buckets-(\d+)$", folder).groups()
        return folder, int(version), int(buckets)

    def _table(self, folder: str, buckets: int) -> str:
        """The name of a base in the session's catalog, which tells Spark about its buckets."""
        name = f"price_history_{hashlib.sha256(folder.encode()).hexdigest()[:24]}"
        if not self.spark.catalog.tableExists(name):
            self.spark.sql(f"CREATE TABLE {name} (scheme_code STRING, nav_date DATE, nav DOUBLE) USING parquet "
                           f"CLUSTERED BY (scheme_code) SORTED BY (scheme_code, nav_date) INTO {buckets} BUCKETS LOCATION '{folder}'")
        return name

    def _write_base(self, history: DataFrame, version: int, buckets: int) -> DataFrame:
        folder = f"{self.path}/base/{_name(version)}-buckets-{buckets}"
        rows = history.select(*KEY, "nav").repartition(buckets, "scheme_code").sortWithinPartitions(*KEY)
        name = self._table(folder, buckets)
        rows.write.insertInto(name, overwrite=True)
        return self.spark.table(name)

    def write(self, history: DataFrame, buckets: int | None = None) -> HistoryTable:
        """Store a clean history, in place of any earlier one.

        Choose ``buckets`` so that each holds a few hundred megabytes; by default there is one for each shuffle partition.
        """
        version = self.version + 1
        base = self._write_base(history, version, buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions")))
        write_table(series_bounds(base), f"{self.path}/bounds/{_name(version)}")
        return self

    def bounds(self) -> DataFrame:
        """``series_bounds`` of the stored history, without reading it."""
        return self.spark.read.parquet(f"{self.path}/bounds/{_name(self.version)}")

    def read(self) -> DataFrame:
        """The stored history: the base with all later changes laid over it.

        Rows stay in their buckets, so that an aggregate by scheme needs no exchange of the history. Changes are laid over it by
        an aggregate, since a join by scheme and date would move both sides once the changes are too many to broadcast.
        """
        folder, since, buckets = self._base()
        base, version = self.spark.table(self._table(folder, buckets)), self.version
        if since == version:
            return base
        changes = self.spark.read.schema(CHANGE).parquet(f"{self.path}/changes").where(
            (F.col("version") > since) & (F.col("version") <= version))
        newest = latest_by(changes.repartition(buckets, "scheme_code"), KEY, F.col("version"), ["nav", "version"])
        # In this order, and grouped before, the union keeps the buckets of a base whose codes a later step filters.
        return latest_by(newest.unionByName(base.withColumn("version", F.lit(since))), KEY, F.col("version"), ["nav"])

    def _commit(self, changes: DataFrame) -> DataFrame:
        version = self.version + 1
        written = write_table(changes, f"{self.path}/changes/version={version}")
        write_table(updated_bounds(self.bounds(), written), f"{self.path}/bounds/{_name(version)}")
        return written

    def append(self, quotes: DataFrame, max_gap: int = MAX_GAP_DAYS) -> DataFrame:
        """Add each quote that is 1..max_gap days after its scheme's last date; returns the rows added.

        Only the summary is read, not the history.
        """
        return self._commit(appendable_quotes(self.bounds(), quotes, max_gap).withColumn("is_new", F.lit(True)))

    def merge(self, rows: DataFrame) -> DataFrame:
        """Put ``rows``, one per scheme and date, over the stored prices; returns those that changed something.

        The rows are written first, since they may be costly to find and the comparison reads them again if it is retried.
        """
        incoming = write_table(rows.select(*KEY, "nav"), f"{self.path}/incoming/{_name(self.version + 1)}")
        return self._commit(self._changed(incoming))

    def _changed(self, incoming: DataFrame) -> DataFrame:
        """The ``incoming`` rows that differ from the stored ones, compared within the buckets."""
        none, buckets = F.lit(None).cast("double"), self._base()[2]
        new = incoming.repartition(buckets, "scheme_code").groupBy(*KEY).agg(F.max("nav").alias("nav"))
        both = new.select("*", none.alias("_old"), F.lit(True).alias("_new")).unionByName(
            self.read().select(*KEY, none.alias("nav"), F.col("nav").alias("_old"), F.lit(False).alias("_new")))
        pairs = both.groupBy(*KEY).agg(F.max("nav").alias("nav"), F.max("_old").alias("_old"), F.max("_new").alias("_new"),
                                       F.min("_new").alias("is_new"))
        return pairs.where(F.col("_new") & (F.col("is_new") | (F.col("nav") != F.col("_old")))).select(*KEY, "nav", "is_new")

    def compact(self) -> HistoryTable:
        """Write base and changes together as a new base; what is read stays the same."""
        _, since, buckets = self._base()
        if since < self.version:
            self._write_base(self.read(), self.version, buckets)
        return self
