"""Key columns of the registry and of the published returns table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def registry_isins(registry: DataFrame) -> DataFrame:
    """Distinct registry ISINs, exactly as stored."""
    return registry.select("isin").where(F.col("isin").isNotNull()).distinct()


def registry_keys(registry: DataFrame, returns: DataFrame) -> DataFrame:
    """Distinct ``isin`` values of the registry and of the returns table, by source.

    A read failure propagates; an unreadable table never becomes an empty set.
    """
    reg = registry.select(F.lit("registry").alias("source"), "isin")
    ret = returns.select(F.lit("returns").alias("source"), "isin")
    return reg.unionByName(ret).distinct()
