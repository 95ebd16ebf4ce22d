"""Small building blocks shared by operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.session import stage

# monotonically_increasing_id keeps the partition index above this bit.
_PARTITION_SHIFT = 33


# Types that fit a hash-aggregation buffer slot.
_FIXED_WIDTH = (T.NumericType, T.DateType, T.TimestampType, T.TimestampNTZType, T.BooleanType)


def _fixed(dtype: T.DataType) -> bool:
    return isinstance(dtype, _FIXED_WIDTH) and not isinstance(dtype, T.DecimalType)


def latest_by(df: DataFrame, keys: list[str], order: Column | list[Column],
              values: list[str]) -> DataFrame:
    """One row per key: the values of the row with the greatest ``order``.

    An aggregate with a map-side partial step, so repeated keys (even one hot
    key) are combined before the shuffle instead of being sorted in one task.
    When the order and the values are fixed-width, each value gets its own
    ``max_by`` so the aggregate stays a code-generated hash aggregate; the
    order must then be unique within a key (ties are identical copies).
    """
    order_col = F.struct(*order) if isinstance(order, list) else order
    types = df.select(order_col.alias("_o"), *[F.col(v) for v in values]).schema
    if all(_fixed(f.dataType) for f in types.fields):
        return df.groupBy(*keys).agg(*[F.max_by(v, order_col).alias(v) for v in values]).select(*keys, *values)
    packed = F.struct(*[F.col(v) for v in values])
    out = df.groupBy(*keys).agg(F.max_by(packed, order_col).alias("_w"))
    return out.select(*keys, *[F.col(f"_w.{v}").alias(v) for v in values])


def global_positions(df: DataFrame, order: list[Column | str], name: str = "pos") -> DataFrame:
    """Number all rows 1..n in ``order`` without moving them to one task.

    Rows are range-partitioned and sorted, each row gets its index inside its
    partition, and a table of per-partition counts (one row per partition, so
    its size is bounded by the partition count) turns that into a global
    offset. The sorted data is checkpointed once so both passes see the same
    rows in the same partitions.
    """
    tagged = stage(df.orderBy(*order)
                   .withColumn("_pid", F.spark_partition_id())
                   .withColumn("_mid", F.monotonically_increasing_id()))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _PARTITION_SHIFT)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    joined = tagged.join(F.broadcast(offsets), "_pid")
    pos = (F.coalesce(F.col("_off"), F.lit(0)) + local + 1).cast("int")
    return joined.select(pos.alias(name), *[c for c in df.columns])
