"""Ordered scans within a key that stay parallel when one key is huge.

``lag`` or a running total over ``Window.partitionBy(key).orderBy(seq)`` puts
every row of a key in one task; a key holding a third of the data then runs
on one core. Here the order column is cut into fixed-size chunks. Windows run
per (key, chunk), bounded by the chunk size, and a small table with one row
per (key, chunk) carries the state across chunk boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DEFAULT_CHUNK = 1 << 20


def _chunked(df: DataFrame, order: str, chunk: int) -> DataFrame:
    return df.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk)).cast("bigint"))


def lag_within_key(df: DataFrame, keys: Sequence[str], order: str, value: Column,
                   out: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``out`` = ``value`` of the previous row (by ``order``) of the same
    key, NULL for a key's first row. ``order`` must be unique within a key."""
    keys = list(keys)
    d = _chunked(df.withColumn("_v", value), order, chunk)
    inner = Window.partitionBy(*keys, "_chunk").orderBy(order)
    d = d.withColumn("_in_chunk", F.lag(F.struct(F.col("_v").alias("v")), 1).over(inner))
    # Last value of each (key, chunk), then the previous chunk's last value.
    tails = d.groupBy(*keys, "_chunk").agg(F.max_by(F.struct(F.col("_v").alias("v")), order).alias("_tail"))
    across = Window.partitionBy(*keys).orderBy("_chunk")
    carry = tails.select(*keys, "_chunk", F.lag("_tail", 1).over(across).alias("_carry"))
    d = d.join(carry, [*keys, "_chunk"], "left")
    prev = F.coalesce(F.col("_in_chunk"), F.col("_carry"))
    return d.withColumn(out, prev["v"]).drop("_v", "_in_chunk", "_carry", "_chunk")


def running_count_within_key(df: DataFrame, keys: Sequence[str], order: str, flag: Column,
                             out: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``out`` = number of rows of the key up to and including this one
    (by ``order``) where ``flag`` is true."""
    keys = list(keys)
    d = _chunked(df.withColumn("_f", F.when(flag, 1).otherwise(0)), order, chunk)
    inner = Window.partitionBy(*keys, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_local", F.sum("_f").over(inner))
    sizes = d.groupBy(*keys, "_chunk").agg(F.sum("_f").alias("_n"))
    across = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = sizes.select(*keys, "_chunk", F.coalesce(F.sum("_n").over(across), F.lit(0)).alias("_carry"))
    d = d.join(carry, [*keys, "_chunk"], "left")
    return d.withColumn(out, (F.col("_local") + F.col("_carry")).cast("bigint")).drop(
        "_f", "_local", "_carry", "_chunk")


def running_max_before(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str,
                       chunk: int = DEFAULT_CHUNK, initial: DataFrame | None = None) -> DataFrame:
    """Add ``out`` = greatest ``value`` among earlier rows (by ``order``) of
    the same key; NULL for a key's first row. ``initial`` (keys plus
    ``_carry_in``) supplies the maximum already seen before ``df``."""
    keys = list(keys)
    d = _chunked(df, order, chunk)
    inner = Window.partitionBy(*keys, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_local", F.max(value).over(inner))
    tops = d.groupBy(*keys, "_chunk").agg(F.max(value).alias("_top"))
    across = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = tops.select(*keys, "_chunk", F.max("_top").over(across).alias("_carry"))
    d = d.join(carry, [*keys, "_chunk"], "left")
    best = F.greatest(F.col("_local"), F.col("_carry"))
    if initial is not None:
        d = d.join(initial, keys, "left")
        best = F.greatest(best, F.col("_carry_in"))
        d = d.withColumn(out, best).drop("_carry_in")
    else:
        d = d.withColumn(out, best)
    return d.drop("_local", "_carry", "_chunk")
