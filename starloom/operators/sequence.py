"""Dense, gap-free numbering of rows in a global order, without a global window.

A window with ``orderBy`` and no ``partitionBy`` pulls every row into one
task. Instead, only the ordering keys are numbered: the distinct keys with
their number of copies are range-partitioned and sorted (a distributed sort
that samples its split points, so a hot key range is spread over many
tasks), each key gets its position inside its partition, and a tiny table of
per-partition totals, one row per partition, turns positions into global
starting numbers. The wide rows meet their starting number in one equi-join
on the keys; copies of a key take consecutive numbers. A copy's rank among
its key's copies is a running count chunked by input partition, so even a
key repeated across a third of the rows is ranked in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starloom.operators.ordered import running_count_within_key
from starloom.session import BROADCAST_ROWS, broadcast_upto, materialize

_LOW_BITS = (1 << 33) - 1
#: Lines that are counted together by ``number_lines``.
BLOCK = 1024


def key_starts(df: DataFrame, keys: Sequence[str], work_path: str, start: int = 0) -> DataFrame:
    """(keys..., _start, _copies): the first number of each distinct key when
    rows are numbered from ``start + 1`` in key order. Materialized under
    ``work_path`` so positions stay fixed however often it is read."""
    return _with_starts(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies")), keys, work_path, start)


def _with_starts(counts: DataFrame, keys: Sequence[str], work_path: str, start: int) -> DataFrame:
    """``counts`` (one row per key, with ``_copies``) with the key's first number as ``_start``."""
    placed = materialize(counts.orderBy(*keys).withColumn("_rid", F.monotonically_increasing_id()),
                         f"{work_path}/keys")
    placed = placed.withColumn("_part", F.shiftright("_rid", 33)).withColumn(
        "_pos", F.col("_rid").bitwiseAND(F.lit(_LOW_BITS)))
    sizes = placed.groupBy("_part").agg(F.sum("_copies").alias("_n"))
    # One row per partition: a bounded table, so one task may scan it.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    return placed.join(F.broadcast(offsets), "_part").select(
        *counts.columns,
        (F.lit(start) + F.col("_off") + F.coalesce(F.sum("_copies").over(inside), F.lit(0)) + 1).alias("_start"))


def _copy_ranks(tagged: DataFrame, repeated_keys: DataFrame, keys: Sequence[str], work_path: str) -> DataFrame:
    """(_tag, _copy) of the rows with a repeated key that aren't the first of it.

    The tag's high bits are the input partition: one chunk per partition. The rows must
    be read in the same order when evaluated again (as a file scan does), since the tag
    orders copies. Only keys and tags of the repeated keys are moved, and the ranks are
    stored: usually tiny, so they are broadcast.
    """
    narrow = tagged.select(*keys, "_tag").join(repeated_keys, list(keys))
    ranks = running_count_within_key(narrow, keys, "_tag", F.lit(True), "_copy", chunk=1 << 33)
    return materialize(ranks.where(F.col("_copy") > 1).select("_tag", "_copy"), f"{work_path}/copies")


def number_rows(df: DataFrame, keys: Sequence[str], work_path: str,
                start: int = 0, name: str = "seq") -> DataFrame:
    """Add ``name`` = start + 1, start + 2, ... following ``keys`` (non-NULL
    columns). Rows equal on the keys get consecutive numbers in an arbitrary
    order, so callers number by a key that is unique up to identical rows."""
    keys = list(keys)
    starts = key_starts(df, keys, work_path, start)
    tagged = df.withColumn("_tag", F.monotonically_increasing_id())
    repeated_keys = starts.where(F.col("_copies") > 1).select(*keys)
    ranks = _copy_ranks(tagged, repeated_keys, keys, work_path)
    # One row per key: as large as the input, so always a shuffle join, which
    # also spreads the wide rows over the shuffle partitions for what follows.
    out = tagged.join(starts.select(*keys, "_start").hint("merge"), keys).join(ranks, "_tag", "left")
    return out.withColumn(name, F.col("_start") + F.coalesce(F.col("_copy"), F.lit(1)) - 1).drop(
        "_start", "_copy", "_tag")


def number_lines(df: DataFrame, groups: Sequence[str], line: str, work_path: str, start: int = 0,
                 name: str = "seq", broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``number_rows`` by ``groups`` and then the whole number ``line``, for wide rows
    whose lines mostly follow each other, as those of a file do.

    Rows stay where they are read. Lines are counted in blocks, and a block is stored as
    the places where its numbers stop running along with its lines: after a gap or a
    repeated line. That table is far smaller than the rows and is broadcast; above
    ``broadcast_rows`` rows, Spark chooses the join.
    """
    groups = list(groups)
    block = F.floor(F.col(line) / F.lit(BLOCK)).cast("bigint")
    in_block = Window.partitionBy(*groups, "_block").orderBy(line)
    before = F.coalesce(F.sum("_copies").over(in_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    lines = df.groupBy(*groups, line).agg(F.count(F.lit(1)).alias("_copies")).withColumn("_block", block)
    lines = lines.withColumn("_shift", before - F.col(line)).withColumn("_last_shift", F.lag("_shift").over(in_block))
    step = F.when(~F.col("_shift").eqNullSafe(F.col("_last_shift")), F.struct(F.col(line).alias("line"), F.col("_shift").alias("shift")))
    blocks = _with_starts(lines.groupBy(*groups, "_block").agg(
        F.sum("_copies").alias("_copies"), F.array_sort(F.collect_list(step)).alias("_steps"),
        F.collect_list(F.when(F.col("_copies") > 1, F.col(line))).alias("_repeated")), [*groups, "_block"], work_path, start)
    blocks = materialize(blocks, f"{work_path}/blocks")

    tagged = df.withColumn("_tag", F.monotonically_increasing_id())
    repeated = blocks.select(*groups, F.explode("_repeated").alias(line))
    ranks = _copy_ranks(tagged, repeated, [*groups, line], work_path)
    out = tagged.withColumn("_block", block).join(
        broadcast_upto(blocks.drop("_copies", "_repeated"), broadcast_rows), [*groups, "_block"]).join(
        broadcast_upto(ranks, broadcast_rows), "_tag", "left")
    shift = F.element_at(F.filter("_steps", lambda s: s["line"] <= F.col(line)), -1)["shift"]
    out = out.withColumn(name, F.col("_start") + F.col(line) + shift + F.coalesce(F.col("_copy"), F.lit(1)) - 1).drop(
        "_start", "_copy", "_tag", "_block", "_steps")
    # Rows of few files or file parts would keep most cores idle in what follows
    cores = df.sparkSession.sparkContext.defaultParallelism
    parts = df.select(F.spark_partition_id().alias("part")).distinct().count()
    return out.repartition(cores, name) if 2 * parts < cores else out
