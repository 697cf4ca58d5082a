"""Last-write-wins (type 1) dimension merge with first-seen surrogate ids.

For the keys of a batch: the id is the key's stored id, else the lowest seq
carrying it; attributes come from the highest-seq record, NULLs included;
created_at is kept from the first insert. Only inserted or changed keys are
returned as changed, so replaying loaded data writes nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.plans.storage import LAST_SEQ
from starloom.session import timestamp_lit


@dataclass
class DimensionSpec:
    table: str
    id_col: str
    key_col: str
    key: Column
    attrs: dict[str, Column] = field(default_factory=dict)


def reduce_batch(rows: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One row per key of the batch: first and last seq and the attributes of
    the last record. The aggregation is partial (map-side), so a key that
    holds a large share of the rows costs one partial row per task."""
    names = list(spec.attrs)
    return (
        rows.select(spec.key.alias(spec.key_col), "seq", *[c.alias(n) for n, c in spec.attrs.items()])
        .groupBy(spec.key_col)
        .agg(
            F.min("seq").alias("_first_seq"),
            F.max("seq").alias("_batch_last_seq"),
            F.max_by(F.struct(*names), "seq").alias("_a"),
        )
    )


def merge(rows: DataFrame, spec: DimensionSpec, existing: DataFrame | None,
          load_ts: dt.datetime) -> DataFrame:
    """Merged rows for every key in ``rows`` with a boolean ``_changed``.

    ``existing`` is the current stored dimension with its ``_last_seq``.
    """
    names = list(spec.attrs)
    batch = reduce_batch(rows, spec)
    ts = timestamp_lit(load_ts)
    if existing is None:
        return batch.select(
            F.col("_first_seq").alias(spec.id_col),
            spec.key_col,
            *[F.col(f"_a.{n}").alias(n) for n in names],
            ts.alias("created_at"),
            F.col("_batch_last_seq").alias(LAST_SEQ),
            F.lit(True).alias("_changed"),
        )
    old = existing.join(batch.select(spec.key_col), spec.key_col, "left_semi").select(
        spec.key_col,
        F.col(spec.id_col).alias("_old_id"),
        F.col("created_at").alias("_old_created"),
        F.col(LAST_SEQ).alias("_old_last_seq"),
        F.struct(*names).alias("_o"),
    )
    j = batch.join(old, spec.key_col, "left")
    is_new = F.col("_old_id").isNull()
    newer = is_new | (F.col("_batch_last_seq") > F.col("_old_last_seq"))
    differs = ~F.col("_a").eqNullSafe(F.col("_o"))
    return j.select(
        F.coalesce("_old_id", "_first_seq").alias(spec.id_col),
        spec.key_col,
        *[F.when(newer, F.col(f"_a.{n}")).otherwise(F.col(f"_o.{n}")).alias(n) for n in names],
        F.coalesce(F.col("_old_created"), ts).alias("created_at"),
        F.when(newer, F.col("_batch_last_seq")).otherwise(F.col("_old_last_seq")).alias(LAST_SEQ),
        (is_new | (newer & differs)).alias("_changed"),
    )
