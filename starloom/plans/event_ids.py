"""The ids of stored events, looked up at a cost that stays flat as the star grows.

Every few batches the ids of the new facts go into a run: a folder with the ids in
buckets by hash, each of about the same size however long the run is. As soon as there
are enough runs of one level they are merged into one of the next, so a handful of runs
hold all ids and each id is rewritten only a few times. A batch reads the buckets that
its own ids fall into, and the facts of the last few batches, which no run holds yet.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starloom.plans import storage
from starloom.plans.storage import Warehouse

#: Ids in a bucket, about.
BUCKET_ROWS = 100_000

RUN_DDL = "low int, high int, level int, buckets int"


def _bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("event_id"), F.lit(buckets)).cast("int")


def _path(warehouse: Warehouse, run: Row) -> str:
    return f"{warehouse.root}/_event_ids/low={run.low}/high={run.high}"


def _read(warehouse: Warehouse, run: Row) -> DataFrame:
    return warehouse.spark.read.schema("event_id string, bucket int").parquet(_path(warehouse, run))


def id_runs(warehouse: Warehouse, below: int | None = None) -> list[Row]:
    """The longest runs that together hold the batches from the first one on, without
    any from ``below`` on. Each goes from batch ``low`` to ``high``."""
    known = warehouse.small_table("_id_runs", RUN_DDL)
    chosen, at = [], 0
    while True:
        nxt = [r for r in known if r.low == at + 1 and (below is None or r.high < below)]
        if not nxt:
            return chosen
        chosen.append(max(nxt, key=lambda r: r.high))
        at = chosen[-1].high


def _store_run(warehouse: Warehouse, ids: DataFrame, low: int, high: int, level: int) -> None:
    buckets = max(1, -(-ids.count() // BUCKET_ROWS))
    run = Row("low", "high", "level", "buckets")(low, high, level, buckets)
    (ids.withColumn("bucket", _bucket(buckets)).repartition("bucket").sortWithinPartitions("bucket", "event_id")
     .write.mode("overwrite").partitionBy("bucket").parquet(_path(warehouse, run)))
    # A run counts from here on; one that stopped midway is written again
    warehouse.add_to_small_table("_id_runs", RUN_DDL, run)


def extend_id_runs(warehouse: Warehouse) -> None:
    """Put the ids of finished batches into a run once there are enough of them."""
    runs = id_runs(warehouse)
    after = runs[-1].high if runs else 0
    waiting = [b.batch_id for b in warehouse.batches() if b.batch_id > after]
    if len(waiting) < storage.COMPACT_EVERY:
        return
    _store_run(warehouse, warehouse.stored("fact_sales", after=after).select("event_id"), after + 1, waiting[-1], 0)
    while True:
        runs = id_runs(warehouse)
        same = [r for r in runs if r.level == runs[-1].level]
        if len(same) < storage.COMPACT_EVERY:
            return
        ids = reduce(DataFrame.unionAll, [_read(warehouse, r).select("event_id") for r in same])
        _store_run(warehouse, ids, same[0].low, same[-1].high, same[0].level + 1)


def stored_ids(warehouse: Warehouse, events: DataFrame, below: int) -> DataFrame:
    """Ids (event_id) that batches before ``below`` stored, among them every one that
    ``events`` has too. Only the buckets of the ids in ``events`` are read."""
    runs = id_runs(warehouse, below)
    found = warehouse.stored("fact_sales", upto=below - 1, after=runs[-1].high if runs else None).select("event_id")
    if runs:
        # A list of bucket numbers for each run, never longer than the run has buckets
        touched = events.agg(*[F.collect_set(_bucket(r.buckets)).alias(str(r.low)) for r in runs]).first()
        for run, buckets in zip(runs, touched):
            found = found.unionAll(_read(warehouse, run).where(F.col("bucket").isin(buckets)).select("event_id"))
    return found
