"""Loading one batch of staged sale records into the star.

Order of work for batch N (every write goes to ``batch_id=N`` partitions, so
a rerun of N replaces its own output and nothing else):

1. materialize the staged batch once; it feeds the quarantine, six
   dimensions and the fact;
2. all-or-nothing mode stops here when any record is invalid;
3. quarantine the invalid records;
4. merge customer, seller, store, supplier and date side by side; once supplier
   ids are there they are joined onto the records, so that product keys can be
   hashed, and product is merged;
5. swap natural keys for ids, pick the first record of each new event id and
   append the facts, after all dimensions;
6. commit the batch, remove its work folder and, every few batches, add to the
   index of stored event ids that step 5 reads.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.facts import first_per_event, new_events
from starloom.operators.records import DATES, TYPED
from starloom.operators.scd1 import DimensionSpec, merge
from starloom.plans import dimensions
from starloom.plans.event_ids import extend_id_runs, stored_ids
from starloom.plans.storage import BatchInfo, Warehouse
from starloom.session import (
    BROADCAST_ROWS,
    broadcast_upto,
    in_parallel,
    materialize,
    new_run_dir,
    remove_run_dir,
    timestamp_lit,
)

DEFAULT_LOAD_TS = dt.datetime(2024, 3, 20, 0, 0, 0)

FACT_SOURCE_COLUMNS = [
    "seq", "event_id", "source_file", TYPED["id"], TYPED["sale_quantity"],
    TYPED["sale_total_price"], "customer_email", "seller_id", "store_id",
    "_product", "supplier_id", "date_id",
]


class BatchRejected(Exception):
    """Raised by an all-or-nothing load when the batch holds invalid records.

    ``report`` lists them (seq, source_file, line_no, event_id, reason); no
    star table was changed.
    """

    def __init__(self, report: DataFrame, bad_rows: int):
        super().__init__(f"batch rejected: {bad_rows} invalid record(s)")
        self.report = report
        self.bad_rows = bad_rows


class OutOfOrder(Exception):
    """Raised when a batch holds a seq that is not above all earlier batches'.

    Ids and facts go by the first record and attributes by the last one, so an
    older record that comes later would silently give another star.
    """


@dataclass
class LoadResult:
    warehouse: Warehouse
    batch_id: int
    load_ts: dt.datetime


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def last_loaded(earlier: list[BatchInfo], batch_id: int, low_seq: int | None) -> int:
    """The highest seq of the earlier batches; ``OutOfOrder`` if this batch begins below it."""
    done = max([b.max_seq or 0 for b in earlier], default=0)
    if low_seq is not None and low_seq <= done:
        raise OutOfOrder(f"batch {batch_id} begins at seq {low_seq}, but seq {done} is loaded already")
    return done


def _quarantine_rows(staged: DataFrame, *more: F.Column) -> DataFrame:
    return staged.where(~F.col("is_valid")).select(
        "seq", "source_file", "line_no", "event_id", F.col("reject_reason").alias("reason"), *more
    )


def _id_map(merged: DataFrame, key: str, id_col: str, few: bool = False) -> DataFrame:
    """Key-to-id lookup of a materialized merge. Records are far wider than it, so it
    is broadcast while it has a bounded number of rows; a larger one is joined by
    shuffle. ``few`` says that it is known to have few enough."""
    ids = merged.select(key, id_col)
    return F.broadcast(ids) if few else broadcast_upto(ids)


def keyed_rows(valid: DataFrame, suppliers: DataFrame, few: bool = False) -> DataFrame:
    """Valid staged rows with their supplier's id and the product key that
    includes it (supplier ids are resolved before product keys are hashed)."""
    keyed = valid.join(_id_map(suppliers, "supplier_key", "supplier_id", few), "supplier_key")
    return keyed.withColumn("product_key", dimensions.product().key)


def load_batch(warehouse: Warehouse, staged: DataFrame, batch_id: int | None = None,
               load_ts: dt.datetime | None = None, all_or_nothing: bool = False,
               on_table_written=None, materialized: bool = False) -> LoadResult:
    """Load staged records (see ``operators.records.stage``) as one batch.

    ``materialized`` says ``staged`` is already read from stored files, so
    it is not written again. Every seq must be above those of earlier batches
    (``OutOfOrder``); a batch that is run again may repeat its own.

    ``load_ts`` is the created_at of rows this batch inserts; when omitted it
    is the time of the batch's first attempt.
    ``on_table_written(table)`` is called after each table write; it lets a
    caller stop a load at a chosen point to exercise recovery.
    """
    history = warehouse.batches()
    if batch_id is None:
        batch_id = (history[-1].batch_id if history else 0) + 1
    earlier = [b for b in history if b.batch_id < batch_id]
    if load_ts is None:
        # The first attempt's time is recorded, so a rerun keeps created_at.
        load_ts = warehouse.batch_load_ts(batch_id, _now())

    run = new_run_dir(warehouse.spark, "batch")

    def work(name: str) -> str:
        return f"{run}/{name}"

    notify = on_table_written or (lambda table: None)

    if not materialized:
        # The text of typed cells and dates isn't read again
        staged = materialize(staged.drop(*TYPED, *DATES), work("staged"))
    if all_or_nothing:
        bad = _quarantine_rows(staged)
        n_bad = bad.count()
        if n_bad:
            raise BatchRejected(bad, n_bad)

    valid = staged.where("is_valid")
    event = F.when(F.col("is_valid"), F.col("event_id"))
    low_seq, high_seq, low_event, high_event, n_rows = staged.agg(
        F.min("seq"), F.max("seq"), F.min(event), F.max(event), F.count(F.lit(1))).first()
    few = n_rows <= BROADCAST_ROWS
    done_seq = last_loaded(earlier, batch_id, low_seq)

    def existing(table: str) -> DataFrame | None:
        if not earlier:
            return None
        return warehouse.current(table, below=batch_id, keep_internal=True)

    def quarantine():
        message = F.col("message") if "message" in staged.columns else F.lit(None).cast("string").alias("message")
        warehouse.write("quarantine", _quarantine_rows(staged, message), batch_id)
        notify("quarantine")

    def merged_rows(rows: DataFrame, spec: DimensionSpec) -> DataFrame:
        return materialize(merge(rows, spec, existing(spec.table), load_ts), work(spec.table))

    def store(table: str, m: DataFrame) -> dict[str, DataFrame]:
        warehouse.write(table, m.where("_changed"), batch_id)
        notify(table)
        return {table: m}

    def dimension(rows: DataFrame, make) -> dict[str, DataFrame]:
        spec = make()
        return store(spec.table, merged_rows(rows, spec))

    def supplier_and_product() -> dict[str, DataFrame]:
        sup = merged_rows(valid, dimensions.supplier())
        # Recomputed by each reader rather than stored: a join of the stored
        # staged rows with the stored supplier map, pruned to what each needs.
        both = in_parallel([lambda: store("dim_supplier", sup),
                            lambda: dimension(keyed_rows(valid, sup, few), dimensions.product)])
        return both[0] | both[1]

    merged: dict[str, DataFrame] = {}
    for made in in_parallel([supplier_and_product, quarantine] + [
            lambda make=make: dimension(valid, make)
            for make in dimensions.INDEPENDENT if make is not dimensions.supplier]):
        merged |= made or {}
    keyed = keyed_rows(valid, merged["dim_supplier"], few)

    # Ids take the place of long keys before the rows are grouped by event. Customers
    # and products are many, so their keys are swapped last, for the new facts only.
    for table, key_col, id_col in [("dim_seller", "seller_email", "seller_id"), ("dim_store", "store_key", "store_id")]:
        keyed = keyed.join(_id_map(merged[table], key_col, id_col, few), key_col)
    dates = _id_map(merged["dim_date"].withColumnRenamed("full_date", DATES["sale_date"]), DATES["sale_date"], "date_id", few)
    # The key's digits as bytes take half the room
    keyed = keyed.join(dates, DATES["sale_date"]).withColumn("_product", F.unhex("product_key"))
    first = first_per_event(keyed, FACT_SOURCE_COLUMNS)
    stored = stored_ids(warehouse, valid, batch_id) if earlier else None
    fresh = new_events(first, stored, low_event, high_event)
    products = merged["dim_product"].select(F.unhex("product_key").alias("_product"), "product_id")
    fresh = fresh.join(_id_map(merged["dim_customer"], "customer_email", "customer_id", few), "customer_email").join(
        _id_map(products, "_product", "product_id", few), "_product")
    fact = fresh.select(
        F.col("seq").alias("fact_id"), "event_id", "source_file",
        F.col(TYPED["id"]).alias("source_row_id"), "customer_id", "seller_id",
        "store_id", "product_id", "supplier_id", F.col("date_id").alias("sale_date_id"),
        F.col(TYPED["sale_quantity"]).alias("sale_quantity"),
        F.col(TYPED["sale_total_price"]).alias("sale_total_price"),
        timestamp_lit(load_ts).alias("created_at"),
    )
    warehouse.write("fact_sales", fact.sortWithinPartitions("event_id"), batch_id)
    notify("fact_sales")

    warehouse.commit(batch_id, load_ts, max(high_seq or 0, done_seq))
    extend_id_runs(warehouse)
    remove_run_dir(warehouse.spark, run)
    return LoadResult(warehouse, batch_id, load_ts)
