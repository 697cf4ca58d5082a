"""Loading quarantined sales whose only faults are unreadable descriptive cells."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.records import DATES, TYPED, stage
from starloom.operators.sequence import number_rows
from starloom.plans.load import LoadResult, load_batch
from starloom.plans.storage import Warehouse
from starloom.session import materialize, new_run_dir, remove_run_dir
from starloom.spec import SALE_COLUMNS

#: Cells that describe the customer or product; a sale is complete without them.
DESCRIPTIVE = ["customer_age", "product_price", "product_quantity", "product_weight", "product_rating",
               "product_reviews", "product_release_date", "product_expiry_date"]


def without_unreadable(staged: DataFrame) -> DataFrame:
    """The rejected records of ``staged``, judged anew with NULL in every
    descriptive cell that cannot be converted."""
    value = TYPED | DATES
    readable = {f: F.when(F.col(value[f]).isNotNull(), F.col(f)) for f in DESCRIPTIVE}
    return stage(staged.where("NOT is_valid").withColumns(readable).select(
        "seq", "source_file", "line_no", "event_id", *SALE_COLUMNS))


def open_quarantine(warehouse: Warehouse) -> DataFrame:
    """The quarantined rows that no later batch has salvaged."""
    rows = warehouse.current("quarantine")
    salvaged = warehouse.read_rows("salvaged", "seq bigint")
    return rows if salvaged is None else rows.join(salvaged, "seq", "left_anti")


def salvage(warehouse: Warehouse, staged: DataFrame, load_ts: dt.datetime | None = None) -> LoadResult:
    """Load what can be salvaged from the quarantine as one further batch.

    ``staged`` holds the records that were loaded before. Salvaged ones keep their
    order and get new seqs above all loaded ones. They leave the quarantine when
    the batch commits; the others stay there with their reason.
    """
    run = new_run_dir(warehouse.spark, "salvage")
    batch_id = warehouse.last_batch() + 1
    still_open = open_quarantine(warehouse).select("seq")
    good = without_unreadable(staged).where("is_valid").join(still_open, "seq", "left_semi")
    good = materialize(good.withColumnRenamed("seq", "old_seq"), f"{run}/good")
    last = max((b.max_seq for b in warehouse.batches()), default=0)
    numbered = materialize(number_rows(good, ["old_seq"], f"{run}/numbers", start=last), f"{run}/numbered")
    warehouse.write_rows("salvaged", numbered.select(F.col("old_seq").alias("seq")), batch_id)
    result = load_batch(warehouse, numbered.drop("old_seq"), batch_id=batch_id, load_ts=load_ts, materialized=True)
    remove_run_dir(warehouse.spark, run)
    return result
