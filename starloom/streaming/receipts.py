"""A stream load that accounts for every message by the day it was received.

Each micro-batch loads the star and then stores a few counts for each day among
its messages. They come from the rows that this batch wrote, so the work does not
grow with what was loaded before. A micro-batch that is run again replaces its own
counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.plans.load import load_batch
from starloom.plans.storage import Warehouse
from starloom.session import materialize, new_run_dir, remove_run_dir
from starloom.sources.messages import decode, stage_messages

COUNTS = ["messages", "undecodable", "invalid", "facts_added", "repeats", "new_customers", "new_products"]
RECEIPTS = "receive_date date, " + ", ".join(f"{c} bigint" for c in COUNTS)


def _receipts(warehouse: Warehouse, staged: DataFrame, batch_id: int) -> DataFrame:
    """The counts of one loaded batch. An id is the seq of the message that made it."""
    rows = staged.select("seq", F.to_date("received_at").alias("receive_date"), "ok", "is_valid")
    for name, table, id_col in [("fact", "fact_sales", "fact_id"), ("customer", "dim_customer", "customer_id"),
                                ("product", "dim_product", "product_id")]:
        made = warehouse.batch_rows(table, f"{id_col} bigint", batch_id)
        rows = rows.join(made.select(F.col(id_col).alias("seq"), F.lit(True).alias(name)), "seq", "left")
    return rows.groupBy("receive_date").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(~F.col("ok")).alias("undecodable"),
        F.count_if(F.col("ok") & ~F.col("is_valid")).alias("invalid"), F.count("fact").alias("facts_added"),
        F.count_if(F.col("is_valid") & F.col("fact").isNull()).alias("repeats"),
        F.count("customer").alias("new_customers"), F.count("product").alias("new_products"))


def start_receipt_load(stream: DataFrame, warehouse: Warehouse, trigger: dict | None = None) -> StreamingQuery:
    """Start loading a message stream (with ``seq``) into ``warehouse`` and keep its receipts there."""
    def process(batch: DataFrame, number: int) -> None:
        run = new_run_dir(warehouse.spark, "receipts")
        staged = materialize(stage_messages(decode(batch), keep=["received_at"]), run)
        load_batch(warehouse, staged, batch_id=number + 1, materialized=True)
        warehouse.write_rows("receipts", _receipts(warehouse, staged, number + 1), number + 1)
        remove_run_dir(warehouse.spark, run)

    return (stream.writeStream.foreachBatch(process)
            .option("checkpointLocation", f"{warehouse.root}/_checkpoint/receipts")
            .trigger(**(trigger or {"availableNow": True})).start())


def receipts_by_day(warehouse: Warehouse) -> DataFrame:
    """One row for each receive day, over all batches."""
    rows = warehouse.read_rows("receipts", RECEIPTS)
    if rows is None:
        return warehouse.spark.createDataFrame([], RECEIPTS)
    return rows.groupBy("receive_date").agg(*[F.sum(c).alias(c) for c in COUNTS])
