"""Running reports over the sale-event stream.

All of them keep their state in committed, batch-partitioned tables (or in
the streaming state store) next to their checkpoint, so a restart neither
loses nor double-counts a micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.operators.facts import first_per_event, new_events
from starloom.operators.ordered import DEFAULT_CHUNK, running_max_before
from starloom.operators.records import DATES, TYPED
from starloom.operators.scd1 import merge
from starloom.plans import dimensions
from starloom.plans.load import last_loaded
from starloom.plans.storage import Warehouse
from starloom.session import materialize, new_run_dir, remove_run_dir
from starloom.sources.messages import decode, stage_messages
from starloom.streaming.load import _now

LEDGER_DDL = ("event_id string, seq bigint, source_file string, sale_date date, "
              "sale_quantity int, sale_total_price decimal(12,2)")
DAILY_DDL = "sale_date date, facts bigint, quantity bigint, revenue decimal(22,2)"
FILES_DDL = "source_file string, rows_loaded bigint"
MINUTE_DDL = ("topic_partition int, window_start timestamp_ntz, window_end timestamp_ntz, "
              "messages bigint, bad bigint")
LATE_DDL = ("msg_offset bigint, topic_partition int, received_at timestamp_ntz, "
            "high_water timestamp_ntz, lateness_seconds double")
HIGH_WATER_DDL = "topic_partition int, high_water timestamp_ntz"


def _run(stream: DataFrame, wh: Warehouse, name: str, process, trigger=None,
         output_mode: str | None = None) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(process).option(
        "checkpointLocation", f"{wh.root}/_checkpoint/{name}")
    if output_mode:
        w = w.outputMode(output_mode)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def _ordered(wh: Warehouse, batch: DataFrame, batch_id: int) -> tuple[DataFrame, int, str]:
    """The valid messages of a micro-batch, stored once, with the highest seq read so far
    and the folder they are in. The reports go by the first or last message, so one that
    comes after later ones stops them (``OutOfOrder``)."""
    run = new_run_dir(wh.spark, "report")
    staged = materialize(stage_messages(decode(batch)), run)
    low, high = staged.agg(F.min("seq"), F.max("seq")).first()
    done = last_loaded([b for b in wh.batches() if b.batch_id < batch_id], batch_id, low)
    return staged.where("is_valid"), max(high or 0, done), run


# -- event ledger: running totals per sale date and per file -----------------
def start_sales_ledger(stream: DataFrame, wh: Warehouse, trigger=None) -> StreamingQuery:
    """Count each stream event once (its lowest-seq valid message; stored
    event ids are never counted again) and keep per-date and per-file
    totals as per-batch increments."""

    def process(batch: DataFrame, batch_id: int) -> None:
        bid = batch_id + 1
        valid, high, run = _ordered(wh, batch, bid)
        first = first_per_event(valid, ["seq", "event_id", "source_file", DATES["sale_date"],
                                        TYPED["sale_quantity"], TYPED["sale_total_price"]])
        ids = valid.agg(F.min("event_id"), F.max("event_id")).first()
        fresh = new_events(first, wh.read_rows("ledger", LEDGER_DDL, below=bid), *ids)
        fresh = fresh.select("event_id", "seq", "source_file",
                             F.col(DATES["sale_date"]).alias("sale_date"),
                             F.col(TYPED["sale_quantity"]).alias("sale_quantity"),
                             F.col(TYPED["sale_total_price"]).alias("sale_total_price"))
        wh.write_rows("ledger", fresh.sortWithinPartitions("event_id"), bid)
        fresh = wh.spark.read.parquet(f"{wh.path('ledger')}/batch_id={bid}")
        wh.write_rows("daily", fresh.groupBy("sale_date").agg(
            F.count(F.lit(1)).alias("facts"), F.sum("sale_quantity").cast("bigint").alias("quantity"),
            F.sum("sale_total_price").cast("decimal(22,2)").alias("revenue")), bid)
        wh.write_rows("files", fresh.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("rows_loaded")), bid)
        wh.commit(bid, _now(), high)
        remove_run_dir(wh.spark, run)

    return _run(stream, wh, "ledger", process, trigger)


def _stored(wh: Warehouse, name: str, ddl: str) -> DataFrame:
    """The rows stored so far; none when no message has come yet."""
    rows = wh.read_rows(name, ddl)
    return wh.spark.createDataFrame([], f"{ddl}, batch_id int") if rows is None else rows


def stream_daily_totals(wh: Warehouse) -> DataFrame:
    inc = _stored(wh, "daily", DAILY_DDL)
    return inc.groupBy("sale_date").agg(
        F.sum("facts").cast("bigint").alias("facts"), F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"))


def stream_file_counts(wh: Warehouse) -> DataFrame:
    inc = _stored(wh, "files", FILES_DDL)
    return inc.groupBy("source_file").agg(F.sum("rows_loaded").cast("bigint").alias("rows_loaded"))


# -- customer dimension only -------------------------------------------------
def start_customer_state(stream: DataFrame, wh: Warehouse, trigger=None) -> StreamingQuery:
    """Keep dim_customer current from the stream (last message wins)."""

    def process(batch: DataFrame, batch_id: int) -> None:
        bid = batch_id + 1
        ts = wh.batch_load_ts(bid, _now())
        valid, high, run = _ordered(wh, batch, bid)
        earlier = [b for b in wh.batches() if b.batch_id < bid]
        spec = dimensions.customer()
        existing = wh.current(spec.table, below=bid, keep_internal=True) if earlier else None
        m = merge(valid, spec, existing, ts)
        wh.write(spec.table, m.where("_changed"), bid)
        wh.commit(bid, ts, high)
        remove_run_dir(wh.spark, run)

    return _run(stream, wh, "customers", process, trigger)


# -- receive-time minute counts ----------------------------------------------
def start_minute_counts(stream: DataFrame, wh: Warehouse, trigger=None) -> StreamingQuery:
    """Messages and undecodable messages per partition and one-minute window
    of receive time. A streaming aggregation without watermark keeps every
    window open, so late messages still count in their own window; each
    micro-batch stores the windows it updated."""
    flagged = decode(stream).select("topic_partition", "received_at", (~F.col("ok")).alias("bad"))
    counts = flagged.groupBy("topic_partition", F.window("received_at", "1 minute")).agg(
        F.count(F.lit(1)).alias("messages"), F.count(F.when(F.col("bad"), 1)).alias("bad"))
    counts = counts.select("topic_partition", F.col("window.start").alias("window_start"),
                           F.col("window.end").alias("window_end"), "messages", "bad")

    def process(batch: DataFrame, batch_id: int) -> None:
        wh.write_rows("minute_counts", batch, batch_id + 1)
        wh.commit(batch_id + 1, _now(), 0)

    return _run(counts, wh, "minutes", process, trigger, output_mode="update")


def minute_counts(wh: Warehouse) -> DataFrame:
    rows = _stored(wh, "minute_counts", MINUTE_DDL)
    latest = rows.groupBy("topic_partition", "window_start").agg(
        F.max_by(F.struct("window_end", "messages", "bad"), "batch_id").alias("r"))
    return latest.select("topic_partition", "window_start", "r.window_end", "r.messages", "r.bad")


# -- late messages -------------------------------------------------------------
def start_late_messages(stream: DataFrame, wh: Warehouse, threshold_seconds: float = 60.0,
                        chunk: int = DEFAULT_CHUNK, trigger=None) -> StreamingQuery:
    """Messages received more than ``threshold_seconds`` before the latest
    receive time of earlier messages (smaller offsets) of their partition.
    The running maximum is chunked by offset, and each partition's high
    water mark carries over between micro-batches."""

    def process(batch: DataFrame, batch_id: int) -> None:
        bid = batch_id + 1
        seen = wh.read_rows("high_water", HIGH_WATER_DDL, below=bid)
        initial = None
        if seen is not None:
            initial = seen.groupBy("topic_partition").agg(F.max("high_water").alias("_carry_in"))
        rows = batch.select("msg_offset", "topic_partition", "received_at")
        marked = running_max_before(rows, ["topic_partition"], "msg_offset", "received_at",
                                    "high_water", chunk, initial)
        lag = F.timestamp_diff("MICROSECOND", F.col("received_at"), F.col("high_water")) / F.lit(1e6)
        late = marked.withColumn("lateness_seconds", lag.cast("double")).where(
            F.col("lateness_seconds") > F.lit(threshold_seconds))
        wh.write_rows("late", late.select("msg_offset", "topic_partition", "received_at",
                                          "high_water", "lateness_seconds"), bid)
        wh.write_rows("high_water", rows.groupBy("topic_partition").agg(
            F.max("received_at").alias("high_water")), bid)
        wh.commit(bid, _now(), 0)

    return _run(stream, wh, "late", process, trigger)


def late_messages(wh: Warehouse) -> DataFrame:
    return _stored(wh, "late", LATE_DDL).drop("batch_id")
