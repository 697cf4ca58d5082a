"""Loading a topic with several partitions in the order of the messages' own seq.

Partitions are read at different speeds and may hold messages in any order, so a
micro-batch may have seq 900 before seq 20 was read. Senders number messages without
gaps, so everything up to the first missing seq is complete and can be loaded, and the
rest waits. What waits is stored with each batch, so a restart resumes from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.plans.load import OutOfOrder, load_batch
from starloom.plans.storage import Warehouse
from starloom.session import materialize, new_run_dir, remove_run_dir
from starloom.sources.messages import decode, stage_messages

WAITING = "seq bigint, value string"
#: Seqs that were loaded although an earlier one was still missing.
AHEAD = "seq bigint"
PROGRESS = "complete bigint"
#: Seqs that are counted together when looking for the first missing one.
STRETCH = 1 << 16


def complete_upto(seqs: DataFrame, start: int, stretch: int = STRETCH) -> int:
    """The last seq before the first one missing after ``start``. ``seqs`` holds each
    seq above ``start`` once.

    Only counts of stretches are compared to find the first one with a gap, and then
    the seqs of that stretch alone.
    """
    numbered = seqs.select((F.col("seq") - start - 1).alias("at"))
    part = F.floor(F.col("at") / stretch)
    full = numbered.groupBy(part.alias("part")).count().where(F.col("count") == stretch).select("part")
    # The first stretch that isn't full follows a full one or is the first
    ends = full.select((F.col("part") + 1).alias("part")).unionByName(full.sparkSession.range(1).select(F.col("id").alias("part")))
    gap = ends.join(full, "part", "left_anti").agg(F.min("part")).first()[0]
    inside = numbered.where((F.col("at") >= gap * stretch) & (F.col("at") < (gap + 1) * stretch))
    after = inside.select((F.col("at") + 1).alias("at")).unionByName(
        full.sparkSession.range(gap * stretch, gap * stretch + 1).select(F.col("id").alias("at")))
    return start + after.join(inside, "at", "left_anti").agg(F.min("at")).first()[0]


def _state(warehouse: Warehouse, name: str, ddl: str, batch_id: int) -> DataFrame:
    """A state table as the batch left it; empty before the first one."""
    if not batch_id:
        return warehouse.spark.createDataFrame([], ddl)
    return warehouse.batch_rows(name, ddl, batch_id)


def _load(warehouse: Warehouse, messages: DataFrame, ahead: DataFrame, complete: int, upto: int | None, batch_id: int) -> None:
    """Load the messages up to a seq (all without one) and keep the others waiting."""
    ready = F.lit(True) if upto is None else F.col("seq") <= upto
    warehouse.write_rows("waiting", messages.where(~ready), batch_id)
    warehouse.write_rows("ahead", ahead.where(F.col("seq") > complete), batch_id)
    warehouse.write_rows("progress", warehouse.spark.createDataFrame([(complete,)], PROGRESS), batch_id)
    load_batch(warehouse, stage_messages(decode(messages.where(ready))), batch_id=batch_id)


def start_partitioned_load(stream: DataFrame, warehouse: Warehouse, first_seq: int = 1,
                           trigger: dict | None = None) -> StreamingQuery:
    """Start loading a stream of (seq, value) into ``warehouse``.

    Seqs count up from ``first_seq``; each belongs to one message, and a message that is
    read again is left out. Messages after a missing seq wait for it, until it comes or
    ``load_waiting`` loads them. A message without a seq stops the load (ValueError), and
    so does one that comes after later ones were loaded without it (``OutOfOrder``).
    Micro-batches make the even batches; ``load_waiting`` makes an odd one.
    """
    def process(batch: DataFrame, number: int) -> None:
        batch_id = 2 * number + 2
        earlier = [b for b in warehouse.batches() if b.batch_id < batch_id]
        last = earlier[-1].batch_id if earlier else 0
        loaded = max([b.max_seq or 0 for b in earlier], default=first_seq - 1)
        complete = _state(warehouse, "progress", PROGRESS, last).first()[0] if last else first_seq - 1
        waiting, ahead = _state(warehouse, "waiting", WAITING, last), _state(warehouse, "ahead", AHEAD, last)
        run = new_run_dir(warehouse.spark, "aligned")
        new = materialize(batch.select("seq", "value").where(F.col("seq").isNull() | (F.col("seq") > complete)).dropDuplicates(
            ["seq"]).join(ahead.unionByName(waiting.select("seq")), "seq", "left_anti"), run)
        unnumbered, late = new.agg(F.count_if(F.col("seq").isNull()), F.min("seq")).first()
        if unnumbered:
            raise ValueError("a message has no seq")
        if late is not None and late <= loaded:
            raise OutOfOrder(f"seq {late} comes after seq {loaded} was loaded without it")
        messages = waiting.unionByName(new)
        upto = complete_upto(messages.select("seq").unionByName(ahead), complete)
        _load(warehouse, messages, ahead, upto, upto, batch_id)
        remove_run_dir(warehouse.spark, run)

    return (stream.writeStream.foreachBatch(process)
            .option("checkpointLocation", f"{warehouse.root}/_checkpoint/partitions")
            .trigger(**(trigger or {"availableNow": True})).start())


def load_waiting(warehouse: Warehouse) -> None:
    """Load what still waits although earlier seqs are missing, once the topic has ended
    or they are known to be lost. If one comes later, the load stops (``OutOfOrder``)."""
    last = warehouse.last_batch()
    if last and last % 2 == 0:
        waiting = _state(warehouse, "waiting", WAITING, last)
        ahead = _state(warehouse, "ahead", AHEAD, last).unionByName(waiting.select("seq"))
        complete = _state(warehouse, "progress", PROGRESS, last).first()[0]
        _load(warehouse, waiting, ahead, complete, None, last + 1)
