"""The trie of shared conversation openings.

A node stands for the first turns that some conversations have in common. Most
openings are found in one conversation only. A count-min sketch over the digests of
all openings tells nearly all of these: its estimate is never too low, so an estimate
of one is proof, and such nodes are written where they are found. Only openings that
may be shared are shuffled and grouped, which decides exactly.

Sums over subtrees need no walk through the levels. Every node belongs to the smallest
conversation below it, so each conversation first adds up what its own nodes have from
some depth on, and a node's sum is that of its conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.hot_keys import join_by_share
from starloom.llm.sketch import crowded, is_crowded
from starloom.llm.text_batches import mix
from starloom.session import materialize, new_run_dir

#: Cells in each of the sketch's two rows, one bit each: 32 MB together. They bound what
#: a task holds; with many more openings than cells fewer are screened, and more grouped.
CELLS = 1 << 27
#: Conversation ids that are joined to one piece of text before they are hashed.
PIECE = 4096
DIGEST = ["digest", "check"]
WORD = r"[^\x20\x09-\x0D]+"


def _cells(size: int, digest: np.ndarray, check: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return ((digest.view(np.uint64) % np.uint64(size)).astype(np.int64),
            (mix(check.view(np.uint64)) % np.uint64(size)).astype(np.int64) + size)


def openings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conversation and depth, from 0: the digest of its turns up to
    there, that of one turn less, that of the whole conversation, and ``words``, the
    number of words in the last of the turns."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # Only numbers are shuffled, not texts
    said = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.lit(1).alias("turned"), "turn", F.xxhash64(role, text).alias("said"),
        F.xxhash64(F.lit(1), text, role).alias("said_too"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    none = F.lit(None).cast("long")
    starts = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct().select(
        "conv_id", F.lit(0).alias("turned"), none.alias("turn"), none.alias("said"), none.alias("said_too"), F.lit(0).cast("long").alias("words"))
    order = Window.partitionBy("conv_id").orderBy("turned", "turn", "said", "said_too")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = Window.partitionBy("conv_id")
    # Each turn counts with its position, so the digests of equal sequences are equal, and of no others
    one = F.when(F.col("depth") > 0, F.xxhash64("depth", "said")).otherwise(F.lit(0).cast("long"))
    two = F.when(F.col("depth") > 0, F.xxhash64("depth", "said_too")).otherwise(F.lit(0).cast("long"))
    rows = said.unionByName(starts).withColumn("depth", F.row_number().over(order).cast("long") - 1)
    rows = rows.withColumns({"one": one, "two": two})
    rows = rows.withColumns({"digest": F.bit_xor("one").over(so_far), "check": F.bit_xor("two").over(so_far),
                             "end_digest": F.bit_xor("one").over(every), "end_check": F.bit_xor("two").over(every)})
    return rows.select("conv_id", "depth", "words", *DIGEST, F.col("digest").bitwiseXOR(F.col("one")).alias("up_digest"),
                       F.col("check").bitwiseXOR(F.col("two")).alias("up_check"), "end_digest", "end_check")


def crowded_cells(rows: DataFrame, size: int) -> np.ndarray:
    """The sketch: one bit for each cell, set where it counted more than one opening."""
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = np.concatenate(_cells(size, *(c.to_numpy() for c in batch.columns)))
            yield pa.RecordBatch.from_arrays([pa.array(both)], names=["cell"])

    return crowded(rows.where("depth > 0").select(*DIGEST).mapInArrow(cells, "cell long"), 2 * size)


def screen(rows: DataFrame, sketch: np.ndarray, size: int) -> DataFrame:
    """``rows`` with what the sketch proves to be in one conversation only: the opening
    (``alone``), the one of a turn less (``up_alone``) and the whole conversation (``end_alone``)."""
    held = rows.sparkSession.sparkContext.broadcast(sketch)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = held.value

        def alone(batch: pa.RecordBatch, name: str) -> pa.Array:
            digest, check = (batch.column(name + c).to_numpy() for c in DIGEST)
            one, two = (is_crowded(bits, c) for c in _cells(size, digest, check))
            return pa.array(~(one & two) & ((digest != 0) | (check != 0)))
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, *(alone(batch, n) for n in ("", "up_", "end_"))],
                                             names=[*batch.schema.names, "alone", "up_alone", "end_alone"])

    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(run, f"{ddl}, alone boolean, up_alone boolean, end_alone boolean")


def hash_of_ids(members: DataFrame) -> DataFrame:
    """``members`` (digest, check, conv_id) as one row for each digest: the SHA-256 of its
    ids, ascending and comma-joined. Pieces of text are joined first, and a task reads
    them one after another, so it never holds all ids of a digest."""
    pieces = members.groupBy(*DIGEST, F.floor(F.col("conv_id") / PIECE).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if key == now:
                    state.update(b"," + ids.encode())
                    continue
                if now:
                    done.append((*now, state.hexdigest()))
                now, state = key, hashlib.sha256(ids.encode())
            yield made(done)
        if now:
            yield made([(*now, state.hexdigest())])

    def made(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                                          names=[*DIGEST, "ends_sha256"])

    return pieces.repartition(*DIGEST).sortWithinPartitions(*DIGEST, "piece").select(*DIGEST, "ids").mapInArrow(
        run, "digest long, check long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, cells: int = CELLS) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one (the root) included:

    conv_id (its smallest conversation), depth, parent_conv_id (the parent node's conv_id;
    NULL for the root), n_convs, n_children, n_leaves (nodes without children below it, or
    itself), saved_tokens (words that need no second storage or reading if every node's
    turn is kept once, added up over the subtree), and ends_sha256 (the SHA-256 of the ids
    of conversations that end here, ascending and comma-joined).

    ``turns`` has conv_id, turn, role and text. Turns go by ``turn``, NULL first; rows of one
    turn go in the order of a hash of role and text. A NULL role or text is empty, and a NULL
    conv_id is left out. ``cells`` is the size of each row of the sketch, a multiple of
    32,768; the result doesn't depend on it. ``conversations`` names all conv_ids where some have no turns. Other
    columns are not used. Without conversations there are no nodes.
    """
    work = new_run_dir(turns.sparkSession, "trie")
    rows = materialize(openings(turns, turns if conversations is None else conversations), f"{work}/openings")
    rows = materialize(screen(rows, crowded_cells(rows, cells), cells), f"{work}/screened")
    ended = (F.col("digest") == F.col("end_digest")) & (F.col("check") == F.col("end_check"))
    shared = rows.where("NOT alone")
    nodes = materialize(shared.groupBy("depth", *DIGEST, "up_digest", "up_check").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("words").alias("words")), f"{work}/nodes")

    # Children of possibly shared nodes: such nodes themselves, and proven single ones
    up = [F.col("up_digest").alias("digest"), F.col("up_check").alias("check")]
    children = nodes.where("depth > 0").select(*up).unionAll(rows.where("alone AND NOT up_alone").select(*up)).groupBy(
        *DIGEST).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = materialize(nodes.join(children, DIGEST, "left").fillna(0, ["n_children"]), f"{work}/parents")

    # What a conversation's own nodes add up to from each depth on; a proven single end is a leaf of its own
    own = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaf"),
                       ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    sums = shared.join(own, ["conv_id", "depth"], "left").select(
        *DIGEST, (F.coalesce(F.sum("leaf").over(below), F.lit(0)) + F.col("end_alone").cast("long")).alias("leaves"),
        F.coalesce(F.sum("saved").over(below), F.lit(0)).alias("saved")).groupBy(*DIGEST).agg(
        F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    ends = hash_of_ids(shared.where(ended).select(*DIGEST, "conv_id"))

    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    no_ends = F.sha2(F.lit(""), 256)
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    # A parent that is proven single is this conversation's own
    single = rows.where("alone").select(
        "conv_id", "depth", "up_digest", "up_check", "up_alone", one.alias("n_convs"), F.when(ended, zero).otherwise(one).alias("n_children"),
        one.alias("n_leaves"), zero.alias("saved_tokens"),
        F.when(ended, F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(no_ends).alias("ends_sha256"))
    grouped = nodes.join(sums, DIGEST).join(ends, DIGEST, "left").withColumn("ends_sha256", F.coalesce("ends_sha256", no_ends))
    plain = [c for c in single.columns if c != "up_alone"]
    tops = materialize(single.where("NOT up_alone").select(plain).unionByName(grouped.select(plain)), f"{work}/tops")
    # One node may have most others as its children, such as the root
    parents = nodes.select(F.col("digest").alias("up_digest"), F.col("check").alias("up_check"),
                           F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("weight"))
    found = join_by_share(tops.where("depth > 0"), parents, ["up_digest", "up_check"], "weight", tops.count())
    root = tops.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    own_parent = single.where("up_alone").withColumn("parent_conv_id", F.col("conv_id"))
    return found.select(result).unionByName(root.select(result)).unionByName(own_parent.select(result))
