"""Near-duplicate embeddings by sorted projection passes.

In each pass, vectors of one label are ordered lexicographically by a string of
random hashes (signs of random projections), so close vectors tend to be
neighbours. The order is cut into blocks, and each block is compared with itself
and the next one. A block that still finds links at the far end of its window
doubles the window, so groups larger than a window are compared in full. A pair is
counted by the first pass that compares it, which both vectors' block numbers
tell, so no pairs are stored. The passes' links are joined into components.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import components
from starloom.operators.sequence import key_starts
from starloom.session import materialize, new_run_dir

FOUND = "id long, partners long, other long, pass int, block long, links long"


@lru_cache(maxsize=4)
def _directions(size: int, passes: int, bits: int) -> np.ndarray:
    return np.random.default_rng(size).standard_normal((size, passes * bits))


def projection_keys(vectors: np.ndarray, passes: int, bits: int = 48) -> np.ndarray:
    """For each vector and pass, ``bits`` signs of random projections as one number."""
    signs = (vectors @ _directions(vectors.shape[1], passes, bits) > 0).reshape(len(vectors), passes, bits)
    return signs @ (1 << np.arange(bits, dtype=np.int64)[::-1])


def _by_size(lists: list) -> list[tuple[np.ndarray, np.ndarray]]:
    """Rows of equal length as one matrix each, with their row numbers."""
    sizes = np.array([len(x) for x in lists])
    return [(at := np.flatnonzero(sizes == size), np.array([lists[i] for i in at], np.float64)) for size in np.unique(sizes)]


def _compare(table: pa.Table, similarity: float) -> pa.Table:
    """Links between a block and itself (distance 1 only) or a later block.

    Gives, for each linked vector, how many rows its partners stand for and the
    smallest id it reaches here, and how many links the block pair has at all.
    """
    ids, kind, copies, block, n_pass, distance, own = (
        table[c].to_numpy() for c in ("id", "kind", "copies", "block", "pass", "distance", "own"))
    p, far = int(n_pass[0]), int(distance[0])
    blocks, before, now = (np.array(table[c].to_pylist(), np.int64) for c in ("blocks", "before", "now"))
    partners, label, met = np.zeros(len(ids), np.int64), ids.copy(), 0
    for k in np.unique(kind):
        of = np.flatnonzero(kind == k)
        left = of[own[of]]
        right = of if far == 1 else of[~own[of]]
        if not len(left) or not len(right):
            continue
        vectors = np.array(table["vector"].take(pa.array(of)).to_pylist(), np.float64)
        vectors /= np.linalg.norm(vectors, axis=1)[:, None]
        at = np.searchsorted(of, left), np.searchsorted(of, right)
        i, j = np.nonzero(vectors[at[0]] @ vectors[at[1]].T >= similarity)
        i, j = left[i], right[j]
        once = ~own[j] | (ids[i] < ids[j])
        i, j = i[once], j[once]
        met += int((~own[j]).sum())
        gap = np.abs(blocks[i] - blocks[j])
        lower = blocks[i] <= blocks[j]
        seen = (gap <= np.where(lower, before[i], before[j])).any(1)
        seen |= (gap[:, :p] <= np.where(lower, now[i], now[j])[:, :p]).any(1)
        i, j = i[~seen], j[~seen]
        np.add.at(partners, i, copies[j])
        np.add.at(partners, j, copies[i])
        while True:
            low = np.minimum(label[i], label[j])
            if (low == label[i]).all() and (low == label[j]).all():
                break
            np.minimum.at(label, i, low)
            np.minimum.at(label, j, low)
    out = np.flatnonzero(partners)
    n = len(out) + 1  # the last row tells whether the window has to grow
    return pa.table({"id": pa.array([*ids[out], None], pa.int64()), "partners": pa.array([*partners[out], 0], pa.int64()),
                     "other": pa.array([*label[out], None], pa.int64()), "pass": pa.array([p] * n, pa.int32()),
                     "block": pa.array([int(block[0])] * n, pa.int64()), "links": pa.array([0] * (n - 1) + [met], pa.int64())})


def near_vectors(embeddings: DataFrame, similarity: float = 0.98, passes: int = 12, window: int = 256) -> DataFrame:
    """(vec_id, n_links, component_id) for every row of ``embeddings``.

    Vectors of one label link from a cosine of ``similarity`` on, in double
    precision; ``n_links`` counts the other rows linked directly, and
    ``component_id`` is the smallest vec_id reached by links. NULL, zero or empty
    vectors, those with a NULL or non-finite component, and those without a label
    link with nothing. Vectors of different length never link. Equal vectors are
    compared once and counted each. vec_id is unique; only it, embedding and label
    are read.

    A pair at the limit shares each hash with probability 0.94 (similarity 0.98), so
    a pass misses few pairs, and ``passes`` of them next to none; no pair below the
    limit is ever linked.
    """
    spark = embeddings.sparkSession
    work = new_run_dir(spark, "vectors")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("embedding", lambda x: x != 0)
    rows = embeddings.select("vec_id", F.xxhash64("label", F.size("embedding")).alias("kind"),
                             F.when(usable, F.transform("embedding", lambda x: x.cast("double"))).alias("vector"))
    alike = rows.where("vector IS NOT NULL").groupBy("kind", "vector").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))

    def keys(batches):
        for batch in batches:
            for at, vectors in _by_size(batch["vector"].to_pylist()):
                yield pa.RecordBatch.from_arrays(
                    [*(c.take(pa.array(at)) for c in batch.columns), pa.array(list(projection_keys(vectors, passes)), pa.list_(pa.int64()))],
                    names=[*batch.schema.names, "keys"])

    vectors = materialize(alike.mapInArrow(keys, "kind long, vector array<double>, id long, copies long, keys array<long>"),
                          f"{work}/keys")
    order = vectors.select("id", "kind", F.posexplode("keys").alias("pass", "key"))
    placed = key_starts(order, ["pass", "kind", "key", "id"], f"{work}/order")
    blocks = placed.select("id", "pass", F.floor((F.col("_start") - 1) / window).alias("block"))
    blocks = blocks.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("pass", "block"))).alias("b"))  # one entry a pass
    vectors = materialize(vectors.drop("keys").join(blocks.select("id", F.col("b.block").alias("blocks")), "id"), f"{work}/blocks")
    at = vectors.select("id", F.posexplode("blocks").alias("pass", "block"))

    # reach: how many blocks ahead each block has been compared
    reach = at.select("pass", "block").distinct().select("pass", "block", F.lit(-1).alias("before"), F.lit(1).alias("now"))
    reach = materialize(reach, f"{work}/reach0")
    found, step = None, 0
    while True:
        growing = reach.where("now > before")
        near = at.join(reach, ["pass", "block"]).groupBy("id").agg(
            F.sort_array(F.collect_list(F.struct("pass", "before", "now"))).alias("r"))
        full = vectors.join(near, "id").select("*", F.col("r.before").alias("before"), F.col("r.now").alias("now")).drop("r")
        ahead = growing.select("pass", "block", F.explode(F.sequence(F.greatest("before", F.lit(0)) + 1, "now")).alias("distance"))
        sides = ahead.withColumn("own", F.explode(F.array(F.lit(True), F.lit(False)))).withColumn(
            "side", F.when(F.col("own"), F.col("block")).otherwise(F.col("block") + F.col("distance")))
        tasks = sides.join(at.withColumnRenamed("block", "side"), ["pass", "side"]).drop("side").join(full, "id")
        part = materialize(tasks.groupBy("pass", "block", "distance").applyInArrow(
            lambda table: _compare(table, similarity), FOUND), f"{work}/found{step}")
        found = part if found is None else found.unionAll(part)
        # Only windows whose newest part has links go on, over twice the distance
        grow = part.where("links > 0").select("pass", "block").distinct().withColumn("grow", F.lit(True))
        if grow.isEmpty():
            break
        step += 1
        reach = materialize(reach.join(grow, ["pass", "block"], "left").select(
            "pass", "block", F.col("now").alias("before"),
            F.when(F.col("grow"), F.col("now") * 2).otherwise(F.col("now")).alias("now")), f"{work}/reach{step}")
    linked = found.where("id IS NOT NULL")
    joined = components(linked.select(F.col("id").alias("a"), F.col("other").alias("b")))
    counts = linked.groupBy("id").agg(F.sum("partners").alias("partners")).join(joined, "id")
    same = alike.join(counts, "id", "left").select(
        "kind", "vector", (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    return rows.join(same, ["kind", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").cast("long").alias("component_id"))
