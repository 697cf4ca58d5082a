"""Classes of similar shingle sets, from band keys that similar sets share.

Sets that share a band key are candidates, and exact Jaccard similarity decides.
Each key's most connected set is compared with the key's others first, which links
nearly all copies. Sets that are linked by then need no comparison with each other.
Only keys that still hold several classes go on: small ones by a join, large ones
in pairs of blocks, which give links but never a row for each pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.components import components
from starloom.session import materialize, new_run_dir, remove_run_dir


#: Tables of ids up to this size are broadcast; larger ones are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
#: Keys with up to this many sets are compared by a join, others block by block.
FEW, BLOCK = 32, 512


def tune_bands(similarity: float, hashes: int = 168, recall: float = 0.9995) -> tuple[int, int]:
    """(bands, hashes per band): as many hashes per band as still let two sets
    of just ``similarity`` share a key with probability ``recall``."""
    fits = [rows for rows in range(1, hashes + 1) if 1 - (1 - similarity ** rows) ** (hashes // rows) >= recall]
    rows = max(fits, default=1)
    return hashes // rows, rows


def _similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("s"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("t"))
    common = F.size(F.array_intersect("s", "t"))
    return (pairs.join(left, "a").join(right, "b")
            .where(common >= F.lit(similarity) * (F.size("s") + F.size("t") - common)).select("a", "b"))


def _compare_blocks(table: pa.Table, similarity: float) -> pa.Table:
    """Links between the sets of two blocks (or within one) that join components:
    for each set, one to every component it reaches."""
    table = table.combine_chunks()
    ids, component, own = (table[c].to_numpy() for c in ("id", "component", "own"))
    sizes = table["shingles"].combine_chunks().value_lengths().to_numpy()
    shingle, times = np.unique(table["shingles"].combine_chunks().flatten().to_numpy(), return_inverse=True, return_counts=True)[1:]
    row = np.repeat(np.arange(len(ids)), sizes)
    shared = times[shingle] > 1  # the others are in no intersection
    column, row = (np.cumsum(times > 1) - 1)[shingle[shared]], row[shared]
    common = np.zeros((len(ids), len(ids)), np.float32)
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    for at in range(0, int((times > 1).sum()), 4096):
        part = slice(*np.searchsorted(column, (at, at + 4096)))
        has = np.zeros((len(ids), 4096), np.float32)
        has[row[part], column[part] - at] = 1
        common += has @ has.T
    near = common >= similarity * (sizes[:, None] + sizes - common) - 1e-3
    near &= (component[:, None] != component) & (own[:, None] | own)
    a, b = np.nonzero(np.triu(near))
    _, one = np.unique(np.stack([a, component[b]]), axis=1, return_index=True)
    return pa.table({"a": ids[a[one]], "b": ids[b[one]]})


def small(table: DataFrame) -> DataFrame:
    """A stored table of ids or keys, to be broadcast as long as its size allows."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def similar_classes(items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(id, component) of the ids that are linked to another.

    ``items`` is a stored table of an id, ``keys`` (its band keys) and ``shingles``
    (its distinct shingle hashes); rows with the same id are the same. The component
    is the smallest id reached by links of at least ``similarity`` between sets that
    share a key.
    """
    work = new_run_dir(items.sparkSession, "similar")
    members = items.select("id", F.explode("keys").alias("key"))
    shared = members.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count(F.lit(1)).alias("size"))
    shared = materialize(shared.where("low < high").select("key", "size"), f"{work}/keys")
    members = materialize(members.join(small(shared), "key").distinct(), f"{work}/members")
    near = materialize(members.groupBy("id").agg(F.sum("size").alias("near")), f"{work}/near")
    # The wide sets are read once; only those of candidates are moved
    sets = materialize(items.select("id", "shingles").join(small(near.select("id")), "id").groupBy("id").agg(
        F.first("shingles").alias("shingles")), f"{work}/sets")
    order = Window.partitionBy("key").orderBy(F.desc("near"), "id")
    members = materialize(members.join(near, "id").select("key", "id", F.row_number().over(order).alias("rank")), f"{work}/ranks")

    first = members.where("rank = 1").select("key", F.col("id").alias("a"))
    pairs = first.join(members.where("rank > 1"), "key").select("a", F.col("id").alias("b")).distinct()
    links = materialize(_similar(pairs, sets, similarity), f"{work}/links0")
    labels = materialize(components(links), f"{work}/labels")
    members = members.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.max("rank").alias("last"))
    members = materialize(members.join(mixed.where("low < high AND last > 2").select("key", "last"), "key"), f"{work}/mixed")

    few = members.where(F.col("last") <= FEW)
    other = few.select("key", F.col("id").alias("b"), F.col("component").alias("component_b"))
    pairs = few.join(other, "key").where("id < b AND component <> component_b").select(F.col("id").alias("a"), "b").distinct()
    links = links.unionAll(materialize(_similar(pairs, sets, similarity), f"{work}/links1"))

    block = F.floor((F.col("rank") - 1) / BLOCK)
    blocks = members.where(F.col("last") > FEW).withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("last") - 1) / BLOCK))))
    blocks = blocks.select("key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                           (F.col("block") <= F.col("other")).alias("own"), "id", "component").join(sets, "id")
    found = blocks.groupBy("key", "i", "j").applyInArrow(lambda t: _compare_blocks(t, similarity), "a long, b long")
    classes = components(links.unionAll(materialize(found, f"{work}/links2")))
    remove_run_dir(items.sparkSession, work)  # components are stored elsewhere
    return classes
