"""Place rows into shards by weighted hash draws down a tree of regions, racks
and shards.

At each level every child of the chosen node draws an exponential waiting time
from a hash of the row's key and the child's name, divided by the child's
weight; the shortest wait wins. A child therefore gets rows in proportion to
its weight. When weights change inside one subtree, only rows that enter or
leave that subtree, or move within it, change place. A new shard in a region
of its own takes rows from everywhere, and no row moves between old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: regions -> racks -> {shard number: weight}
Tree = tuple[tuple[dict[int, float], ...], ...]

_CHUNK, _BEFORE = "_starloom_chunk", "_starloom_before"


def even_tree(shards: int, per_rack: int = 5, racks_per_region: int = 4, first: int = 40) -> Tree:
    """Shards 0 to ``shards - 1`` of weight 1. The first ones fill racks and regions in
    order; those from ``first`` on have a region each, as ``with_new_shard`` gives them.
    So above ``first`` the tree of more shards moves rows into the new ones only."""
    racks = [{s: 1.0 for s in range(i, min(i + per_rack, shards, first))} for i in range(0, min(shards, first), per_rack)]
    tree = tuple(tuple(racks[i:i + racks_per_region]) for i in range(0, len(racks), racks_per_region))
    return (*tree, *(({s: 1.0},) for s in range(first, shards)))


def with_new_shard(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own."""
    return (*tree, ({shard: weight},))


def _weight(node) -> float:
    return sum(node.values()) if isinstance(node, dict) else sum(map(_weight, node))


def _draw(key: Column, children: Sequence[tuple[str, float, int]], seed: int) -> Column:
    """The number of the child with the shortest waiting time."""
    waits = []
    for name, weight, number in children:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{seed}/{name}")), 11)
        uniform = (bits + F.lit(0.5)) / F.lit(float(1 << 53))
        waits.append(F.struct((-F.ln(uniform) / F.lit(float(weight))).alias("wait"), F.lit(number).alias("number")))
    return F.array_min(F.array(*waits))["number"] if len(waits) > 1 else F.lit(children[0][2])


def _among(choice: Column, options: Sequence[Column]) -> Column:
    out = F.when(choice == 0, options[0])
    for i, option in enumerate(options[1:], 1):
        out = out.when(choice == i, option)
    return out


def place(docs: DataFrame, tree: Tree, key: str = "doc_id", name: str = "shard", seed: int = 0) -> DataFrame:
    """Add the int column ``name``: the shard that the tree gives to each key.

    The result depends on the key, the tree and the seed only. Rows with the
    same key, NULL included, share a shard. A column called ``name`` is replaced.
    """
    region_col, rack_col = f"_starloom_{name}_region", f"_starloom_{name}_rack"
    regions = [(f"{r}", _weight(region), r) for r, region in enumerate(tree)]
    racks = [_draw(F.col(key), [(f"{r}/{k}", _weight(rack), k) for k, rack in enumerate(region)], seed)
             for r, region in enumerate(tree)]
    shards = [_among(F.col(rack_col), [_draw(F.col(key), [(f"{r}/{k}/{s}", w, s) for s, w in rack.items()], seed)
                                       for k, rack in enumerate(region)])
              for r, region in enumerate(tree)]
    return (docs.withColumn(region_col, _draw(F.col(key), regions, seed))
            .withColumn(rack_col, _among(F.col(region_col), racks))
            .withColumn(name, _among(F.col(region_col), shards).cast("int"))
            .drop(region_col, rack_col))


def number_slots(docs: DataFrame, key: str = "doc_id", order: Sequence[str] = (), chunks: int = 1024) -> DataFrame:
    """Add ``slot``: 0, 1, 2, ... within each ``shard``, without gaps.

    A shard is numbered in ``chunks`` hash ranges of the key, each a task-sized
    group of its own; a table of one count per shard and chunk gives where each
    range starts. That first pass reads the key column only.
    """
    chunk = F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(chunks)).cast("int")
    docs = docs.withColumn(_CHUNK, chunk)
    before = Window.partitionBy("shard").orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    starts = (docs.groupBy("shard", _CHUNK).agg(F.count(F.lit(1)).alias(_BEFORE))
              .withColumn(_BEFORE, F.coalesce(F.sum(_BEFORE).over(before), F.lit(0))))
    inside = Window.partitionBy("shard", _CHUNK).orderBy(key, *order)
    # shards x chunks rows at most, whatever the number of documents
    return (docs.join(F.broadcast(starts), ["shard", _CHUNK])
            .withColumn("slot", F.col(_BEFORE) + F.row_number().over(inside) - 1)
            .select(*[c for c in docs.columns if c not in ("slot", _CHUNK)], "slot"))


def shard_documents(docs: DataFrame, tree: Tree, key: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` and ``slot``: where each row is stored.

    Every row is kept, repeated rows and rows with a NULL key or text too. An
    empty table gives an empty table. Columns named shard or slot are replaced.
    """
    return number_slots(place(docs, tree, key), key)
