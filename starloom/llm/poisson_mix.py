"""Mix sources to target weights by replicating documents.

Each document is repeated a Poisson-distributed number of times whose mean is
its source's target repetition rate. The number is the inverse of the Poisson
distribution at a uniform value hashed from the document's id and a seed, so a
rerun, or a retried task, repeats the same documents. The copies are then
shuffled globally.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = "_starloom_steps"
#: Per-source tables up to this many rows are broadcast; larger ones are joined by a shuffle.
BROADCAST_SOURCES = 10_000


def _uniform(*parts: Column) -> Column:
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11) + F.lit(0.5)) / F.lit(float(1 << 53))


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, exponent: float = 0.7,
                     growth: float = 1.0) -> DataFrame:
    """One row per source: ``source``, its ``size`` in UTF-8 bytes, and ``rate``,
    the mean number of repetitions that brings it to its target share.

    The target share is ``weights`` (sources not named get none of the mix) or,
    without weights, the source's size to the power ``exponent``. The mix holds
    ``growth`` times the input's bytes. A source without any bytes keeps rate 1.
    NULL is a source like any other.
    """
    sizes = docs.groupBy("source").agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).cast("long").alias("size"))
    if weights is None:
        share = F.pow(F.col("size").cast("double"), F.lit(exponent))
    else:
        share = F.lit(0.0)
        for name, weight in weights.items():
            share = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(weight))).otherwise(share)
    sizes = sizes.withColumn("share", F.when(F.col("size") > 0, share).otherwise(F.lit(0.0)))
    totals = sizes.agg(F.sum("size").alias("all_bytes"), F.sum("share").alias("all_shares"))  # one row
    rate = F.col("share") / F.col("all_shares") * F.col("all_bytes") * F.lit(growth) / F.col("size")
    return sizes.crossJoin(F.broadcast(totals)).select(
        "source", "size", F.when(F.col("size") > 0, F.coalesce(rate, F.lit(0.0))).otherwise(F.lit(1.0)).alias("rate"))


def poisson_steps(rate: Column) -> Column:
    """The distribution function of a Poisson variable at 0, 1, 2, ..., as far
    as doubles tell its values from 1. Its terms are summed from logarithms, so
    large means don't underflow."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 30).cast("int")
    start = F.struct((-rate).alias("log_p"), F.exp(-rate).alias("total"), F.array(F.exp(-rate)).alias("steps"))

    def add(a: Column, k: Column) -> Column:
        log_p = a["log_p"] + F.ln(rate / k)
        total = a["total"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), total.alias("total"),
                        F.concat(a["steps"], F.array(total)).alias("steps"))

    steps = F.aggregate(F.sequence(F.lit(1), last), start, add, lambda a: a["steps"])
    return F.when(rate > 0, steps).otherwise(F.array(F.lit(1.0)))


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` with each row repeated by its source's rate, in a global random
    order, and ``copy``, the repetition's number from 0.

    Rows with the same doc_id, NULL included, are repeated equally often. Extra
    columns are kept; one named copy is replaced. An empty table stays empty.
    """
    steps = rates.select(F.col("source").alias("_starloom_source"), poisson_steps(F.col("rate")).alias(_STEPS))
    if rates.count() <= BROADCAST_SOURCES:
        steps = F.broadcast(steps)
    copies = F.size(F.filter(_STEPS, lambda c: c < F.col("_starloom_u")))
    order = F.xxhash64("doc_id", "copy", F.lit(f"{seed}/order"))
    return (docs.drop("copy").withColumn("_starloom_u", _uniform(F.col("doc_id"), F.lit(f"{seed}/count")))
            .join(steps, F.col("source").eqNullSafe(F.col("_starloom_source")))
            .withColumn("_starloom_n", copies).where("_starloom_n > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("_starloom_n") - 1)))
            .drop("_starloom_source", "_starloom_u", "_starloom_n", _STEPS)
            # A random partition and a random order within it: no sampling pass over the texts.
            .withColumn("_starloom_order", order).repartition("_starloom_order")
            .sortWithinPartitions("_starloom_order").drop("_starloom_order"))
