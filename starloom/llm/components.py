"""Connected components of a table of links, by alternating star contractions.

Each round hangs every node's larger neighbours on its smallest neighbour, then
does the same for the smaller ones. Links only ever get shorter, and a few rounds
leave one star per component. No component is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import materialize, new_run_dir, remove_run_dir


def _stars(links: DataFrame) -> DataFrame:
    """Links (a, b) with a > b in; the same kind of links, each node's smallest neighbour at b, out."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    smallest = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return small.unionAll(smallest.select("a", F.col("m").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links``, a table of ids a and b: the
    smallest id that can be reached. Links to itself or with a NULL count for
    nothing; repeated links do no harm."""
    spark = links.sparkSession
    path = new_run_dir(spark, "links")
    now = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .distinct(), path)
    state, before = None, ()
    while state != before:
        before, last = state, path
        path = new_run_dir(spark, "links")
        now = materialize(_stars(now), path)
        remove_run_dir(spark, last)
        state = tuple(now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(
        now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
