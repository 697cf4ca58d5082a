"""Taking one landed file back out of a loaded star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.scd1 import reduce_batch
from starloom.plans import dimensions
from starloom.plans.load import keyed_rows
from starloom.plans.salvage import open_quarantine
from starloom.plans.storage import LAST_SEQ, Warehouse
from starloom.sources.landed import matches_glob
from starloom.spec import DEFAULT_FILE_GLOB


def latest_file(source_files: DataFrame, glob: str = DEFAULT_FILE_GLOB) -> str | None:
    """The loadable file that landed last; of several, the one with the highest name."""
    last = source_files.where(matches_glob("file_name", glob)).agg(F.max(F.struct("landed_at", "file_name")).alias("f"))
    return last.select("f.file_name").first()[0]


def withdraw_file(warehouse: Warehouse, valid: DataFrame, source_file: str, target: Warehouse) -> Warehouse:
    """Write the star as it is without ``source_file`` into the empty ``target``;
    ``warehouse`` stays as it was, so readers can switch when all is written.

    ``valid`` holds the valid staged records that were loaded. The file's facts and
    quarantined rows go, and so do dimension rows that no other file carries. The
    other dimension rows keep their id and created_at; those that the file carried
    take their attributes from the last record of the other files. Files withdrawn
    before stay out: ``target`` lists them all.
    """
    from_file = F.col("source_file").eqNullSafe(F.lit(source_file))
    gone = [r.source_file for r in warehouse.small_table("_withdrawn", "source_file string")]
    stays = ~from_file
    for name in gone:
        stays &= ~F.col("source_file").eqNullSafe(F.lit(name))
    keyed = keyed_rows(valid, warehouse.current("dim_supplier"))
    for make in [*dimensions.INDEPENDENT, dimensions.product]:
        spec = make()
        old = warehouse.current(spec.table, keep_internal=True)
        touched = keyed.where(from_file).select(spec.key.alias("_touched")).distinct()
        others = keyed.where(stays).join(touched, spec.key == F.col("_touched"), "left_semi")
        restored = reduce_batch(others, spec).select(
            spec.key_col, *[F.col(f"_a.{n}").alias(n) for n in spec.attrs], F.col("_batch_last_seq").alias(LAST_SEQ)
        ).join(old.select(spec.key_col, spec.id_col, "created_at"), spec.key_col)
        kept = old.join(touched, F.col(spec.key_col) == F.col("_touched"), "left_anti")
        target.write(spec.table, kept.unionByName(restored), 1)
    target.write("fact_sales", warehouse.current("fact_sales").where(~from_file), 1)
    target.write("quarantine", open_quarantine(warehouse).where(~from_file), 1)
    for name in {*gone, source_file}:
        target.add_to_small_table("_withdrawn", "source_file string", (name,))
    last = warehouse.batches()[-1]
    target.commit(1, last.load_ts, max(b.max_seq for b in warehouse.batches()))
    return target
