"""Loading landed CSV sale rows into the star."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from starloom.operators.records import clean_cells, stage, with_event_id
from starloom.plans.load import LoadResult, load_batch
from starloom.plans.storage import Warehouse
from starloom.session import new_run_dir, remove_run_dir
from starloom.sources.landed import scan_landed
from starloom.spec import DEFAULT_FILE_GLOB, NA_TOKENS


def stage_landed(numbered: DataFrame, tokens=NA_TOKENS) -> DataFrame:
    """Numbered landed rows as staged records: missing values NULL, event
    ids stamped, values typed, keys hashed and every record judged."""
    return stage(with_event_id(clean_cells(numbered, tokens)))


def load_landed(warehouse: Warehouse, sale_rows: DataFrame, glob: str = DEFAULT_FILE_GLOB,
                batch_id: int | None = None, load_ts: dt.datetime | None = None,
                all_or_nothing: bool = False, tokens=NA_TOKENS, on_table_written=None) -> LoadResult:
    """Load the loadable rows of ``sale_rows`` as one batch. Seq continues
    after the highest seq the warehouse has loaded."""
    history = warehouse.batches()
    bid = batch_id if batch_id is not None else (history[-1].batch_id if history else 0) + 1
    start = max([b.max_seq for b in history if b.batch_id < bid], default=0)
    run = new_run_dir(warehouse.spark, "numbers")
    numbered = scan_landed(sale_rows, run, glob, start=start)
    result = load_batch(warehouse, stage_landed(numbered, tokens), batch_id=bid, load_ts=load_ts,
                        all_or_nothing=all_or_nothing, on_table_written=on_table_written)
    remove_run_dir(warehouse.spark, run)
    return result
