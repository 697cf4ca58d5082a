"""First-wins selection of fact rows per event id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_event(rows: DataFrame, columns: Sequence[str], event_col: str = "event_id") -> DataFrame:
    """The lowest-seq row of each event id, as ``seq`` plus ``columns``.

    A grouped ``min_by`` aggregates partially on each task, so an event id
    shared by many rows (such as a file's rows without an id) never gathers
    all of its rows in one place.
    """
    cols = [c for c in columns if c not in ("seq", event_col)]
    first = rows.groupBy(event_col).agg(F.min_by(F.struct("seq", *cols), "seq").alias("_r"))
    return first.select(event_col, "_r.*")


def new_events(first: DataFrame, existing_events: DataFrame | None, lowest: str | None, highest: str | None,
               event_col: str = "event_id") -> DataFrame:
    """Drop events already stored; a stored event id is never loaded again.

    ``lowest`` and ``highest`` are the smallest and largest event id in
    ``first``. Only stored events between them can match, so the scan skips
    the others by their Parquet statistics.
    """
    if existing_events is None or lowest is None:
        return first
    stored = existing_events.where(F.col(event_col).between(lowest, highest)).select(event_col)
    return first.join(stored, event_col, "left_anti")
