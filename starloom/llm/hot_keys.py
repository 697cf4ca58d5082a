"""Joins with tables of unique keys that stay even when a few keys hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_by_share(rows: DataFrame, keys: DataFrame, on: list[str], weight: str, total: int, most: int = 8000) -> DataFrame:
    """``rows`` joined with ``keys``, a stored table with one row for each key.

    ``weight`` is a column of ``keys`` that adds up to at most ``total``, so at most
    ``most`` keys can have more than the ``most``-th part of it. These are broadcast
    and their rows stay where they are; the rows of all other keys are shuffled.
    """
    frequent = F.col(weight) > F.lit(total / most)
    return rows.join(F.broadcast(keys.where(frequent)), on).unionByName(rows.join(keys.where(~frequent), on))
