"""Missing-value and key-field cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.spec import KEY_WHITESPACE, NA_TOKENS


def missing_to_null(c: Column | str, tokens: Sequence[str] = NA_TOKENS) -> Column:
    """NULL when the cell is NULL or exactly one of ``tokens``, else the cell.

    Matching is exact and case-sensitive, so ``' NA'`` and ``' '`` stay text.
    """
    if not tokens:
        return F.col(c) if isinstance(c, str) else c
    if isinstance(c, str):
        # One SQL expression per column keeps plan building cheap for wide rows.
        name = "`" + c.replace("`", "``") + "`"
        listed = ", ".join("'" + t.replace("\\", "\\\\").replace("'", "\\'") + "'" for t in tokens)
        return F.expr(f"CASE WHEN {name} IN ({listed}) THEN NULL ELSE {name} END")
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def normalize_key_field(c: Column | str) -> Column:
    """Key-field form used inside hashes: NULL becomes '' and surrounding
    Unicode whitespace is removed; inner text, case and '|' are kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.btrim(F.coalesce(c.cast("string"), F.lit("")), F.lit(KEY_WHITESPACE))
