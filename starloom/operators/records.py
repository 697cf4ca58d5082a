"""Staging of sale records: cleaning, typing, keys and the load verdict.

A staged record keeps the 47 text fields (missing values as NULL), adds typed
values, parsed dates, the store and supplier business keys, and a
``reject_reason`` that is NULL exactly when the record may load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import (
    is_bad_date,
    missing_to_null,
    parse_mdy_date,
    store_key,
    supplier_key,
    to_decimal,
    to_whole,
)
from starloom.spec import DATE_FIELDS, DECIMAL_FIELDS, INT_FIELDS, NA_TOKENS, SALE_COLUMNS

# Typed value columns added to a staged record, by source field.
TYPED = {f: f"t_{f}" for f in ["id", *INT_FIELDS, *DECIMAL_FIELDS]}
DATES = {f: f"d_{name}" for f, name in DATE_FIELDS.items()}


def clean_cells(df: DataFrame, tokens: Sequence[str] = NA_TOKENS) -> DataFrame:
    """Replace missing-value tokens with NULL in the 47 sale fields."""
    keep = [c for c in df.columns if c not in SALE_COLUMNS]
    return df.select(*keep, *[missing_to_null(c, tokens).alias(c) for c in SALE_COLUMNS])


def with_event_id(df: DataFrame) -> DataFrame:
    """event_id = source_file + ':' + id, with 'None' for a missing id."""
    return df.withColumn(
        "event_id", F.concat(F.col("source_file"), F.lit(":"), F.coalesce(F.col("id"), F.lit("None")))
    )


def typed_columns() -> dict[str, F.Column]:
    cols = {TYPED["id"]: to_whole("id", "bigint")}
    for f in INT_FIELDS:
        cols[TYPED[f]] = to_whole(f, "int")
    for f, (p, s) in DECIMAL_FIELDS.items():
        cols[TYPED[f]] = to_decimal(f, p, s)
    for f, name in DATES.items():
        cols[name] = parse_mdy_date(f)
    return cols


def reject_reason(extra: dict[str, F.Column] | None = None) -> F.Column:
    """Every failed rule of a record, joined by '; '; NULL when none fails."""
    rules = dict(extra or {})
    rules["customer_email missing"] = F.col("customer_email").isNull()
    rules["seller_email missing"] = F.col("seller_email").isNull()
    rules["sale_date missing"] = F.col("sale_date").isNull()
    for f in DATE_FIELDS:
        rules[f"{f} not a month/day/year date"] = is_bad_date(f)
    for f, t in TYPED.items():
        rules[f"{f} not convertible"] = F.col(f).isNotNull() & F.col(t).isNull()
    parts = [F.when(cond, F.lit(msg)) for msg, cond in rules.items()]
    joined = F.concat_ws("; ", *parts)
    return F.when(joined != "", joined)


def stage(records: DataFrame, extra_rules: dict[str, F.Column] | None = None) -> DataFrame:
    """Typed, keyed and judged records.

    ``records`` holds seq, source_file, line_no, event_id and the 47 sale
    fields with missing values already NULL.
    """
    typed = records.withColumns(typed_columns())
    keyed = typed.withColumns({"store_key": store_key(), "supplier_key": supplier_key()})
    judged = keyed.withColumn("reject_reason", reject_reason(extra_rules))
    return judged.withColumn("is_valid", F.col("reject_reason").isNull())
