"""Hashed business keys of stores, suppliers and products."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.cleaning import normalize_key_field
from starloom.spec import (
    KEY_SEPARATOR,
    PRODUCT_KEY_FIELDS,
    STORE_KEY_FIELDS,
    SUPPLIER_KEY_FIELDS,
)


def hash_key(parts: Sequence[Column | str]) -> Column:
    """Lower-case hex MD5 of the normalized parts joined by '|'.

    The separator is not escaped: moving a '|' from the end of one part to the
    start of the next yields the same key, as the stored keys expect.
    """
    return F.md5(F.concat_ws(KEY_SEPARATOR, *[normalize_key_field(p) for p in parts]))


def store_key() -> Column:
    return hash_key(STORE_KEY_FIELDS)


def supplier_key() -> Column:
    return hash_key(SUPPLIER_KEY_FIELDS)


def product_key(supplier_id: Column | str) -> Column:
    """Product key: six identity fields plus the supplier's surrogate id."""
    sid = F.col(supplier_id) if isinstance(supplier_id, str) else supplier_id
    return hash_key([*PRODUCT_KEY_FIELDS, sid.cast("string")])
