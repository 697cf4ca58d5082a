"""Column expressions used by the loader: cleaning, typing and business keys.

Every function returns a ``Column`` built from Spark's built-in functions, so
the work stays inside whole-stage code generation.
"""

from starloom.functions.cleaning import missing_to_null, normalize_key_field
from starloom.functions.conform import (
    calendar_columns,
    is_bad_date,
    parse_mdy_date,
    to_decimal,
    to_whole,
)
from starloom.functions.keys import hash_key, product_key, store_key, supplier_key

__all__ = [
    "missing_to_null", "normalize_key_field", "calendar_columns", "is_bad_date",
    "parse_mdy_date", "to_decimal", "to_whole", "hash_key", "product_key",
    "store_key", "supplier_key",
]
