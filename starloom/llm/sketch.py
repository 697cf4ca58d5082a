"""A bounded sketch of which values a table holds more than once."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def crowded(cells: DataFrame, size: int) -> np.ndarray:
    """One bit for each of ``size`` cells (a multiple of 32,768), set if ``cells``, a table
    with one number below ``size`` in each row, holds it more than once."""
    cell = (F.col(cells.columns[0]) + 1).alias("cell")  # Spark's bitmaps count from 1
    often = cells.select(cell).groupBy("cell").count().where("count > 1")
    maps = often.groupBy(F.bitmap_bucket_number("cell").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits"))
    sketch = np.zeros(size // 8, np.uint8)
    for bucket, bits in maps.collect():  # together no more than the sketch's size
        sketch[(bucket - 1) * 4096:bucket * 4096] = np.frombuffer(bits, np.uint8)
    return sketch


def is_crowded(sketch: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return (sketch[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).astype(bool)
