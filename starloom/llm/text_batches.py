"""Whole columns of text as flat byte arrays: slicing, words and word hashes.

Tasks read Arrow batches. A batch's texts lie one after another in one buffer,
so numpy finds and hashes the words of many documents in a few passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Text handled at once; a single longer document is handled alone.
SLICE_BYTES = 1_000_000

#: Each byte of UTF-8 text as words see it: A-Z in lower case, digits, a-z and the
#: bytes of non-ASCII characters as they are, everything else 0.
WORD_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 0
                       for b in range(256)], np.uint8)
#: The same for words that only blanks divide.
TOKEN_BYTES = np.array([0 if b == 32 or 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
# NUL is a character of its own in blank-divided text
TOKEN_BYTES[0] = 255

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _FACTOR)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def of(factor: np.uint64) -> np.ndarray:
        out = np.full(size, factor, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return of(_FACTOR), of(_INVERSE)


def hash_runs(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``codes[start:end]``, which depends on the codes
    and their order only, not on where the run lies."""
    up, down = _powers(1 << max(16, (len(codes) + 1).bit_length()))
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:len(codes)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def byte_runs(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each whole text."""
    return hash_runs(_BYTE_CODES[data], at[:-1], at[1:])


def shingles(hashes: np.ndarray, first: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct runs of ``width`` words in each text: their hashes, the text
    each belongs to, and how often it has them. Fewer words make one run."""
    count = np.diff(first)
    runs = np.where(count > 0, np.maximum(count - width + 1, 1), 0)
    doc = np.repeat(np.arange(len(count)), runs)
    starts = np.arange(len(doc)) - np.repeat(np.cumsum(runs) - runs, runs) + first[:-1][doc]
    found = hash_runs(hashes, starts, np.minimum(starts + width, first[1:][doc]))
    order = np.lexsort((found, doc))
    found, doc = found[order], doc[order]
    new = np.flatnonzero(np.concatenate((np.ones(min(1, len(doc)), bool), (found[1:] != found[:-1]) | (doc[1:] != doc[:-1]))))
    return found[new], doc[new], np.diff(np.append(new, len(doc)))


def split_rows(values: np.ndarray, row: np.ndarray, rows: int, kind: pa.DataType) -> pa.Array:
    """A list column from values sorted by their row."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(rows + 1)), pa.int32()), pa.array(values, kind))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins, with the end at last.
    NULL is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, at, data = column.buffers()
    at = np.frombuffer(at, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, text: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts add up to about ``limit`` bytes."""
    _, at = text_bytes(batch.column(text))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(at, at[start] + limit, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def word_edges(seen: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends in bytes that are 0 between words."""
    if not len(seen):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = seen != 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = np.flatnonzero(np.diff(at))  # a word ends with its text
    first[at[full]] = inside[at[full]]
    last[at[full + 1] - 1] = inside[at[full + 1] - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def words(data: np.ndarray, at: np.ndarray, kinds: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of each word, and the number of the first word of each
    text, with the number of words at last."""
    seen = kinds[data]
    starts, ends = word_edges(seen, at)
    return hash_runs(_BYTE_CODES[seen], starts, ends), np.searchsorted(starts, at)


def add_columns(df: DataFrame, ddl: str, make: Callable[[], Callable[[pa.RecordBatch], Sequence[pa.Array]]],
                text: str = "text") -> DataFrame:
    """``df`` with the columns of ``ddl``, replacing any of the same names.

    ``make()`` runs once in each task and gives the function that computes the
    new columns of a slice of rows. That function gets the texts as column 0.
    """
    new = StructType.fromDDL(ddl)
    kept = df.drop(*new.names)
    at = [c.lower() for c in kept.columns].index(text.lower())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for part in slices(batch, at):
                found = compute(part.select([at]))
                yield pa.RecordBatch.from_arrays([*part.columns, *found], names=[*part.schema.names, *new.names])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, *new.fields]))
