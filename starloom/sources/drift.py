"""Which fields the sale events carry, and with which JSON types.

The loader reads the fields it knows and ignores everything else, so a renamed,
missing or retyped field goes unnoticed there.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.sources.messages import decode
from starloom.spec import EVENT_FIELDS, SALE_COLUMNS

EXPECTED = [*SALE_COLUMNS, *EVENT_FIELDS]
FOUND = "field string, json_type string, messages bigint, first_offset bigint, last_offset bigint"


class _Members(list):
    """The (name, value) pairs of a JSON object, repeated names included."""


_TYPES = {str: "string", float: "number", bool: "boolean", type(None): "null", _Members: "object", list: "array"}


def field_types(value: str) -> set[tuple[str, str]]:
    """(name, type) of the members of a JSON object, and (name, 'absent') for
    each expected field that it lacks."""
    members = json.loads(value, object_pairs_hook=_Members, parse_int=float)
    found = {(name.encode(errors="replace").decode(), _TYPES[type(v)]) for name, v in members}
    names = {name for name, _ in found}
    return found | {(name, "absent") for name in EXPECTED if name not in names}


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen: dict[tuple[str, str], tuple[int, int, int]] = {}
        for at, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            for key in field_types(value):
                n, low, high = seen.get(key, (0, at, at))
                seen[key] = n + 1, min(low, at), max(high, at)
        rows = [(*key, *counts) for key, counts in seen.items()]
        columns = list(zip(*rows)) or [()] * 5
        kinds = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         names=["field", "json_type", "messages", "first_offset", "last_offset"])


def event_field_types(messages: DataFrame) -> DataFrame:
    """One row for each member name and JSON type among the messages that are JSON
    objects: how many have it, and the first and last offset. Expected fields that
    some lack have a row of type 'absent'. Every task counts its own messages first."""
    objects = decode(messages).where("ok").select("msg_offset", "value")
    return objects.mapInArrow(_count, FOUND).groupBy("field", "json_type").agg(
        F.sum("messages").alias("messages"), F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset")).select(
        "field", "json_type", F.col("field").isin(EXPECTED).alias("expected"), "messages", "first_offset", "last_offset")
