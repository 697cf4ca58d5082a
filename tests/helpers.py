"""Builders of small hand-made inputs for the tests."""

from __future__ import annotations

import json

from starloom.spec import SALE_COLUMNS


def sale_row(source_file: str, line_no: int, **cells) -> tuple:
    """One sale_rows row; unnamed cells are NULL."""
    return (source_file, line_no, *[cells.get(c) for c in SALE_COLUMNS])


def sale_rows(spark, rows):
    schema = "source_file string, line_no bigint, " + ", ".join(f"{c} string" for c in SALE_COLUMNS)
    return spark.createDataFrame(rows, schema)


def message(offset: int, partition: int = 0, received_at=None, value=None, **fields):
    """One sale_messages row whose value is a JSON object of ``fields``
    (unless ``value`` gives the raw text)."""
    import datetime as dt

    ts = received_at or dt.datetime(2024, 3, 3, 0, 0, 0) + dt.timedelta(seconds=offset)
    return (offset, partition, ts, value if value is not None else json.dumps(fields))


def messages(spark, rows):
    return spark.createDataFrame(rows, "msg_offset bigint, topic_partition int, received_at timestamp_ntz, value string")
