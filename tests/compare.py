"""Result comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

INPUT_TABLES = ["sale_rows", "sale_messages", "source_files", "sale_topic_messages"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the folder's input tables as views."""
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral() else format(v.normalize(), "f")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return str(v)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def _sort_key(row: tuple) -> tuple:
    return tuple((x is None, str(x)) for x in row)


def same_rows(a: list[tuple], b: list[tuple], ordered: bool = False) -> tuple[bool, str]:
    if ordered:
        ok = a == b
    else:
        ok = sorted(a, key=_sort_key) == sorted(b, key=_sort_key)
    if ok:
        return True, ""
    sa, sb = set(a), set(b)
    return False, f"rows {len(a)} vs {len(b)}; only spark: {list(sa - sb)[:3]}; only sql: {list(sb - sa)[:3]}"
