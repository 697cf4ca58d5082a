"""Landed CSV sale rows: file selection and arrival-order numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.sequence import number_lines
from starloom.spec import DEFAULT_FILE_GLOB, SALE_COLUMNS


class NoMatchingFiles(Exception):
    """No landed file matches the loader's file-name pattern."""


def glob_regex(glob: str) -> str:
    """Java regex equivalent of a file-name glob with ``*`` and ``?``."""
    out = []
    for ch in glob:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append("\\Q" + ch + "\\E" if not ch.isalnum() else ch)
    return "^" + "".join(out) + r"\z"


def matches_glob(name: Column | str, glob: str = DEFAULT_FILE_GLOB) -> Column:
    """True when a file name fits the glob, case-sensitively."""
    c = F.col(name) if isinstance(name, str) else name
    return c.rlike(glob_regex(glob))


def loadable_rows(sale_rows: DataFrame, glob: str = DEFAULT_FILE_GLOB) -> DataFrame:
    """Rows of files whose name fits ``glob``; fails when no file fits."""
    rows = sale_rows.where(matches_glob("source_file", glob))
    if rows.limit(1).count() == 0:
        raise NoMatchingFiles(f"no landed file matches {glob!r}")
    return rows


def scan_landed(sale_rows: DataFrame, work_path: str, glob: str = DEFAULT_FILE_GLOB,
                start: int = 0, order: list | None = None) -> DataFrame:
    """Loadable rows numbered in arrival order: by file name (binary order),
    then line number, from ``start + 1``. Repeated rows keep their copies.

    ``order`` may put other columns first (such as a landing day), for loads
    that take files in batches.
    """
    return number_landed(loadable_rows(sale_rows, glob), work_path, start, order)


def number_landed(rows: DataFrame, work_path: str, start: int = 0, order: list | None = None) -> DataFrame:
    """``scan_landed`` for rows that are known to be loadable."""
    numbered = number_lines(rows, [*(order or []), "source_file"], "line_no", work_path, start=start)
    return numbered.select("seq", "source_file", "line_no", *SALE_COLUMNS,
                           *[c for c in (order or []) if isinstance(c, str)])
