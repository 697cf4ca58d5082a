"""Find benchmark questions and answers inside documents.

One Aho-Corasick automaton holds every window of consecutive benchmark words.
Each document is normalised and scanned once, whatever the number of items, and
hits are mapped back to character offsets of the original text. A benchmark too large
for one automaton is dealt over several, and the documents are scanned with each in turn.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from starloom.llm.text_batches import WORD_BYTES, add_columns
from starloom.session import materialize, new_run_dir

#: What each byte of UTF-8 text becomes: part of a word, or a blank.
NORMAL = bytes(int(b) or 32 for b in WORD_BYTES)

#: Benchmark text in one automaton. It takes about 500 times as many bytes in each task.
AUTOMATON_BYTES = 1 << 19

#: ``runs`` are runs of hit words: the first word, the one after the last, and the same in characters.
FOUND = "n_words long, items array<string>, runs array<struct<first: long, last: long, start: long, end: long>>"
_ITEMS, _RUNS = "_starloom_items", "_starloom_runs"

_automata: dict[str, ahocorasick.Automaton] = {}


def _windows(text: str, width: int) -> Iterator[tuple[str, int]]:
    """The item's windows as normalised text between blanks, with their number of words."""
    words = text.encode().translate(NORMAL).split()
    for i in range(max(1, len(words) - width + 1) if words else 0):
        part = words[i:i + width]
        yield (b" " + b" ".join(part) + b" ").decode("latin-1"), len(part)


def _automaton(token: str, items: list[tuple[str, str]], width: int) -> ahocorasick.Automaton:
    """Built once per Python worker."""
    if token not in _automata:
        found: dict[str, tuple[int, int, set[str]]] = {}
        for item, text in items:
            for window, n in _windows(text, width):
                found.setdefault(window, (len(window), n, set()))[2].add(item)
        automaton = ahocorasick.Automaton()
        for window, value in found.items():
            automaton.add_word(window, value)
        if found:
            automaton.make_automaton()
        _automata.clear()
        _automata[token] = automaton
    return _automata[token]


def _hit_runs(raw: bytes, hit: np.ndarray) -> list[dict[str, int]]:
    """Runs of hit words, with their character offsets in the original text."""
    data = np.frombuffer(raw, np.uint8)
    word = np.concatenate(([0], np.frombuffer(raw.translate(NORMAL), np.uint8) != 32, [0])).astype(np.int8)
    edge = np.diff(word)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    run = np.diff(np.concatenate(([0], hit, [0])).astype(np.int8))
    chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    return [{"first": int(a), "last": int(b), "start": int(chars[starts[a]]), "end": int(chars[ends[b - 1]])}
            for a, b in zip(np.flatnonzero(run == 1), np.flatnonzero(run == -1))]


def scan_text(text: str | None, automaton: ahocorasick.Automaton) -> tuple[int, list[str], list[dict[str, int]]]:
    """Words, items found and runs of hit words of one text."""
    raw = (text or "").encode()
    words = raw.translate(NORMAL).split()
    if not words or not len(automaton):
        return len(words), [], []
    normal = b" " + b" ".join(words) + b" "
    found = [(end, value) for end, value in automaton.iter(normal.decode("latin-1"))]
    if not found:
        return len(words), [], []
    blanks = np.flatnonzero(np.frombuffer(normal, np.uint8) == 32)
    first = np.searchsorted(blanks, [end - length + 1 for end, (length, _, _) in found])
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, first + [n for _, (_, n, _) in found], -1)
    hit = np.cumsum(change[:-1]) > 0
    return len(words), sorted(set().union(*(v[2] for _, v in found))), _hit_runs(raw, hit)


def _with_hits(docs: DataFrame, items: DataFrame, width: int) -> DataFrame:
    """``docs`` with FOUND, by one automaton of all ``items`` (item_id, text)."""
    token, shared = uuid.uuid4().hex, docs.sparkSession.sparkContext.broadcast([tuple(r) for r in items.collect()])
    kinds = [f.dataType for f in T.StructType.fromDDL(FOUND)]

    def make():
        automaton = _automaton(token, shared.value, width)

        def scan(batch: pa.RecordBatch) -> list[pa.Array]:
            columns = zip(*(scan_text(t.as_py(), automaton) for t in batch.column(0)))
            return [pa.array(column, to_arrow_type(kind)) for column, kind in zip(columns, kinds)]
        return scan

    return add_columns(docs, FOUND, make)


def _joined(runs: Column) -> Column:
    """Runs of words in order, put together where they overlap or touch."""
    def add(done: Column, run: Column) -> Column:
        before = F.try_element_at(done, F.lit(-1))
        longer = F.struct(before["first"].alias("first"), F.greatest(before["last"], run["last"]).alias("last"),
                          before["start"].alias("start"), F.greatest(before["end"], run["end"]).alias("end"))
        return F.when(before["last"] >= run["first"], F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer))
                      ).otherwise(F.concat(done, F.array(run)))
    return F.aggregate(F.array_sort(runs), F.slice(runs, 1, 0), add)


def scan_documents(docs: DataFrame, benchmark: DataFrame, width: int = 10,
                   automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """``docs`` with n_words, n_hit, items, spans and contaminated.

    ``items`` are the ids, as strings in order, of the benchmark items that have
    a window of ``width`` consecutive words in the text; an item with fewer words
    is one window. ``spans`` are the hit passages as character offsets, and
    ``contaminated`` tells whether there is any. NULL and empty texts have no
    words. Every row is kept, repeated rows too, and other columns stay; those
    with a name given here are replaced. Items without an id or words find nothing.
    A benchmark of more than about ``automaton_bytes`` takes several scans.
    """
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    scans = max(1, -(-size // automaton_bytes))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(scans))
    for n in range(scans):
        docs = _with_hits(docs, items.where(part == n), width)
        if n:
            docs = docs.withColumns({"items": F.array_sort(F.array_union("items", _ITEMS)), "runs": _joined(F.concat("runs", _RUNS))})
        if n < scans - 1:
            # Written, so that a task holds one automaton at a time
            docs = materialize(docs.drop(_ITEMS, _RUNS), new_run_dir(docs.sparkSession, "scan")).withColumnsRenamed(
                {"items": _ITEMS, "runs": _RUNS})
    hit = F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r["last"] - r["first"])
    spans = F.transform("runs", lambda r: F.struct(r["start"].alias("start"), r["end"].alias("end")))
    kept = [c for c in docs.columns if c not in (_ITEMS, _RUNS, "runs", "items", "n_hit", "spans", "contaminated")]
    return docs.select(*kept, hit.alias("n_hit"), "items", spans.alias("spans"), (F.size("runs") > 0).alias("contaminated"))
