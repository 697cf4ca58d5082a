"""How the tokens of two vocabularies correspond, in each text and over a whole corpus.

Both vocabularies cut the same bytes into tokens. All tokens are sorted by where they
start; a group ends where the next start reaches the furthest end so far, since both
vocabularies end a token there. Within a group, tokens with overlapping bytes are
linked. How often the corpus links two ids tells which token of one vocabulary stands
for a token of the other.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.text_batches import add_columns, split_rows
from starloom.session import arrow_batches_upto, materialize, new_run_dir

#: At most so many pairs of ids can each have more than this part of all links. Their
#: counts, 17 bytes each, are broadcast; links of rarer pairs are joined.
FREQUENT = 2_000_000
#: Links that a task holds at once, unless a single text has more.
LINKS_AT_ONCE = 1_000_000

Encoder = Callable[[list[str]], list[list[int]]]


def _byte_level() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable Latin-1
    characters for themselves, those from 256 on for the other bytes in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def load(byte_level: bytes, pieces: bytes) -> tuple[tuple[Encoder, list[bytes]], tuple[Encoder, list[bytes]]]:
    """For each of the two vocabularies the function that encodes texts and its tokens' bytes.
    Both see the text with a space before it."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a = Tokenizer.from_str(byte_level.decode())
    a.encode_special_tokens = True  # their strings in a text are text
    of = _byte_level()
    a_bytes = [b""] * a.get_vocab_size()
    for token, i in a.get_vocab().items():
        a_bytes[i] = bytes(of[c] for c in token) if all(c in of for c in token) else token.encode()
    b = SentencePieceProcessor(model_proto=pieces)
    b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
               for i in range(b.get_piece_size())]

    def encode_a(texts: list[str]) -> list[list[int]]:
        return [e.ids for e in a.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]
    return (encode_a, a_bytes), (lambda texts: b.encode(texts, num_threads=1), b_bytes)


def groups(start: np.ndarray, end: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens' order by start, and the number of each one's group in that order."""
    order = np.lexsort((kind, start))
    reached = np.maximum.accumulate(end[order])
    breaks = np.ones(len(order), bool)
    breaks[1:] = start[order][1:] >= reached[:-1]
    return order, np.cumsum(breaks) - 1


def overlaps(a_start: np.ndarray, a_end: np.ndarray, b_start: np.ndarray, b_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a token of A and one of B that share bytes."""
    low, high = np.searchsorted(b_end, a_start, "right"), np.searchsorted(b_start, a_end)
    n = high - low
    a = np.repeat(np.arange(len(n)), n)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n) + low[a]


def _by_links(batches: Iterator[pa.RecordBatch], limit: int = LINKS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The batches in runs of rows that have about ``limit`` links; ``links`` is the last column."""
    for batch in batches:
        at = np.concatenate([[0], np.cumsum(batch.column(-1).value_lengths().to_numpy())])
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(at, at[start] + limit, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def _written(ids: int) -> np.ndarray:
    """Each id in digits with a comma, bar, semicolon or nothing after it; NUL fills the rest."""
    return np.array([f"{i}{mark}".encode() for mark in (",", "|", ";", "") for i in range(ids)])


def align_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """``docs`` with n_a, n_b and n_groups (how many tokens and groups its text has),
    ``groups`` (such as ``5,8|7;9|1,2``: ids of A, a bar, ids of B) and ``links`` (for each
    link the id of A times 2**32 plus the id of B), replacing columns of these names.

    A is the byte-level vocabulary in the JSON file ``byte_level``, B the sentencepiece
    model ``pieces``. The driver reads both files and sends them to the tasks. Special
    tokens are neither added nor looked for. A text has no tokens if it is NULL or empty,
    or if the tokens of A or B don't spell it exactly, with a space before it.
    """
    files = docs.sparkSession.sparkContext.broadcast((Path(byte_level).read_bytes(), Path(pieces).read_bytes()))

    def make():
        sides = load(*files.value)
        sizes = [np.array([len(t) for t in tokens]) for _, tokens in sides]
        written = _written(max(map(len, sizes)))
        width = len(written) // 4

        def align(batch: pa.RecordBatch) -> list[pa.Array]:
            texts = [t or "" for t in batch.column(0).to_pylist()]
            found = [encode(texts) for encode, _ in sides]
            same = [bool(t) and all(b"".join(map(tokens.__getitem__, ids[i])) == b" " + t.encode()
                                    for ids, (_, tokens) in zip(found, sides)) for i, t in enumerate(texts)]
            ids, starts, ends, counts = [], [], [], []
            for side, size in zip(found, sizes):
                kept = [x if s else [] for x, s in zip(side, same)]
                counts.append(np.array([len(x) for x in kept]))
                ids.append(np.fromiter(chain.from_iterable(kept), np.int64, int(counts[-1].sum())))
                ends.append(np.cumsum(size[ids[-1]]))
                starts.append(ends[-1] - size[ids[-1]])
            a, b = overlaps(starts[0], ends[0], starts[1], ends[1])
            first = np.concatenate([[0], np.cumsum(counts[0])])

            kind = np.repeat([0, 1], [len(ids[0]), len(ids[1])])
            order, group = groups(np.concatenate(starts), np.concatenate(ends), kind)
            again = np.lexsort((kind[order], group))  # A's tokens first in each group; stable, so by start
            token, kind, group = np.concatenate(ids)[order][again], kind[order][again], group[again]
            mark = np.zeros(len(token), np.int64)
            if len(token):
                mark[:-1] = np.where(group[1:] != group[:-1], 2, np.where(kind[1:] != kind[:-1], 1, 0))
            at = np.concatenate([[0], np.cumsum(counts[0] + counts[1])])
            mark[at[1:][np.diff(at) > 0] - 1] = 3
            n_groups = np.diff(np.concatenate([[0], np.cumsum(mark >= 2)])[at])
            lines = [written[mark[i:j] * width + token[i:j]].tobytes().translate(None, b"\0") for i, j in zip(at[:-1], at[1:])]
            return [pa.array(counts[0]), pa.array(counts[1]), pa.array(n_groups), pa.array(lines, pa.binary()).cast(pa.string()),
                    split_rows(ids[0][a] << 32 | ids[1][b], np.searchsorted(first, a, "right") - 1, len(texts), pa.int64())]
        return align

    return add_columns(docs, "n_a long, n_b long, n_groups long, groups string, links array<long>", make)


def link_counts(aligned: DataFrame) -> DataFrame:
    """(link, count, best) over all rows: how often two ids are linked, and whether no other
    id of A is linked more often with this id of B."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _by_links(batches):
            link, n = np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(link), pa.array(n)], names=["link", "count"])

    counts = aligned.select("links").mapInArrow(count, "link long, count long").groupBy("link").agg(F.sum("count").alias("count"))
    b = Window.partitionBy(F.col("link").bitwiseAND(0xFFFFFFFF))
    return counts.withColumn("best", F.col("count") == F.max("count").over(b))


def link_totals(aligned: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """``aligned``, a stored table with ``links``, with n_links instead, n_best (links that are
    the best of their id of B, ties included) and count_sum (the counts of all its links)."""
    spark = aligned.sparkSession
    work = new_run_dir(spark, "links")
    with arrow_batches_upto(spark, 8 * LINKS_AT_ONCE):
        counts = materialize(link_counts(aligned), f"{work}/counts")
    limit = (counts.agg(F.sum("count")).first()[0] or 0) / frequent
    # Not more than ``frequent`` rows can be above the limit
    known = counts.where(F.col("count") > limit).orderBy("link").toArrow()
    held = spark.sparkContext.broadcast([known[c].to_numpy() for c in ("link", "count", "best")])
    kept = aligned.select(
        F.monotonically_increasing_id().alias("row"), F.struct(*[c for c in aligned.columns if c != "links"]).alias("doc"), "links")

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link, count, best = held.value
        for batch in _by_links(batches):
            links = batch.column(2)
            n = links.value_lengths().to_numpy()
            row, own = np.repeat(np.arange(len(n)), n), links.flatten().to_numpy()
            at = np.searchsorted(link, own)
            at[at == len(link)] = 0
            has = link[at] == own if len(link) else np.zeros(len(own), bool)
            sums = np.zeros((2, len(n)), np.int64)
            np.add.at(sums[0], row[has], best[at[has]])
            np.add.at(sums[1], row[has], count[at[has]])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(n, pa.int64()), pa.array(sums[0]), pa.array(sums[1]),
                 split_rows(own[~has], row[~has], len(n), pa.int64())],
                names=["row", "doc", "n_links", "n_best", "count_sum", "rare"])

    doc = kept.schema["doc"].dataType.simpleString()
    with arrow_batches_upto(spark, 8 * LINKS_AT_ONCE):
        found = materialize(kept.mapInArrow(
            total, f"row long, doc {doc}, n_links long, n_best long, count_sum long, rare array<long>"), f"{work}/totals")
    rare = found.select("row", F.explode("rare").alias("link")).join(counts.where(F.col("count") <= limit), "link").groupBy("row").agg(
        F.count_if("best").alias("more_best"), F.sum("count").alias("more"))
    zero = F.lit(0).cast("long")
    return found.join(rare, "row", "left").select(
        "doc.*", "n_links", (F.col("n_best") + F.coalesce("more_best", zero)).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", zero)).alias("count_sum"))
