"""Passages that repeat across documents, exactly or nearly.

Every paragraph (line) with enough words gets a MinHash signature. Bands of it,
tuned for high recall, bring similar paragraphs together; exact Jaccard similarity
of their five-word runs decides, and linked paragraphs form one class, of which
the first occurrence stays.

Passages that cross line breaks or are only part of a line are found word by word:
every run of enough words that another document has too, whatever its lines. The
smallest hash of a few words in such a run is the same in both documents, so only
runs around hashes that several documents share are compared. Neighbouring runs
that the same documents have are one passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.similar_sets import similar_classes, small, tune_bands
from starloom.llm.sketch import crowded, is_crowded
from starloom.llm.text_batches import WORD_BYTES, hash_runs, mix, shingles, slices, split_rows, text_bytes, word_edges, words
from starloom.session import materialize, new_run_dir, remove_run_dir

#: Cells of the sketch of word hashes, one bit each (32 MB). Hashes that share a cell by
#: chance are compared for nothing, which changes no result.
CELLS = 1 << 28

SCHEMA = ("doc_id long, paragraph int, start long, end long, n_words long, "
          "same long, keys array<long>, shingles array<int>")


def min_hash(hashes: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """For each set of hashes, the smallest value under each of ``size`` scramblings."""
    out = np.empty((len(first) - 1, size), np.uint64)
    for i in range(size):
        out[:, i] = np.minimum.reduceat(mix(hashes ^ mix(np.uint64([i + 1]))), first[:-1])
    return out


def paragraph_rows(batch: pa.RecordBatch, min_words: int, bands: int, rows: int, width: int = 5) -> pa.RecordBatch:
    """The paragraphs of a batch of doc_id and text that have ``min_words`` words."""
    data, at = text_bytes(batch.column(1))
    edges = np.unique(np.concatenate((at, np.flatnonzero(data == 10) + 1)))
    hashes, first = words(data, edges)
    chosen = np.flatnonzero(np.diff(first) >= min_words)
    doc = np.searchsorted(at, edges[chosen], "right") - 1
    chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    n = np.diff(first)[chosen]
    inside = np.repeat(first[chosen] - np.cumsum(n) + n, n) + np.arange(n.sum())
    hashes, first = hashes[inside], np.concatenate(([0], np.cumsum(n)))
    found, of, _ = shingles(hashes, first, width)
    keys = np.zeros((len(chosen), bands), np.uint64)
    if len(chosen):
        signature = min_hash(found, np.searchsorted(of, np.arange(len(chosen) + 1)), bands * rows).reshape(-1)
        starts = np.arange(0, len(signature), rows)
        keys = mix(hash_runs(signature, starts, starts + rows).reshape(-1, bands) + np.arange(bands, dtype=np.uint64))
    end = edges[chosen + 1] - (data[edges[chosen + 1] - 1] == 10) if len(chosen) else chosen
    return pa.RecordBatch.from_arrays([
        batch.column(0).take(pa.array(doc)), pa.array(chosen - np.searchsorted(edges, at)[doc], pa.int32()),
        pa.array(chars[edges[chosen]] - chars[at[doc]]), pa.array(chars[end] - chars[at[doc]]), pa.array(n, pa.int64()),
        pa.array(hash_runs(hashes, first[:-1], first[1:]).view(np.int64)),
        split_rows(keys.reshape(-1).view(np.int64), np.repeat(np.arange(len(chosen)), bands), len(chosen), pa.int64()),
        split_rows((found >> np.uint64(32)).astype(np.uint32).view(np.int32), of, len(chosen), pa.int32())],
        names=["doc_id", "paragraph", "start", "end", "n_words", "same", "keys", "shingles"])


def _runs(data: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Each run of ``size`` words within a text: its hash, its text, its first word
    (counted over all texts) and the smallest hash of eight words in it."""
    hashes, first = words(data, at)
    count = np.maximum(np.diff(first) - size + 1, 0)
    doc = np.repeat(np.arange(len(count)), count)
    start = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count) + first[:-1][doc]
    few = min(8, size)
    begin = np.arange(max(len(hashes) - few + 1, 0))
    least, wide = hash_runs(hashes, begin, begin + few), 1
    while wide < size - few + 1:
        step = min(wide, size - few + 1 - wide)
        least, wide = np.minimum(least[:-step], least[step:]), wide + step
    return hash_runs(hashes, start, start + size), doc, start, least[start]


#: Neighbouring runs of a text with the same smallest hash: the hash of them all, that of the
#: first run, whether a run comes twice, and each run's hash, first line, start and end.
STRETCHES = ("doc_id long, row long, least long, stretch long, at long, n int, run long, loops boolean, "
             "runs array<long>, lines array<int>, starts array<int>, ends array<int>")


def _stretches(part: pa.RecordBatch, size: int, shared: np.ndarray) -> pa.RecordBatch:
    """The stretches of a batch of doc_id, text and row whose smallest hash is in the sketch ``shared``."""
    data, at = text_bytes(part.column(1))
    run, doc, start, least = _runs(data, at, size)
    near = is_crowded(shared, (least % np.uint64(CELLS)).astype(np.int64))
    run, doc, start, least = run[near], doc[near], start[near], least[near]
    new = np.ones(len(run), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1) | (least[1:] != least[:-1])
    first, of = np.flatnonzero(new), np.cumsum(new) - 1
    n = np.diff(np.append(first, len(run)))
    order = np.lexsort((run, of))
    twice = order[1:][(run[order[1:]] == run[order[:-1]]) & (of[order[1:]] == of[order[:-1]])]
    begins, ends = word_edges(WORD_BYTES[data], at)
    chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    lines = np.concatenate(([0], np.cumsum(data == 10)))
    begin, end, text = begins[start], ends[start + size - 1], at[doc]

    def lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
        return split_rows(values, of, len(first), kind)

    return pa.RecordBatch.from_arrays([
        part.column(0).take(pa.array(doc[first])), part.column(2).take(pa.array(doc[first])), pa.array(least[first].view(np.int64)),
        pa.array(hash_runs(run, first, first + n).view(np.int64)), pa.array((start - np.searchsorted(begins, text))[first]),
        pa.array(n, pa.int32()), pa.array(run[first].view(np.int64)), pa.array(np.bincount(of[twice], minlength=len(first)) > 0),
        lists(run.view(np.int64), pa.int64()), lists(lines[begin] - lines[text], pa.int32()),
        lists(chars[begin] - chars[text], pa.int32()), lists(chars[end] - chars[text], pa.int32())],
        names=["doc_id", "row", "least", "stretch", "at", "n", "run", "loops", "runs", "lines", "starts", "ends"])


def _common_parts(stretches: DataFrame, copies: DataFrame, hashes: DataFrame, work: str) -> DataFrame:
    """The parts of different stretches with one of ``hashes`` whose runs the same documents
    have: ``from`` and ``to`` in the stretch, the first run, who has them, and where a
    stretch begins that holds their first occurrence in the same place."""
    some = small(hashes.select("least"))
    runs = stretches.join(some, "least").groupBy("stretch").agg(F.first("runs").alias("runs"))
    each = materialize(copies.drop("run").join(some, "least").join(runs, "stretch"), f"{work}/differing").select(
        "stretch", "first", "last", "occurrences", "docs", F.posexplode("runs").alias("i", "run"))
    repeated = each.groupBy("run").agg(
        F.min(F.struct("first.doc_id", (F.col("first.at") + F.col("i")).alias("at"))).alias("first"), F.max("last").alias("last"),
        F.sum("occurrences").alias("occurrences"), F.bit_xor("docs").alias("docs")).where("first.doc_id < last").drop("last")
    found = each.select("stretch", "i", "run").join(repeated, "run").withColumn(
        "first", F.struct("first.doc_id", (F.col("first.at") - F.col("i")).alias("at")))
    order = Window.partitionBy("stretch").orderBy("i")
    told = F.struct("docs", "occurrences", "first")
    new = F.coalesce((told != F.lag(told).over(order)) | (F.col("i") != F.lag("i").over(order) + 1), F.lit(True))
    return found.withColumn("new", new.cast("int")).withColumn("part", F.sum("new").over(order)).groupBy("stretch", "part").agg(
        F.min("i").alias("from"), F.max("i").alias("to"), F.min_by("run", "i").alias("run"), F.min("docs").alias("docs"),
        F.min("occurrences").alias("occurrences"), F.min("first").alias("first")).drop("part")


def shared_runs(texts: DataFrame, size: int) -> DataFrame:
    """The longest passages made of runs of ``size`` words that several documents
    have, with the columns of ``repeated_passages``. Passages overlap where the
    documents that share the words change.

    Neighbouring runs with the same smallest hash are one stretch. Equal runs lie in
    stretches with the same smallest hash, so only where such stretches differ are their
    runs compared one by one, and once for all copies of a stretch.
    """
    work = new_run_dir(texts.sparkSession, "runs")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                _, doc, _, least = _runs(*text_bytes(part.column(1)), size)
                order = np.lexsort((least, doc))
                doc, least = doc[order], least[order]
                new = np.ones(len(doc), bool)
                new[1:] = (doc[1:] != doc[:-1]) | (least[1:] != least[:-1])
                yield pa.RecordBatch.from_arrays([pa.array((least[new] % np.uint64(CELLS)).astype(np.int64))], names=["cell"])

    # Texts stay where they are: the sketch tells every task which hashes several of them may have
    shared = texts.sparkSession.sparkContext.broadcast(crowded(texts.mapInArrow(anchors, "cell long"), CELLS))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                yield _stretches(part, size, shared.value)

    numbered = texts.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    stretches = materialize(numbered.mapInArrow(cut, STRETCHES), f"{work}/stretches")
    # What the copies of a stretch have in common; "first" is where the first one begins
    copies = materialize(stretches.groupBy("least", "stretch").agg(
        F.min(F.struct("doc_id", "at")).alias("first"), F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("occurrences"),
        F.bit_xor(F.xxhash64("doc_id")).alias("docs"), F.min("run").alias("run"), F.min("n").alias("n"),
        F.max("loops").alias("loops")), f"{work}/copies")
    hashes = materialize(copies.groupBy("least").agg(
        F.min("first.doc_id").alias("low"), F.max("last").alias("high"),
        ((F.min("stretch") < F.max("stretch")) | F.max("loops")).alias("differ")).where("low < high").select("least", "differ"),
        f"{work}/hashes")
    whole = materialize(copies.join(small(hashes.where("NOT differ")), "least").select(
        "stretch", F.lit(0).alias("from"), (F.col("n") - 1).alias("to"), "run", "docs", "occurrences", "first"), f"{work}/whole")
    parts = materialize(_common_parts(stretches, copies, hashes.where("differ"), work), f"{work}/parts")
    cut_up = materialize(parts.select("stretch").distinct(), f"{work}/cut")

    # Only stretches that are shared in parts need the places of all their runs
    ends_of = stretches.select("doc_id", "row", "stretch", "at", F.col("lines")[0].alias("paragraph"), F.col("starts")[0].alias("start"),
                               F.element_at("ends", -1).alias("end")).join(small(whole), "stretch")
    inside = stretches.drop("run", "runs").join(small(cut_up), "stretch", "left_semi").join(small(parts), "stretch").withColumns({
        "paragraph": F.col("lines")[F.col("from")], "start": F.col("starts")[F.col("from")], "end": F.col("ends")[F.col("to")]})
    # Parts of a text that follow each other and are shared by the same documents are one passage
    hits = ends_of.unionByName(inside.select(ends_of.columns)).select(
        "doc_id", "row", "run", "docs", "occurrences", (F.struct("doc_id", "at") != F.col("first")).alias("removed"),
        (F.col("at") + F.col("from")).alias("from"), (F.col("at") + F.col("to")).alias("to"), "paragraph", "start", "end")
    order = Window.partitionBy("row").orderBy("from")
    told = F.struct("docs", "occurrences", "removed")
    new = F.coalesce((told != F.lag(told).over(order)) | (F.col("from") != F.lag("to").over(order) + 1), F.lit(True))
    return hits.withColumn("new", new.cast("int")).withColumn("passage", F.sum("new").over(order)).groupBy("row", "passage").agg(
        F.min("doc_id").alias("doc_id"), F.min("paragraph").alias("paragraph"), F.min("start").cast("long").alias("start"),
        F.max("end").cast("long").alias("end"), (F.max("to") - F.min("from") + size).alias("n_words"), F.min_by("run", "from").alias("run"),
        F.min("occurrences").alias("occurrences"), F.min("removed").alias("removed")).select(
        "doc_id", "paragraph", "start", "end", "n_words", F.xxhash64("run", "n_words").alias("class_id"), "occurrences", "removed")


def repeated_passages(docs: DataFrame, min_words: int = 40, similarity: float = 0.8, hashes: int = 64,
                      recall: float = 0.995) -> DataFrame:
    """One row for each occurrence of a passage that several documents have:
    doc_id, paragraph (the number of its first line, from 0), start and end in code
    points, n_words, class_id, occurrences (of the whole class), and
    ``removed``, false only for the class's first occurrence by doc_id and position.

    A passage is a line that is similar in several documents, or any words that are
    the same in several, across lines or inside one. The latter are left out where
    whole lines say the same of all their occurrences. An edited copy that no single
    line holds is found as far as ``min_words`` words in a row are the same. Passages
    of fewer than ``min_words`` words are left alone, as are those that only one
    document repeats. NULL or empty texts have no passages; rows with a NULL
    doc_id are left out. Rows that repeat a doc_id count as one document. Only
    doc_id and text are read.
    """
    bands, rows = tune_bands(similarity, hashes, recall)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                yield paragraph_rows(part, min_words, bands, rows)

    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    paragraphs = new_run_dir(docs.sparkSession, "paragraphs")
    found = materialize(texts.mapInArrow(cut, SCHEMA), paragraphs)
    place = F.struct("doc_id", "paragraph")
    items = found.select(F.col("same").alias("id"), "keys", "shingles")
    classes = found.drop("keys", "shingles").join(
        similar_classes(items, similarity).withColumnRenamed("id", "same"), "same", "left").withColumn(
        "class_id", F.coalesce("component", "same")).drop("component", "same")
    repeated = classes.groupBy("class_id").agg(
        F.min(place).alias("first"), F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("occurrences")).where(
        "first.doc_id < last")
    lines = materialize(classes.join(repeated, "class_id").select(
        "doc_id", "paragraph", "start", "end", "n_words", "class_id", "occurrences", (place != F.col("first")).alias("removed")),
        new_run_dir(docs.sparkSession, "lines"))
    remove_run_dir(docs.sparkSession, paragraphs)
    runs = materialize(shared_runs(texts, min_words), new_run_dir(docs.sparkSession, "passages"))
    line, run = lines.alias("line"), runs.alias("run")
    inside = ((F.col("run.doc_id") == F.col("line.doc_id")) & (F.col("run.start") >= F.col("line.start"))
              & (F.col("run.end") <= F.col("line.end")) & (F.col("run.removed") == F.col("line.removed")))
    more = run.join(line, inside, "left_anti").select("class_id").distinct()
    return lines.unionByName(runs.join(more, "class_id", "left_semi"))
