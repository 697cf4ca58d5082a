"""Near-duplicate documents by ProbMinHash.

A document is a set of runs of five words. It gets one signature of the plain set
and, if it has some runs more than once, another that weights them by how often.
Each run sends a Poisson stream of arrivals, faster with its weight, to random
slots of the signature; the first to arrive keeps a slot. A run stops as soon as
its next arrival comes after every slot's holder, so most runs are done after one
or two arrivals. Two signatures agree in a slot with the probability Jaccard
similarity of the weighted sets, which for plain sets is their Jaccard similarity.
Equal bands of slots give candidates, which exact Jaccard similarity of the sets
confirms; a line that one copy repeats many times doesn't hide it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.similar_sets import similar_classes, tune_bands
from starloom.llm.text_batches import add_columns, byte_runs, hash_runs, mix, shingles, split_rows, text_bytes, words
from starloom.session import materialize, new_run_dir

_STEP = np.uint64(0xD1B54A32D192ED03)


def prob_min_hash(hashes: np.ndarray, doc: np.ndarray, weights: np.ndarray, docs: int, slots: int) -> np.ndarray:
    """The signatures, a row for each document: which element holds each slot.
    An element's arrivals depend on its hash and weight alone."""
    time, holder = np.full(docs * slots, np.inf), np.zeros(docs * slots, np.uint64)
    last = np.full(docs, np.inf)
    state, arrival, element, pace = hashes, np.zeros(len(hashes)), hashes, 1 / weights
    while len(element):
        state = mix(state + _STEP)
        arrival = arrival - np.log(((state >> np.uint64(11)) + 0.5) / (1 << 53)) * pace
        early = arrival < last[doc]
        state, arrival, element, pace, doc = state[early], arrival[early], element[early], pace[early], doc[early]
        slot = doc * slots + ((mix(state ^ _STEP) >> np.uint64(32)) * np.uint64(slots) >> np.uint64(32)).astype(np.int64)
        np.minimum.at(time, slot, arrival)
        won = time[slot] == arrival
        holder[slot[won]] = element[won]
        last = time.reshape(docs, slots).max(1)
    return holder.reshape(docs, slots)


def near_duplicates(docs: DataFrame, similarity: float = 0.8, width: int = 5, slots: int = 168) -> DataFrame:
    """(doc_id, class_id) for each row of ``docs``: the smallest doc_id among the
    documents reached by links of at least ``similarity``, itself included.

    Texts with the same words are one class, as are equal texts without any words.
    A document with a NULL text is alone. A text of fewer than ``width`` words is
    one run. Repeated rows each get their row; a NULL doc_id gets the class of its
    text. Only doc_id and text are read, and an empty table gives an empty table.
    """
    bands, rows = tune_bands(similarity, slots)

    def make():
        def sign(batch: pa.RecordBatch) -> list[pa.Array]:
            n = batch.num_rows
            data, at = text_bytes(batch.column(0))
            hashes, first = words(data, at)
            some = np.diff(first) > 0
            same = np.where(some, hash_runs(hashes, first[:-1], first[1:]), byte_runs(data, at))
            found, doc, times = shingles(hashes, first, width)
            plain = prob_min_hash(found, doc, np.ones(len(doc)), n, slots)
            repeats = np.unique(doc[times > 1])  # for the others both signatures are equal
            own = np.isin(doc, repeats)
            weighted = prob_min_hash(found[own], np.searchsorted(repeats, doc[own]), 1 + np.log(times[own]), len(repeats), slots)
            row = np.concatenate((np.flatnonzero(some), repeats))
            order = np.argsort(row, kind="stable")
            flat = np.concatenate((plain[some], weighted))[order, :bands * rows].reshape(-1)
            starts = np.arange(0, len(flat), rows)
            keys = mix(hash_runs(flat, starts, starts + rows).reshape(-1, bands) + np.arange(bands, dtype=np.uint64) * _STEP)
            return [pa.array(same.view(np.int64), pa.int64(), mask=batch.column(0).is_null().to_numpy(zero_copy_only=False)),
                    split_rows(keys.reshape(-1).view(np.int64), np.repeat(row[order], bands), n, pa.int64()),
                    split_rows((found >> np.uint64(32)).astype(np.uint32).view(np.int32), doc, n, pa.int32())]
        return sign

    signed = add_columns(docs.select("doc_id", "text"), "same long, keys array<long>, shingles array<int>", make)
    signed = materialize(signed.drop("text"), new_run_dir(docs.sparkSession, "signatures"))
    items = signed.where("same IS NOT NULL").select(F.col("same").alias("id"), "keys", "shingles")
    known = signed.select("doc_id", "same").join(
        similar_classes(items, similarity).withColumnRenamed("id", "same"), "same", "left").withColumn(
        "component", F.coalesce("component", "same"))
    first = known.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return known.join(first, "component", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
