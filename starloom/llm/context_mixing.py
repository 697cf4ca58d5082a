"""Score texts with a byte-level language model that mixes context predictors.

Each bit of each byte is predicted from counts of what followed the last two to
four bytes and the word so far, kept in tables of hashed contexts. A mixer adds the predictions in the
logistic domain with weights that depend on how often the longer contexts were
seen, and an adaptive map corrects the sum from how such sums turned out before.
Training goes through the text once: each slice is predicted first, the mixer and
the map learn from the errors, and only then are the slice's own counts added.

The counts of all tasks are summed block by block, so the model learns from the
whole training text, while its size is fixed. A task works out the bits for a byte
in its contexts once and looks them up when they come again.

For comparison, texts also get a score under plain word frequencies.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.text_batches import SLICE_BYTES, TOKEN_BYTES, WORD_BYTES, add_columns, hash_runs, mix, slices, text_bytes, words
from starloom.session import materialize, new_run_dir

#: Sizes, as powers of two, of the tables for the last 2, 3 and 4 bytes and the word so far.
TABLE_BITS = (18, 19, 20, 21)
#: Slots that are summed together.
BLOCK = 8192
#: Symbols that are looked up, and different ones that are predicted, at once.
STEP, CHUNK = 1 << 19, 1 << 16
#: Ends every text and stands before it; no byte of UTF-8 has this value.
END = 255
#: Words up to this many, the most frequent, are looked up in each task; the others are joined.
FREQUENT_WORDS = 1 << 19

_STARTS = np.concatenate(([0], np.cumsum([1 << b for b in TABLE_BITS])))
_ORDERS = len(TABLE_BITS)
_LEVELS = 33  # steps of the adaptive map
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_ODD = np.uint64(0xD6E8FEB86659FD93)
_BITS_BEFORE = mix(np.arange(256, dtype=np.uint64) + _FACTOR)
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_models: dict[str, Costs] = {}


class Symbols:
    """For each byte and end mark of some texts: ``last``, it and the four bytes
    before it as one number; ``word``, a hash of the word so far, in lower case and
    with the character before it; and ``key``, a hash of both."""

    def __init__(self, last: np.ndarray, word: np.ndarray) -> None:
        self.last, self.word = last, word
        self.key = (last ^ word) * _FACTOR

    def __getitem__(self, at: np.ndarray | slice) -> Symbols:
        return Symbols(self.last[at], self.word[at])

    @classmethod
    def of(cls, column: pa.Array) -> tuple[Symbols, np.ndarray]:
        """The symbols of all texts, and where each text's begin."""
        data, at = text_bytes(column)
        n, sizes = len(column), np.diff(at)
        padded = np.full(len(data) + 5 * n + 4, END, np.uint8)
        padded[np.arange(len(data)) + np.repeat(5 * np.arange(n) + 4, sizes)] = data
        # A text of s bytes has s + 1 symbols; four more marks stand before the next one
        symbols = np.arange(len(data) + n) + np.repeat(4 * np.arange(n), sizes + 1) + 4
        last = np.zeros(len(symbols), np.uint64)
        for back in range(5):
            last |= padded[symbols - back].astype(np.uint64) << np.uint64(8 * back)
        divides = (WORD_BYTES[padded] == 0) | (padded == END)
        start = np.maximum.accumulate(np.where(divides, np.arange(len(padded)), 0))
        return cls(last, hash_runs(mix(_LOWER[padded] + _FACTOR), start[symbols - 1], symbols)), at[:-1] + np.arange(n)


class Model:
    """Counts of hashed contexts, mixer weights and the adaptive map."""

    def __init__(self) -> None:
        self.counts = np.zeros((_STARTS[-1], 2), np.int32)
        self.stretch, self.trust = np.zeros(_STARTS[-1], np.float32), np.zeros(_STARTS[-1], np.int8)
        self.weights = np.full((_ORDERS, 64), 0.3)
        # How sharply the errors so far tell each set's weights: the more, the smaller the steps
        self.known = np.tile(np.eye(_ORDERS) * 30, (64, 1, 1))
        self.map = np.zeros((256, _LEVELS, 2))
        self.seen = 0
        self.finish()

    def finish(self) -> None:
        """Work out the predictions that the counts and the map give."""
        for at in range(0, len(self.counts), 1 << 18):
            n = self.counts[at:at + (1 << 18)].astype(np.float32)
            self.stretch[at:at + len(n)] = np.log((n[:, 1] + 0.2) / (n[:, 0] + 0.2))
            self.trust[at:at + len(n)] = np.minimum(np.log2(n[:, 0] + n[:, 1] + 1), 7)
        centre = 1 / (1 + np.exp(-np.linspace(-8, 8, _LEVELS)))
        self.refined = (self.map[:, :, 1] + 20 * centre) / (self.map.sum(2) + 20)

    def bits(self, symbols: Symbols) -> Iterator[tuple]:
        """For each of the 8 bits of the symbols: its value, the bits before it, the
        contexts' slots and predictions, the mixer's set and its sum."""
        symbol = (symbols.last & np.uint64(255)).astype(np.int64)
        contexts = [(symbols.last >> np.uint64(8) & np.uint64((1 << 8 * o) - 1)) * _FACTOR for o in (2, 3, 4)]
        contexts.append(symbols.word)
        for k in range(8):
            before = (1 << k) | symbol >> (8 - k)
            step = _BITS_BEFORE[before]
            slots = [((c ^ step) * _ODD >> np.uint64(64 - TABLE_BITS[o])).view(np.int64) + _STARTS[o]
                     for o, c in enumerate(contexts)]
            inputs = [self.stretch[x] for x in slots]
            chosen = self.trust[slots[3]] * np.int64(8) + self.trust[slots[2]]
            total = np.clip(sum(x * self.weights[i][chosen] for i, x in enumerate(inputs)), -8, 8)
            yield symbol >> (7 - k) & 1, before, slots, inputs, chosen, total

    def learn(self, symbols: Symbols, times: np.ndarray) -> None:
        """Take in different symbols that occurred ``times`` times."""
        flat = self.counts.reshape(-1)
        for bit, before, slots, inputs, chosen, total in self.bits(symbols):
            p = 1 / (1 + np.exp(-total))
            error, sure = (bit - p) * times, p * (1 - p) * times
            slope = np.stack([np.bincount(chosen, error * x, 64) for x in inputs], 1)
            for i, x in enumerate(inputs):
                weighted = sure * x
                for j, y in enumerate(inputs[:i + 1]):
                    power = np.bincount(chosen, weighted * y, 64)
                    self.known[:, i, j] += power
                    self.known[:, j, i] += power * (i != j)
            self.weights += np.linalg.solve(self.known, slope[:, :, None])[:, :, 0].T
            level = np.rint((total + 8) * (_LEVELS - 1) / 16).astype(np.int64)
            self.map += np.bincount((before * _LEVELS + level) * 2 + bit, times, self.map.size).reshape(self.map.shape)
            # The counts act on predictions only after finish()
            for x in slots:
                np.add.at(flat, 2 * x + bit, times)
        self.seen += int(times.sum())

    def cost(self, symbols: Symbols) -> np.ndarray:
        """Bits that each symbol takes."""
        out = np.zeros(len(symbols.key))
        for bit, before, _, _, _, total in self.bits(symbols):
            level = np.rint((total + 8) * (_LEVELS - 1) / 16).astype(np.int64)
            p = (1 / (1 + np.exp(-total)) + self.refined[before, level]) / 2
            out -= np.log2(np.where(bit == 1, p, 1 - p))
        return out


class Table:
    """A hash table of 64-bit keys: many are found, or given a place, at once."""

    def __init__(self, bits: int = 21) -> None:
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.clear()

    def clear(self) -> None:
        self.keys, self.used = np.zeros(self.mask + 1, np.uint64), 0

    def room(self, keys: int) -> bool:
        return self.used + keys < 0.7 * self.mask

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each key, and one index into ``keys`` for each new key."""
        keys = np.maximum(keys, np.uint64(1))
        place = (keys >> self.shift).view(np.int64)
        out, at, new = place.copy(), None, []
        while True:
            there = self.keys[place]
            free = np.flatnonzero(there == 0)
            if len(free):
                self.keys[place[free]] = keys[free]
                there = self.keys[place]
                first = np.unique(place[free[there[free] == keys[free]]], return_index=True)[1]
                chosen = free[there[free] == keys[free]][first]
                new.append(chosen if at is None else at[chosen])
            other = np.flatnonzero(there != keys)
            if not len(other):
                break
            at = other if at is None else at[other]
            keys, place = keys[other], (place[other] + 1) & self.mask
            out[at] = place
        new = np.concatenate(new) if new else np.zeros(0, np.int64)
        self.used += len(new)
        return out, new


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What one task learns: its counts in blocks, then the mixer and the map.

    Symbols that come again are counted before they are learnt from. The first
    steps are short and each is twice as long as the last, until the table fills.
    """
    model, table = Model(), Table()
    last, word, times = (np.zeros(table.mask + 1, t) for t in (np.uint64, np.uint64, np.int32))
    read, step = 0, 1 << 18

    def learn() -> None:
        used = np.flatnonzero(times)
        for at in range(0, len(used), CHUNK):
            some = used[at:at + CHUNK]
            model.learn(Symbols(last[some], word[some]), times[some])
        model.finish()
        times[:] = 0
        table.clear()

    for batch in batches:
        for part in slices(batch, 0, min(step, SLICE_BYTES)):
            symbols, _ = Symbols.of(part.column(0))
            for at in range(0, len(symbols.key), STEP):
                some = symbols[slice(at, at + STEP)]
                if not table.room(len(some.key) // 2):
                    learn()
                place, new = table.places(some.key)
                last[place[new]], word[place[new]] = some.last[new], some.word[new]
                np.add.at(times, place, np.int32(1))
            read += len(symbols.key)
            if read >= step:
                learn()
                read, step = 0, 2 * step
    if read:
        learn()
    if model.seen:
        counts = model.counts.reshape(-1, BLOCK * 2)
        pull = (model.known @ model.weights.T[:, :, None])[:, :, 0]
        rest = np.concatenate([x.reshape(-1) for x in (pull, model.known, model.map)])
        yield pa.RecordBatch.from_arrays([pa.array([*range(len(counts)), -1], pa.int32()),
                                          pa.array([*(c.tobytes() for c in counts), rest.tobytes()], pa.binary())], names=["block", "data"])


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum rows of the same block; they come one after another."""
    def row(block: int, total: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([total.tobytes()], pa.binary())], names=["block", "data"])

    now, total = None, None
    for batch in batches:
        for block, data in zip(batch.column(0).to_pylist(), batch.column(1)):
            part = np.frombuffer(data.as_buffer(), np.float64 if block < 0 else np.int32)
            if block == now:
                total += part
                continue
            if now is not None:
                yield row(now, total)
            now, total = block, part.astype(np.float64 if block < 0 else np.int64)
    if now is not None:
        yield row(now, total)


def train(texts: DataFrame) -> Model:
    """The model of all texts in the column ``text``; its size doesn't depend on theirs."""
    parts = texts.select("text").mapInArrow(_blocks, "block int, data binary")
    model = Model()
    model.counts = model.counts.astype(np.int64)
    for block, data in parts.repartition("block").sortWithinPartitions("block").mapInArrow(_sums, "block int, data binary").collect():
        if block >= 0:
            model.counts[block * BLOCK:(block + 1) * BLOCK] = np.frombuffer(data, np.int64).reshape(-1, 2)
            continue
        rest = np.frombuffer(data, np.float64)
        pull, known, seen = np.split(rest, np.cumsum([model.weights.size, model.known.size]))
        # Each task's weights count as much as it has learnt about them
        model.weights = np.linalg.solve(known.reshape(model.known.shape), pull.reshape(64, _ORDERS, 1))[:, :, 0].T
        model.map = seen.reshape(model.map.shape)
    model.finish()
    model.counts = np.zeros((0, 2), np.int64)  # scoring needs the predictions only
    return model


class Costs:
    """The bits of symbols in their contexts, each worked out when it first comes up."""

    def __init__(self, model: Model) -> None:
        self.model, self.table = model, Table()
        self.values = np.zeros(self.table.mask + 1)

    def of(self, symbols: Symbols) -> np.ndarray:
        out = np.empty(len(symbols.key))
        for at in range(0, len(out), STEP):
            some = symbols[slice(at, at + STEP)]
            if not self.table.room(len(some.key) // 2):
                self.table.clear()
            place, new = self.table.places(some.key)
            for x in range(0, len(new), CHUNK):
                self.values[place[new[x:x + CHUNK]]] = self.model.cost(some[new[x:x + CHUNK]])
            out[at:at + len(place)] = self.values[place]
        return out


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, 0, 16 << 20):
            found, times = np.unique(np.concatenate([words(*text_bytes(p.column(0)), TOKEN_BYTES)[0] for p in slices(part, 0)]),
                                     return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], names=["word", "n"])


def held_out(key: Column) -> Column:
    """Whether a key is kept from training: one in five, by its checksum."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 1, F.lit(False))


def score_texts(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score for
    each row of ``docs``; both scores are log10 probabilities of the whole text.

    The models learn from the rows that aren't held out. Tokens are lower-case
    words between blanks and one end of text; n_known of them occur in training.
    A NULL text is empty and has the end only. Repeated rows each count and get a
    row, a NULL doc_id is never held out, and an empty table gives an empty table.
    """
    spark = docs.sparkSession
    work = new_run_dir(spark, "scores")
    docs = docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"))
    training = docs.where("NOT held_out")
    counts = materialize(training.select("text").mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(
        F.sum("n").alias("n")), f"{work}/words")
    ends = training.count()
    by_count = counts.groupBy("n").agg(F.count(F.lit(1)).alias("words"))
    total, distinct = by_count.agg(F.coalesce(F.sum(F.col("n") * F.col("words")), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    total, distinct = total + ends, distinct + (ends > 0)
    # The lowest count that keeps the words looked up in each task within their limit
    least = 1
    while counts.where(F.col("n") >= least).count() > FREQUENT_WORDS:
        least *= 2
    frequent = counts.where(F.col("n") >= least).orderBy("word").toArrow()
    base = np.log10(total + 0.5 * (distinct + 1))
    token = uuid.uuid4().hex
    shared = spark.sparkContext.broadcast((train(training), frequent["word"].to_numpy(), frequent["n"].to_numpy()))

    def make():
        model, known, times = shared.value
        if token not in _models:
            _models.clear()
            _models[token] = Costs(model)
        costs = _models[token]
        end = np.log10(ends + 0.5) - base

        def score(batch: pa.RecordBatch) -> list[pa.Array]:
            symbols, first = Symbols.of(batch.column(0))
            bits = np.add.reduceat(costs.of(symbols), first)
            hashes, at = words(*text_bytes(batch.column(0)), TOKEN_BYTES)
            hashes = hashes.view(np.int64)
            doc = np.repeat(np.arange(batch.num_rows), np.diff(at))
            place = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
            hit = known[place] == hashes if len(known) else np.zeros(len(hashes), bool)
            plain = np.bincount(doc[hit], np.log10(times[place[hit]] + 0.5) - base, batch.num_rows) + end
            rest = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(np.bincount(doc[~hit], minlength=batch.num_rows)))), pa.int32()),
                                            pa.array(hashes[~hit]))
            return [pa.array(np.diff(at) + 1), pa.array(np.bincount(doc[hit], minlength=batch.num_rows) + (ends > 0)),
                    pa.array(plain), pa.array(-bits * np.log10(2)), rest]
        return score

    scored = add_columns(docs, "n_tokens long, n_known long, base_score double, score double, rest array<long>", make)
    scored = materialize(scored.drop("text").withColumn("row", F.monotonically_increasing_id()), f"{work}/scored")
    rare = scored.select("row", F.explode("rest").alias("word")).join(counts.where(F.col("n") < least), "word", "left")
    rare = rare.groupBy("row").agg(F.count("n").alias("known"),
                                   F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5) - F.lit(float(base))).alias("more"))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more", F.lit(0.0))).alias("base_score"), "score")
