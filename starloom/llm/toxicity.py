"""Score documents for toxicity categories with a chain of linear classifiers.

The categories are predicted one after another. Each model sees the words of the
text and the probabilities of the earlier categories. For training, those
probabilities come from models that did not see the document (out-of-fold), so a
later model learns how far it can trust the earlier ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.text_batches import add_columns, mix, text_bytes, words


@dataclass
class Linear:
    """Weights of word hashes, then of the earlier categories' log-odds."""

    features: np.ndarray
    weights: np.ndarray
    chain: np.ndarray
    bias: float

    def log_odds(self, hashes: np.ndarray, doc: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """``hashes``: the distinct words of each document, ``doc`` their documents."""
        out = self.bias + earlier @ self.chain
        if len(self.features):
            at = np.minimum(np.searchsorted(self.features, hashes), len(self.features) - 1)
            known = self.features[at] == hashes
            out += np.bincount(doc[known], self.weights[at[known]], len(earlier))
        return out


def distinct_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word hashes of each text, and the text each belongs to."""
    hashes, first = words(*text_bytes(column))
    doc = np.repeat(np.arange(len(column)), np.diff(first))
    order = np.lexsort((hashes, doc))
    hashes, doc = hashes[order], doc[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    return hashes[new], doc[new]


def fit_linear(hashes: np.ndarray, doc: np.ndarray, earlier: np.ndarray, label: np.ndarray, share: float,
               features: int, ridge: float = 0.05) -> Linear:
    """Logistic regression by Newton's method on the ``features`` words that tell
    the classes apart best. ``share`` is the share of positives among all labelled
    rows; the bias is moved from the sample's share to it."""
    if label.all() or not label.any():
        return Linear(np.zeros(0, np.uint64), np.zeros(0), np.zeros(earlier.shape[1]), 20.0 if label.any() else -20.0)
    vocabulary, word = np.unique(hashes, return_inverse=True)
    n, positive = len(label), label.sum()
    seen = np.bincount(word, minlength=len(vocabulary))
    hit = np.bincount(word, label[doc], len(vocabulary))
    expected = seen * positive / n
    score = (hit - expected) ** 2 / np.maximum(expected * (1 - positive / n) * (1 - seen / (n + 1)), 1e-9)
    best = np.sort(np.argsort(np.where(seen >= 3, -score, 0), kind="stable")[:features])
    best = best[seen[best] >= 3]
    x = np.zeros((n, len(best) + earlier.shape[1] + 1))
    at = np.searchsorted(best, word)
    known = (at < len(best)) & (best[np.minimum(at, len(best) - 1)] == word) if len(best) else np.zeros(len(word), bool)
    x[doc[known], at[known]] = 1
    x[:, len(best):-1], x[:, -1] = earlier, 1
    w, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + np.diag(penalty), x.T @ (label - p) - penalty * w)
        w += step * min(1, 5 / max(np.abs(step).max(), 1e-9))
    rate = positive / n
    shift = np.log(share / (1 - share)) - np.log(rate / (1 - rate)) if 0 < share < 1 else 0.0
    return Linear(vocabulary[best], w[:len(best)], w[len(best):-1], float(w[-1] + shift))


def fit_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str], sample_per_class: int = 3000,
              folds: int = 4, features: int = 256) -> list[Linear]:
    """One model for each category, in order.

    ``labels`` has a doc_id and a 0/1 column for each category. The models are
    fitted on the driver from a bounded sample: ``sample_per_class`` labelled
    documents for either value of the last category, chosen by a hash of their id.
    Rows with a NULL id, text or label are left out. Documents with equal words
    share a fold. Without any labelled rows the models give no document a chance.
    """
    target = categories[-1]
    labelled = labels.select("doc_id", *[F.col(c).cast("double").alias(f"y{i}") for i, c in enumerate(categories)]).dropna()
    y = f"y{len(categories) - 1}"
    shares = labelled.agg(*[F.coalesce(F.avg(f"y{i}"), F.lit(0.0)) for i in range(len(categories))]).first()
    order = F.xxhash64("doc_id", F.lit(target))
    chosen = [labelled.where(F.col(y) == v).orderBy(order, "doc_id").limit(sample_per_class) for v in (0, 1)]
    chosen = F.broadcast(chosen[0].unionByName(chosen[1]))  # twice sample_per_class rows at most

    def make():
        def collect(batch: pa.RecordBatch) -> list[pa.Array]:
            hashes, doc = distinct_words(batch.column(0))
            at = np.searchsorted(doc, np.arange(batch.num_rows + 1))
            return [pa.array([hashes[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary())]
        return collect

    sample = docs.select("doc_id", "text").dropna().join(chosen, "doc_id")
    rows = add_columns(sample, "words binary", make).drop("text").orderBy("doc_id").toArrow()
    sets = [np.frombuffer(x, np.uint64) for x in rows["words"].to_pylist()]
    doc = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    hashes = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    fold = np.array([int(mix(s[:1] ^ s[-1:] * np.uint64(3))[0] % np.uint64(folds)) if len(s) else 0 for s in sets], int)

    chain, earlier = [], np.zeros((len(sets), 0))
    for i in range(len(categories)):
        label = rows[f"y{i}"].to_numpy()

        def fit(rows_in: np.ndarray) -> Linear:
            number = np.cumsum(rows_in) - 1
            use = rows_in[doc]
            return fit_linear(hashes[use], number[doc[use]], earlier[rows_in], label[rows_in], shares[i], features)

        chain.append(fit(np.ones(len(sets), bool)))
        if i + 1 < len(categories):
            unseen = np.zeros(len(sets))
            for k in range(folds):
                held = fold == k
                unseen[held] = fit(~held).log_odds(hashes, doc, earlier)[held]
            earlier = np.column_stack([earlier, np.clip(unseen, -10, 10)])
    return chain


def score_documents(docs: DataFrame, chain: Sequence[Linear], categories: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """``docs`` with ``p_<category>`` for each category and the boolean ``rejected``:
    the last category's probability reaches ``threshold``.

    NULL and empty texts have no words and are never rejected. Every row is kept,
    repeated rows too; columns with the new names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(list(chain))  # as large as the chosen features

    def make():
        models = shared.value

        def score(batch: pa.RecordBatch) -> list[pa.Array]:
            hashes, doc = distinct_words(batch.column(0))
            earlier = np.zeros((batch.num_rows, 0))
            for model in models:
                earlier = np.column_stack([earlier, np.clip(model.log_odds(hashes, doc, earlier), -10, 10)])
            p = 1 / (1 + np.exp(-earlier))
            rejected = (p[:, -1] >= threshold) & (np.bincount(doc, minlength=batch.num_rows) > 0)
            return [*(pa.array(p[:, i]) for i in range(p.shape[1])), pa.array(rejected)]
        return score

    return add_columns(docs, ", ".join([*(f"p_{c} double" for c in categories), "rejected boolean"]), make)
