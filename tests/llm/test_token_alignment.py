"""Tokens of two vocabularies side by side, held against a plain version."""

import os
import random
from collections import Counter

import pytest

from starloom.llm import token_alignment
from starloom.llm.token_alignment import align_tokens, link_totals, load
from starloom.session import materialize, new_run_dir

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
pytestmark = pytest.mark.skipif(not os.path.exists(FILES[0]), reason="no vocabulary files")


def plain(texts):
    sides = load(*(open(f, "rb").read() for f in FILES))
    docs, counts = [], Counter()
    for text in texts:
        ids = [encode([text or ""])[0] for encode, _ in sides]
        same = text and all(b"".join(tokens[i] for i in x) == b" " + text.encode() for x, (_, tokens) in zip(ids, sides))
        spans = []
        for x, (_, tokens) in zip(ids if same else [[], []], sides):
            at, spans_of = 0, []
            for i in x:
                spans_of.append((i, at, at + len(tokens[i])))
                at += len(tokens[i])
            spans.append(spans_of)
        cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = ["|".join(",".join(str(i) for i, s, e in side if low <= s < high) for side in spans)
                  for low, high in zip([0, *cuts], cuts)]
        links = [(a, b) for a, s, e in spans[0] for b, t, f in spans[1] if s < f and t < e]
        counts.update(links)
        docs.append((len(spans[0]), len(spans[1]), len(cuts), ";".join(groups), links))
    best = {}
    for (a, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return [(*d[:4], len(d[4]), sum(counts[x] == best[x[1]] for x in d[4]), sum(counts[x] for x in d[4])) for d in docs]


@pytest.mark.parametrize("frequent", [2_000_000, 20])  # with few frequent pairs most links are joined
def test_equals_the_plain_version(spark, frequent):
    rng = random.Random(2)
    words = ["hello", "Straße", "naïve", " ", "\n", "12345", "</s>", "<|endoftext|>", "▁", "\U0001F600", "\x00", "eé", "of the", "ﬁ", "\t\t"]
    texts = ["".join(rng.choice(words) + rng.choice(["", " "]) for _ in range(rng.randrange(25))) for _ in range(150)]
    texts += [None, "", " ", "a", texts[0], texts[0], "one long made-up text " * 400]
    docs = spark.createDataFrame([(i if i % 9 else None, t, i) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    aligned = materialize(align_tokens(docs, *FILES).drop("text"), new_run_dir(spark, "aligned"))
    found = {r["row"]: tuple(r)[2:] for r in link_totals(aligned, frequent).collect()}
    expected = plain(texts)
    assert [found[i] for i in range(len(texts))] == expected
    assert sum(e[0] > 0 for e in expected) > 50


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    aligned = materialize(align_tokens(docs, *FILES), new_run_dir(spark, "aligned"))
    assert link_totals(aligned).count() == 0


def test_links_come_in_small_batches(spark, monkeypatch):
    name, sizes = "spark.sql.execution.arrow.maxBytesPerBatch", []

    def stored(df, path):
        sizes.append(int(spark.conf.get(name).rstrip("b")))
        return materialize(df, path)

    monkeypatch.setattr(token_alignment, "materialize", stored)
    usual = spark.conf.get(name)
    aligned = spark.createDataFrame([(1, [5, 5]), (2, [5, 7])], "doc_id long, links array<long>")
    assert sorted(map(tuple, link_totals(aligned).collect())) == [(1, 2, 2, 6), (2, 2, 2, 4)]
    assert sizes and max(sizes) <= 8_000_000
    assert spark.conf.get(name) == usual
