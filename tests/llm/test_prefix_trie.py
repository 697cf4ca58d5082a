"""The trie of conversation openings, held against a plain version."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from starloom.llm import prefix_trie as trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain(convs):
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    out = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        kids = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:len(n)] == n and len(m) > len(n) for m in below)]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = ",".join(str(c) for c in sorted(ids) if len(convs[c]) == len(node))
        out.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(kids), len(leaves), saved,
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=lambda r: r[:2])


@pytest.mark.parametrize("cells", [1 << 15, 1 << 27])  # the small sketch is wrong about many openings
def test_equals_the_plain_version(spark, cells):
    rng = random.Random(3)
    texts = ["made-up question", "", " two\twords\x0b", "ja", "one word", "x" * 50_000]
    convs = {c * 37 - 90: [(rng.choice(["user", "assistant"]), rng.choice(texts[:rng.choice([1, 6])]))
                           for _ in range(rng.choice([0, 1, 3, 6]))] for c in range(150)}
    convs |= {10**12 + c: [("user", "hot"), ("assistant", "copy")] for c in range(100)}
    rows = [(c, t if t else None, None if text == "" else text, role, "x") for c, turns in convs.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "a", "b", "c")], "conv_id long, turn int, text string, role string, digest string")
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    found = trie.prefix_trie(turns.repartition(3), ids, cells).select(COLUMNS).collect()
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == plain(convs)


def test_empty_table_and_repeated_rows(spark):
    turns = spark.createDataFrame([(5, 0, "user", "made-up"), (5, 0, "user", "made-up")], "conv_id long, turn int, role string, text string")
    assert trie.prefix_trie(turns.limit(0)).count() == 0
    found = trie.prefix_trie(turns).select(COLUMNS[:7]).collect()
    assert sorted(map(tuple, found), key=lambda r: r[1]) == [
        (5, 0, None, 1, 1, 1, 0), (5, 1, 5, 1, 1, 1, 0), (5, 2, 5, 1, 0, 1, 0)]
