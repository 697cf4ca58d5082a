"""Lines that many documents repeat, held against a plain version."""

import random
from collections import defaultdict

from starloom.llm.repeated_lines import BLANKS, drop_repeated_lines

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, min_chars, min_docs):
    def keys(text):
        return [line.strip(BLANKS).translate(UPPER) for line in (text or "").split("\n")]
    holders = defaultdict(set)
    for doc_id, text in rows:
        if doc_id is not None:
            for key in keys(text):
                holders[key].add(doc_id)
    out = []
    for doc_id, text in rows:
        gone = [doc_id is not None and len(k) >= min_chars and len(holders[k]) >= min_docs and doc_id != max(holders[k])
                for k in keys(text)]
        kept = [line for line, g in zip((text or "").split("\n"), gone) if not g]
        out.append((doc_id, len(gone), sum(gone), "\n".join(kept)))
    return sorted(out, key=repr)


def found(docs, **limits):
    rows = drop_repeated_lines(docs, **limits).select("doc_id", "n_lines", "n_dropped", "kept_text").collect()
    return sorted(map(tuple, rows), key=repr)


def test_equals_the_plain_version(spark):
    rng = random.Random(5)
    common = [f"{w} line that several made-up documents hold é{i}" for i, w in enumerate(["First", "second", "Third", "x"] * 5)]

    def line():
        text = rng.choice(common[:rng.choice([1, 4, 20])]) if rng.random() < 0.6 else rng.choice(["", " ", "short", str(rng.random()) * 3])
        return rng.choice(["", " ", "\t\x0b"]) + (text.upper() if rng.random() < 0.2 else text) + rng.choice(["", "\r", "  "])
    rows = [(i, "\n".join(line() for _ in range(rng.randrange(12)))) for i in range(300)]
    rows += [rows[3], rows[3], (7, rows[8][1]), (7, None), (None, common[0]), (None, None), (-4, common[0] + "\n" + common[0])]
    rows.append((2**40, "\n".join(common * 3000)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert found(docs, min_chars=20, min_docs=5) == plain(rows, 20, 5)


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a\nb", 5, "x", 0)], "doc_id long, text string, copy int, dropped string, n_lines int")
    assert drop_repeated_lines(docs.limit(0)).count() == 0
    row = drop_repeated_lines(docs).first()
    assert (row["copy"], row["dropped"], row["n_lines"], row["n_dropped"], row["kept_text"]) == (5, "x", 2, 0, "a\nb")
