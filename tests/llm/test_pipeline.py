"""The stages that prepare a corpus, on made-up documents."""

import random
from collections import Counter

import corpus_pipeline


def words(rng, n):
    return " ".join(rng.choice("abcdefgh") + str(rng.randrange(10_000)) for _ in range(n))


def test_near_copies_are_dropped_by_row(spark):
    rng = random.Random(1)
    a, b, c, d = (words(rng, 60) for _ in range(4))
    rows = [(1, a), (1, b), (2, a), (None, c), (None, c), (None, d), (3, d + " end"), (4, b), (4, b), (5, None), (5, None), (6, "")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, row string").repartition(3)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    texts = Counter((r.text or "").removesuffix(" end") for r in kept.collect())
    assert texts == Counter([a, b, c, d, "", "", ""])


def test_all_stages(spark, scratch):
    rng = random.Random(2)
    item, copied = words(rng, 30), words(rng, 80)
    clean = {i: words(rng, 50) for i in range(300)}
    rows = [(i, t, "en", "web") for i, t in clean.items()]
    rows += [(1000 + i, words(rng, 50) + " vile" * 5, "en", "web") for i in range(100)]
    rows += [(2000 + i, copied + f" {i}", "en", "web") for i in range(5)] + [(3000, words(rng, 20) + " " + item, "en", "web")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    docs.where("doc_id < 2000").selectExpr("doc_id", "1 AS quality", "int(doc_id >= 1000) AS toxic").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    out = corpus_pipeline.run(spark, scratch)
    assert {*docs.columns, "shard", "slot"} <= set(out.columns)
    got = {r.doc_id for r in out.collect()}
    # With one source every document is repeated once on average, and some not at all
    assert not any(1000 <= i < 2000 or i == 3000 for i in got) and len([i for i in got if 2000 <= i < 3000]) <= 1
    assert len(got & set(clean)) > 150
