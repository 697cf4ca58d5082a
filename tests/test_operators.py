"""Distributed operators against brute-force Python on small made-up rows."""

import random

import pytest
from pyspark.sql import functions as F

from starloom.operators.ordered import lag_within_key, running_count_within_key, running_max_before
from starloom.operators.sequence import number_lines, number_rows


@pytest.fixture(scope="module")
def keyed_rows(spark):
    rnd = random.Random(5)
    # One hot key holding about a third of the rows, plus a long tail.
    rows = [("hot" if rnd.random() < 0.35 else f"k{rnd.randint(0, 40)}", seq, rnd.choice([1, 2, 2, None]))
            for seq in rnd.sample(range(1, 5000), 1500)]
    return rows, spark.createDataFrame(rows, "k string, seq long, v int").repartition(7)


def test_number_rows_is_dense_and_ordered(spark, scratch):
    rows = [(f"f{i % 5}", i // 5) for i in range(997)] + [("f1", 3)] * 4
    df = spark.createDataFrame(rows, "f string, n long").repartition(6)
    out = number_rows(df, ["f", "n"], scratch, start=10).select("seq", "f", "n").collect()
    got = sorted(out)
    assert [r.seq for r in got] == list(range(11, 11 + len(rows)))
    assert [(r.f, r.n) for r in got] == sorted(rows)


def test_lag_within_key(keyed_rows):
    rows, df = keyed_rows
    out = lag_within_key(df, ["k"], "seq", F.col("v"), "prev", chunk=97)
    got = {(r.k, r.seq): r.prev for r in out.collect()}
    last = {}
    for k, seq, v in sorted(rows, key=lambda r: r[1]):
        assert got[(k, seq)] == last.get(k)
        last[k] = v


def test_running_count_within_key(keyed_rows):
    rows, df = keyed_rows
    out = running_count_within_key(df, ["k"], "seq", F.col("v") == 2, "n", chunk=97)
    got = {(r.k, r.seq): r.n for r in out.collect()}
    count = {}
    for k, seq, v in sorted(rows, key=lambda r: r[1]):
        count[k] = count.get(k, 0) + (1 if v == 2 else 0)
        assert got[(k, seq)] == count[k]


def test_running_max_before_with_carry(spark, keyed_rows):
    rows, df = keyed_rows
    initial = spark.createDataFrame([("hot", 7)], "k string, _carry_in int")
    out = running_max_before(df, ["k"], "seq", "v", "hw", chunk=97, initial=initial)
    got = {(r.k, r.seq): r.hw for r in out.collect()}
    best = {"hot": 7}
    for k, seq, v in sorted(rows, key=lambda r: r[1]):
        assert got[(k, seq)] == best.get(k)
        if v is not None:
            best[k] = max(best.get(k, v), v)


def test_number_rows_with_a_third_of_rows_copies_of_one_line(spark, scratch):
    rows = [("f1", i) for i in range(400)] + [("f0", 7)] * 300 + [("f2", i) for i in range(200)]
    df = spark.createDataFrame(rows, "f string, n long").repartition(5)
    out = number_rows(df, ["f", "n"], scratch).select("seq", "f", "n").collect()
    assert sorted(r.seq for r in out) == list(range(1, len(rows) + 1))
    hot = sorted(r.seq for r in out if r.f == "f0")
    assert hot == list(range(1, 301))
    assert sorted((r.f, r.n) for r in out) == sorted(rows)


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_number_lines_with_gaps_and_copies_equals_number_rows(spark, scratch, broadcast_rows):
    rnd = random.Random(3)
    rows = [(f"f{f}", n) for f in range(3) for n in range(-5, 3000) if rnd.random() < 0.97 and not 1500 < n < 2700]
    rows += rnd.sample(rows, 60) + [("f1", 7)] * 300
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "f string, n long").repartition(6)
    out = number_lines(df, ["f"], "n", scratch, start=10, broadcast_rows=broadcast_rows).select("seq", "f", "n").collect()
    assert [tuple(r) for r in sorted(out)] == [(i, *r) for i, r in enumerate(sorted(rows), 11)]


def test_number_lines_leaves_wide_rows_where_they_are(spark, scratch):
    path = f"{scratch}/rows"
    spark.range(0, 4000, 1, 16).select(F.lit("f").alias("f"), F.col("id").alias("n"), F.uuid().alias("wide")).write.parquet(path)
    numbered = number_lines(spark.read.parquet(path), ["f"], "n", f"{scratch}/numbers")
    numbered.write.format("noop").mode("overwrite").save()
    assert "Exchange hashpartitioning" not in numbered._jdf.queryExecution().executedPlan().toString()
