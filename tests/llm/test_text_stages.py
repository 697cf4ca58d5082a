"""Corpus operators against plain versions of what they compute, on made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starloom.llm import benchmark_scan, chat_trees, context_mixing, jobs, near_documents, poisson_mix
from starloom.llm import repeated_passages, secret_forest, shard_tree, toxicity

DOCS = "doc_id long, text string, source string"


def words(rnd, n):
    return [rnd.choice("abcdefgh") + str(rnd.randrange(10_000)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with near and exact copies, a shared passage, NULLs, an empty and a long text."""
    rnd = random.Random(5)
    base, passage = words(rnd, 200), " ".join(words(rnd, 60))
    rows = [(i, " ".join([*base[:i], "x", *base[i + 1:]]), "big") for i in range(8)]
    rows += [(10 + i, " ".join(words(rnd, 80)) + "\n" + passage + "\n" + " ".join(words(rnd, 9)), "big") for i in range(3)]
    rows += [(20, None, None), (21, "", "big"), (22, "", "small"), (23, "one two", "small"), (24, "ONE, two!", "small"),
             (25, " ".join(words(rnd, 30_000)), "small"), (26, "Straße “ß” 日本", None), (None, "no id", "big"), (20, None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(4).withColumn("size", F.lit("extra")).cache()


def test_shards_have_gapless_slots_and_growth_moves_rows_to_the_new_shard_only(spark, docs):
    tree = shard_tree.even_tree(7, per_rack=2, racks_per_region=2)
    many = spark.range(4000).withColumnRenamed("id", "doc_id")
    rows = shard_tree.place(shard_tree.shard_documents(many, tree), shard_tree.with_new_shard(tree, 7), name="grown").collect()
    assert all(r.grown in (r.shard, 7) for r in rows)
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(7)) and max(sizes.values()) < 1.3 * 4000 / 7
    for shard, n in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    larger = shard_tree.place(shard_tree.place(many, shard_tree.even_tree(42)), shard_tree.even_tree(45), name="grown")
    assert {r.grown for r in larger.where("grown <> shard").collect()} == {42, 43, 44}
    odd = shard_tree.shard_documents(docs.withColumn("slot", F.lit("old")), tree)
    assert odd.count() == docs.count() and odd.columns == [*docs.columns, "shard", "slot"]
    assert shard_tree.shard_documents(docs.limit(0), tree).isEmpty()


def test_mixing_repeats_documents_at_the_target_rate(spark, docs):
    many = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("12345").alias("text"),
                                      F.when(F.col("id") % 4 > 0, "hot").alias("source"))
    rates = poisson_mix.repetition_rates(many, {"hot": 1, None: 3})
    assert {r.source: round(r.rate, 6) for r in rates.collect()} == {"hot": round(1 / 3, 6), None: 3.0}
    got = poisson_mix.mix_sources(many, rates)
    count = Counter(r.source for r in got.collect())
    assert abs(count["hot"] - 5000) < 300 and abs(count[None] - 15_000) < 500
    steps = spark.range(1).select(poisson_mix.poisson_steps(F.lit(2.5)).alias("s")).first().s
    exact = [sum(math.exp(-2.5) * 2.5 ** k / math.factorial(k) for k in range(n + 1)) for n in range(len(steps))]
    assert steps == pytest.approx(exact)
    odd = poisson_mix.mix_sources(docs, poisson_mix.repetition_rates(docs))
    assert odd.columns == [*docs.columns, "copy"]
    assert poisson_mix.mix_sources(docs.limit(0), poisson_mix.repetition_rates(docs.limit(0))).isEmpty()


def test_benchmark_windows_are_found_with_their_place(spark, docs):
    rnd = random.Random(1)
    item, short = words(rnd, 14), "Only four words here"
    text = "é before. " + ", ".join(item[2:13]).upper() + "! after only FOUR words-here"
    bench = spark.createDataFrame([(1, " ".join(item)), (2, short), (3, None), (4, ""), (None, "after")], "item_id long, text string")
    rows = spark.createDataFrame([(1, text), (2, " ".join(item[:9])), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in benchmark_scan.scan_documents(rows, bench).collect()}
    assert (got[1].n_words, got[1].n_hit, got[1].items) == (18, 15, ["1", "2"])
    assert [text[s.start:s.end] for s in got[1].spans] == [", ".join(item[2:13]).upper(), "only FOUR words-here"]
    assert not got[2].contaminated and got[3].n_words == 0
    assert benchmark_scan.scan_documents(docs, bench.limit(0)).where("contaminated").isEmpty()


def test_a_benchmark_of_any_size_is_searched_as_plain_search_does(spark):
    rnd = random.Random(2)
    def text(n):
        return " ".join(rnd.choices("ab", k=n))

    items = [(i, text(rnd.choice([2, 6, 9, 14]))) for i in range(30)] + [(3, text(12))]
    texts = [(i, text(rnd.choice([0, 3, 40, 90]))) for i in range(40)]
    expected = {}
    for doc, words_of in ((i, t.split()) for i, t in texts):
        hit, found = set(), set()
        for item, parts in ((i, t.split()) for i, t in items):
            width = min(8, len(parts))
            windows = {tuple(parts[at:at + width]) for at in range(len(parts) - width + 1)}
            for at in range(len(words_of) - width + 1):
                if tuple(words_of[at:at + width]) in windows:
                    hit.update(range(at, at + width))
                    found.add(str(item))
        expected[doc] = (len(words_of), len(hit), sorted(found))
    bench, docs = spark.createDataFrame(items, "item_id long, text string"), spark.createDataFrame(texts, "doc_id long, text string")
    one, many = ({r.doc_id: r for r in benchmark_scan.scan_documents(docs, bench, 8, size).collect()} for size in (10_000, 200))
    assert {i: (r.n_words, r.n_hit, r["items"]) for i, r in one.items()} == expected and many == one


def test_near_copies_share_a_class(docs):
    got = {r.doc_id: r.class_id for r in near_documents.near_duplicates(docs).where("doc_id IS NOT NULL").collect()}
    assert {got[i] for i in range(8)} == {0}
    assert got[22] == 21 and got[24] == 23
    assert all(got[i] == i for i in (10, 11, 12, 20, 25, 26))
    assert near_documents.near_duplicates(docs).count() == docs.count()
    assert near_documents.near_duplicates(docs.limit(0)).isEmpty()


def test_a_line_repeated_many_times_does_not_hide_a_near_copy(spark):
    rnd = random.Random(6)
    rows = []
    for i in range(0, 24, 2):
        text = " ".join(words(rnd, 154))
        rows += [(i, text), (i + 1, text + ("\n" + " ".join(words(rnd, 33))) * 20)]
    got = near_documents.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i - i % 2 for i, _ in rows}


def test_shared_passages_are_found_and_the_first_stays(docs):
    rows = repeated_passages.repeated_passages(docs.where("doc_id >= 10")).collect()
    assert sorted((r.doc_id, r.paragraph, r.removed) for r in rows) == [(10, 1, False), (11, 1, True), (12, 1, True)]
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert len({texts[r.doc_id][r.start:r.end] for r in rows}) == 1 and rows[0].n_words == 60
    assert repeated_passages.repeated_passages(docs.limit(0)).isEmpty()


def test_shared_runs_equal_a_search_of_every_run(spark):
    rnd, size = random.Random(4), 12
    # Made-up words; pieces come in several documents, some of them one word again and again
    pieces = [rnd.choices("abcdefgh", k=30) for _ in range(6)] + [["a"] * 25, ["a", "b"] * 15]
    texts = [sum(rnd.choices(pieces, k=4), []) for _ in range(12)] + [[], ["a"] * 5]
    for text in texts[:6]:
        text[rnd.randrange(len(text))] = "x"
    places = defaultdict(list)
    for doc, text in enumerate(texts):
        for at in range(len(text) - size + 1):
            places[tuple(text[at:at + size])].append((doc, at))
    expected = []
    for doc, text in enumerate(texts):
        last = None
        for at in range(len(text) - size + 1):
            found = places[tuple(text[at:at + size])]
            docs = Counter(d for d, _ in found)
            told = (frozenset(d for d, n in docs.items() if n % 2), len(found), (doc, at) != min(found)) if len(docs) > 1 else None
            if told and told == last:
                expected[-1][2] = 2 * (at + size) - 1
            elif told:
                expected.append([doc, 2 * at, 2 * (at + size) - 1, *told[1:]])
            last = told
    rows = spark.createDataFrame([(doc, " ".join(text)) for doc, text in enumerate(texts)], "doc_id long, text string")
    got = repeated_passages.shared_runs(rows, size).select("doc_id", "start", "end", "occurrences", "removed").collect()
    assert sorted(map(list, got)) == sorted(expected)


def test_copies_of_a_text_store_far_fewer_rows_than_words(spark, monkeypatch):
    stored, write = [], repeated_passages.materialize

    def counted(table, path):
        out = write(table, path)
        stored.append(out.count())
        return out

    monkeypatch.setattr(repeated_passages, "materialize", counted)
    text = " ".join(f"w{i}" for i in range(2000))
    assert repeated_passages.shared_runs(spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string"), 40).count() == 2
    assert max(stored) < 1000


def test_only_texts_shared_in_parts_move_the_places_of_all_runs(spark, monkeypatch):
    moved, write = {}, repeated_passages.materialize

    def counted(table, path):
        out = write(table, path)
        moved[path.rsplit("/", 1)[-1]] = out.count()
        return out

    monkeypatch.setattr(repeated_passages, "materialize", counted)
    text = [f"w{i}" for i in range(300)]
    rows = [(1, " ".join(text)), (2, " ".join(text))]
    assert repeated_passages.shared_runs(spark.createDataFrame(rows, "doc_id long, text string"), 40).count() == 2
    assert moved["cut"] == 0
    rows.append((3, " ".join(text[:100])))
    assert repeated_passages.shared_runs(spark.createDataFrame(rows, "doc_id long, text string"), 40).count() == 5
    assert 0 < moved["cut"] < moved["stretches"] / 3


def test_passages_are_found_across_short_lines_and_inside_long_ones(spark):
    rnd = random.Random(7)
    across, inside = words(rnd, 50), words(rnd, 40)

    def between(passage, mark, before, after):
        return " ".join(words(rnd, before)) + "é " + mark.join(passage) + " " + " ".join(words(rnd, after))

    rows = [(1, between(across, "\n", 9, 90)), (2, "x\n" + between(across, " ", 200, 7)), (3, between(inside, " ", 150, 150)),
            (4, between(inside, " ", 300, 0)), (5, between(inside[1:], " ", 60, 60)), (6, None)]
    got = repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.paragraph, r.n_words, r.occurrences, r.removed) for r in got) == [
        (1, 0, 50, 2, False), (2, 1, 50, 2, True), (3, 0, 40, 2, False), (4, 0, 40, 2, True)]
    texts = dict(rows)
    assert all(texts[r.doc_id][r.start:r.end].split() == (across if r.doc_id < 3 else inside) for r in got)
    assert len({r.class_id for r in got}) == 2


def test_base_score_is_exact_and_the_model_learns(spark, docs):
    rnd = random.Random(2)
    known = words(rnd, 50)
    extra = spark.createDataFrame([(100 + i, " ".join(rnd.choices(known, k=200)), None) for i in range(60)], DOCS)
    rows = docs.select("doc_id", "text", "source").unionByName(extra)
    texts = [(r.doc_id, re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), r.text or ""))) for r in rows.collect()]
    held = [i is not None and zlib.crc32(str(i).encode()) % 5 == 1 for i, _ in texts]
    counts = Counter(w for (_, t), h in zip(texts, held) if not h for w in [*t, None])
    total = sum(counts.values())
    base = {i: sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in [*t, None]) for i, t in texts}
    for r in context_mixing.score_texts(rows).collect():
        assert r.train_tokens == total and r.base_score == pytest.approx(base[r.doc_id])
        if r.held_out and r.doc_id >= 100:
            assert r.score > -200 * 5.5  # unseen byte pairs would cost more than twice that
    assert context_mixing.score_texts(docs.limit(0)).isEmpty()


def test_toxic_texts_are_told_from_held_out_labels(spark, docs):
    rnd = random.Random(3)
    rows = []
    for i in range(900):
        toxic = i % 5 == 0
        text = words(rnd, rnd.choice([20, 400])) + ["vile"] * toxic + ["rude"] * (i % 10 == 0)
        rows.append((i, " ".join(rnd.sample(text, len(text))), int(i % 3 == 0), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, spam int, toxic int")
    chain = toxicity.fit_chain(table, table.where("doc_id < 600").select("doc_id", "spam", "toxic"), ("spam", "toxic"))
    scored = toxicity.score_documents(table.where("doc_id >= 600"), chain, ("spam", "toxic"))
    assert scored.where("rejected <> (toxic = 1)").count() == 0
    assert toxicity.score_documents(docs, chain, ("spam", "toxic")).where("rejected").isEmpty()
    none = toxicity.fit_chain(table, table.limit(0), ("spam", "toxic"))
    assert toxicity.score_documents(table, none, ("spam", "toxic")).where("rejected").isEmpty()


def test_forest_keeps_credentials_and_drops_long_words(spark, docs):
    """The credentials are random characters made up here."""
    rnd = random.Random(4)
    def key():
        return "".join(rnd.choices("0123456789abcdef", k=40))

    rows = [(i, f'see token = "{key()}" and thetionandingthatwithment or /usr/share/thementing/forthe') for i in range(80)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = secret_forest.candidates(table)
    common = ["thetionandingthatwithment", "thementing", "usr", "share"]
    labelled = found.where("doc_id < 50").withColumn("label", F.col("before").endswith('"').cast("int"))
    got = secret_forest.secrets(found, secret_forest.fit_forest(labelled, common), common).collect()
    texts = dict(rows)
    assert sorted(r.doc_id for r in got) == list(range(80))
    assert all(texts[r.doc_id][r.start:r.end] == r.value and len(r.value) == 40 for r in got)
    assert secret_forest.candidates(docs.where("doc_id < 25")).isEmpty()


def test_credentials_of_unseen_kinds_are_found(spark, data_dir):
    """The credentials are random characters made up here. The form of the last two kinds tells nothing."""
    rnd = random.Random(9)
    alnum = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    kinds = [lambda: "token = \"" + "".join(rnd.choices("0123456789abcdef", k=40)) + '"',
             lambda: "use ghp_" + "".join(rnd.choices(alnum, k=36)) + " here",
             lambda: "aws_secret_access_key = " + "".join(rnd.choices(alnum + "/+", k=40)),
             lambda: "password=" + "".join(rnd.choices("abcdefghijk", k=6)) + str(rnd.randrange(1000, 9999))]
    plain = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select(
        "doc_id", F.regexp_replace("text", "(?i)AKIA|passw|token", "").alias("text"))
    made = spark.createDataFrame([(-1 - i, f"and so {kinds[i % 4]()} stays") for i in range(200)], "doc_id long, text string")
    found = Counter(r.doc_id for r in jobs.secret_findings(plain.unionByName(made)).collect())
    for kind in range(4):
        assert sum(-1 - i in found for i in range(kind, 200, 4)) >= 45, (kind, found)
    assert sum(n for doc, n in found.items() if doc >= 0) <= 0.01 * plain.count()
    assert jobs.secret_findings(made.limit(0)).isEmpty()
    assert jobs.secret_findings(plain.where(~F.col("text").rlike("[0-9a-f]{12}"))).isEmpty()


def test_any_value_of_a_credential_word_is_a_candidate(spark):
    """The credentials are made up here."""
    cases = [("password=hunter2024", "hunter2024"), ("so pwd: S3cure!pass#9, then", "S3cure!pass#9"),
             ("token=abcdefghijklmnop.qrstuv.wxyz.", "abcdefghijklmnop.qrstuv.wxyz"), ('"secret": "two words; é"', "two words; é"),
             ("MY_SERVICE_ACCESS_KEY=x1", "x1"), ("DB_PASSWORD='a\"b'", 'a"b')]
    table = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    got = secret_forest.with_features(secret_forest.candidates(table), []).collect()
    assert all(cases[r.doc_id][0][r.start:r.start + len(r.value)] == r.value for r in got)
    for i, (_, value) in enumerate(cases):
        assert [r.f_assigned for r in got if r.doc_id == i and r.value == value] == [1.0]
    plain = spark.createDataFrame([(1, "The key is lost: a token of love, = or : alone")], "doc_id long, text string")
    assert secret_forest.candidates(plain).isEmpty()


def test_best_branch_of_a_reply_tree_reads_back_exactly(spark):
    rows = [(1, 1, None, "user", "<s>hi[INST] <\\|x|>", 0.0), (1, 2, 1, "assistant", "worse", 0.1), (1, 3, 1, "assistant", "</s>\n\\</s>", 0.9),
            (1, 4, 3, "user", None, None), (1, 5, 4, "assistant", "<<SYS>>日本<|", 0.9), (2, 1, 9, None, "alone", None)]
    table = spark.createDataFrame(rows, "tree_id long, node_id long, parent_id long, role string, text string, score double")
    made = chat_trees.format_branches(table, branches=2).withColumns({
        "turns": chat_trees.read_turns(F.col("formatted")), "loss": chat_trees.trained_text(F.col("formatted"), F.col("loss_spans"))})
    got = {(r.tree_id, r.branch): r for r in made.collect()}
    assert [(t.role, t.text) for t in got[1, 1].turns] == [(r[3], r[4] or "") for r in rows if r[1] in (1, 3, 4, 5) and r[0] == 1]
    assert got[1, 1].loss == rows[2][4] + rows[4][4] and got[1, 2].n_turns == 2 and got[2, 1].loss == ""
    loop = spark.createDataFrame([(1, 1, 2), (1, 2, 1)], "tree_id long, node_id long, parent_id long")
    with pytest.raises(ValueError):
        chat_trees.reply_paths(loop)


def test_conversations_keep_all_turns(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/conversations.parquet")
    texts = {}
    for r in sorted(rows.collect(), key=lambda r: (r.conv_id, r.turn, r.role, r.text or "")):
        texts.setdefault(r.conv_id, []).append(f"{r.role}\n{r.text or ''}\n")
    got = {r.conv_id: r.turns_sha256 for r in jobs.formatted_conversations(rows).collect()}
    assert got == {i: hashlib.sha256("".join(t).encode()).hexdigest() for i, t in texts.items()}
    assert jobs.formatted_conversations(rows.limit(0)).isEmpty()
