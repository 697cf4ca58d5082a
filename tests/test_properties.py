"""Loading in pieces, replaying and restarting give the same star."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.plans.csv_load import load_landed
from starloom.plans.load import BatchRejected
from starloom.plans.storage import Warehouse
from starloom.spec import TABLES
from starloom.sources.landed import matches_glob

T0 = dt.datetime(2024, 1, 1)


def content(df):
    return sorted(tuple(r) for r in df.drop("created_at").collect())


def star_content(wh):
    return {t: content(wh.current(t)) for t in TABLES}


@pytest.fixture(scope="module")
def rows(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.001/sale_rows.parquet")


@pytest.fixture(scope="module")
def one_batch(spark, rows):
    from starloom.session import new_run_dir

    wh = Warehouse(spark, new_run_dir(spark, "one"))
    load_landed(wh, rows, load_ts=T0)
    return wh


def loadable_files(rows):
    return sorted(r[0] for r in rows.where(matches_glob("source_file")).select("source_file").distinct().collect())


def test_file_batches_in_name_order_equal_one_batch(spark, rows, one_batch, scratch):
    files = loadable_files(rows)
    wh = Warehouse(spark, scratch)
    for i, f in enumerate(files):
        load_landed(wh, rows.where(F.col("source_file") == f), load_ts=T0 + dt.timedelta(days=i))
    assert star_content(wh) == star_content(one_batch)


def test_replay_changes_nothing(spark, rows, one_batch, scratch):
    wh = Warehouse(spark, scratch)
    load_landed(wh, rows, load_ts=T0)
    before = {t: sorted(tuple(r) for r in wh.current(t).collect()) for t in TABLES}
    load_landed(wh, rows, load_ts=T0 + dt.timedelta(days=1))
    after = {t: sorted(tuple(r) for r in wh.current(t).collect()) for t in TABLES}
    assert before == after
    # Only the quarantine gains rows: one entry per invalid row per batch.
    assert wh.current("quarantine").count() == 2 * one_batch.current("quarantine").count()


def test_created_at_is_kept_from_the_first_batch(spark, rows, scratch):
    files = loadable_files(rows)
    wh = Warehouse(spark, scratch)
    t2 = T0 + dt.timedelta(days=1)
    load_landed(wh, rows.where(F.col("source_file") == files[0]), load_ts=T0)
    first_keys = {r[0] for r in wh.current("dim_customer").select("customer_email").collect()}
    load_landed(wh, rows.where(F.col("source_file").isin(files[1:])), load_ts=t2)
    for email, created in wh.current("dim_customer").select("customer_email", "created_at").collect():
        assert created == (T0 if email in first_keys else t2)


def test_all_or_nothing_leaves_tables_empty(spark, rows, scratch):
    wh = Warehouse(spark, scratch)
    with pytest.raises(BatchRejected) as err:
        load_landed(wh, rows, all_or_nothing=True)
    assert err.value.report.count() == err.value.bad_rows > 0
    assert all(wh.current(t).count() == 0 for t in TABLES)
    assert wh.batches() == []


def split_messages(spark, data_dir, folder, parts=3):
    """Land the topic as ``parts`` files by offset range, one after another,
    so the file source (which reads files by landing time) sees them in
    offset order, as a topic delivers them."""
    msgs = spark.read.parquet(f"{data_dir}/sf0.001/sale_messages.parquet")
    top = msgs.agg(F.max("msg_offset")).first()[0] + 1
    for i in range(parts):
        lo, hi = top * i // parts, top * (i + 1) // parts
        part = msgs.where((F.col("msg_offset") >= lo) & (F.col("msg_offset") < hi))
        part.coalesce(1).sortWithinPartitions("msg_offset").write.mode("append").parquet(folder)
    return folder


class Stop(Exception):
    """Raised on purpose to interrupt a micro-batch."""


def test_dedupe_reads_only_the_batch_files_and_still_finds_repeats(spark, scratch):
    from helpers import sale_row, sale_rows

    # Made-up rows: file f2 is loaded twice; a file with ':' in its name
    # cannot meet it, since valid ids hold no ':'.
    cells = dict(customer_email="p@x", seller_email="s@x", sale_date="1/2/2020")
    wh = Warehouse(spark, scratch)
    load_landed(wh, sale_rows(spark, [sale_row("f2:1", 1, id="5", **cells)]), glob="*", load_ts=T0)
    load_landed(wh, sale_rows(spark, [sale_row("f2", 1, id="1", **cells)]), glob="*", load_ts=T0)
    load_landed(wh, sale_rows(spark, [sale_row("f2", 1, id="1", **cells), sale_row("f2", 2, id="2", **cells)]),
                glob="*", load_ts=T0)
    facts = sorted((r.event_id, r.fact_id) for r in wh.current("fact_sales").collect())
    assert facts == [("f2:1", 2), ("f2:1:5", 1), ("f2:2", 4)]
