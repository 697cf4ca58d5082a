"""Many batches: compaction, rising seqs, work folders and message order."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import sale_row, sale_rows
from starloom.plans import event_ids, storage
from starloom.plans import queries as q
from starloom.plans.csv_load import stage_landed
from starloom.plans.load import OutOfOrder, load_batch
from starloom.plans.storage import Warehouse
from starloom.spec import TABLES

T0 = dt.datetime(2024, 1, 1)


def staged(spark, numbers):
    """Made-up sales: three customers take turns, and every fifth sale repeats an id."""
    rows = sale_rows(spark, [sale_row("f", n, id=str(n - n % 5), customer_email=f"c{n % 3}@x", customer_age=str(n),
                                      seller_email="s@x", sale_date="1/2/2020") for n in numbers])
    return stage_landed(rows.withColumn("seq", F.col("line_no")))


def content(wh):
    return {t: sorted(map(tuple, wh.current(t).drop("created_at").collect())) for t in TABLES}


def test_many_compacted_batches_equal_one(spark, scratch, monkeypatch):
    monkeypatch.setattr(storage, "COMPACT_EVERY", 3)
    one, many = Warehouse(spark, f"{scratch}/one"), Warehouse(spark, f"{scratch}/many")
    load_batch(one, staged(spark, range(1, 15)), load_ts=T0)
    for at in range(1, 15, 2):
        load_batch(many, staged(spark, range(at, at + 2)), load_ts=T0)
    assert many.compactions() == [3, 6]
    assert content(many) == content(one)
    # Readers take the last compaction and the one batch after it
    files = many.current("dim_customer").inputFiles()
    assert any("/_compacted/dim_customer/batch_id=6/" in f for f in files)
    before = content(many)
    assert many.compact() == many.compact() == 7
    assert content(many) == before
    assert many.compacted("dim_customer", 7).count() == 3


def test_looking_up_event_ids_stays_flat_over_many_batches(spark, scratch, monkeypatch):
    monkeypatch.setattr(storage, "COMPACT_EVERY", 4)
    monkeypatch.setattr(event_ids, "BUCKET_ROWS", 10)
    wh = Warehouse(spark, scratch)
    names = spark.createDataFrame([], storage.STAR_DDL["fact_sales"]).columns

    def sales(low, high):
        """Made-up facts, of which only the event id matters."""
        ids = spark.range(low, high, numPartitions=1).select(F.concat(F.lit("f:"), "id").alias("event_id"))
        return ids.select(*[F.col(c) if c == "event_id" else F.lit(None).alias(c) for c in names])

    read = []
    for n in range(1, 41):
        if n % 13 == 1 and n > 1:  # a new id, one from long before and one from just now
            ids = sales(10 * n - 11, 10 * n - 9).unionAll(sales(3, 4))
            found = [r.event_id for r in event_ids.stored_ids(wh, ids, n).collect()]
            assert {"f:3", f"f:{10 * n - 11}"} <= set(found) and len(set(found)) == len(found)
            read.append(len(found))
        wh.write("fact_sales", sales(10 * n - 10, 10 * n), n)
        wh.commit(n, T0, n)
        event_ids.extend_id_runs(wh)
    assert max(read) < 200  # of 130, 260 and 390 stored ids
    runs = event_ids.id_runs(wh)
    assert [(r.low, r.high, r.level) for r in runs] == [(1, 16, 1), (17, 32, 1), (33, 36, 0), (37, 40, 0)]
    one = spark.createDataFrame([("f:3",)], "event_id string")
    assert event_ids.stored_ids(wh, one, 41).count() < 100
    # A batch that runs again doesn't see itself or later ones
    assert {r.event_id for r in event_ids.stored_ids(wh, sales(0, 400), 18).collect()} == {f"f:{i}" for i in range(170)}


def test_older_records_in_a_later_batch_fail(spark, scratch):
    wh = Warehouse(spark, scratch)
    load_batch(wh, staged(spark, [5, 6]), load_ts=T0)
    with pytest.raises(OutOfOrder):
        load_batch(wh, staged(spark, [4, 7]), load_ts=T0)
    load_batch(wh, staged(spark, [5, 6]), batch_id=1, load_ts=T0)  # the same batch again
    assert len(wh.batches()) == 1


def test_compacted_products_equal_the_daily_load(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    wh = q._load_daily(spark, folder, listed_only=True)
    expected = sorted(map(str, wh.current("dim_product").collect()))
    assert len(wh.batches()) > 1
    assert sorted(map(str, q.dimension_compaction(spark, folder).collect())) == expected


def test_schema_create_leaves_existing_tables(spark, scratch):
    assert set(Warehouse(spark, scratch).create()) == {*TABLES, "quarantine"}
    load_batch(Warehouse(spark, scratch), staged(spark, [1]), load_ts=T0)
    again = Warehouse(spark, scratch)
    assert again.create() == []
    assert again.current("fact_sales").count() == 1


def test_last_projected_records_are_the_dimensions(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    made, star = q.entity_projection(spark, folder), q.loaded_star(spark, folder).star()
    for t in storage.DIMENSIONS:
        names = made.schema[t].dataType.names
        last = made.groupBy(F.col(f"{t}.{storage.TABLE_KEYS[t][1]}")).agg(F.max_by(t, "seq").alias("r")).select("r.*")
        assert set(star[t].columns) - set(names) == {storage.TABLE_KEYS[t][0], "created_at"}
        assert sorted(map(str, last.collect())) == sorted(map(str, star[t].select(names).collect()))


def test_a_further_landing_day_costs_only_its_own_load(spark, scratch):
    def jobs_for(days: int) -> int:
        """Spark jobs that loading files of ``days`` landing days takes; the rows are made up."""
        folder = f"{scratch}/{days}"
        cells = dict(customer_email="p@x", seller_email="s@x", sale_date="1/2/2020")
        names = [f"MOCK_DATA ({n}).csv" for n in range(days)]
        sale_rows(spark, [sale_row(n, 1, id="1", customer_age=str(i), **cells) for i, n in enumerate(names)]).write.parquet(
            f"{folder}/sale_rows.parquet")
        # The file with the lowest name lands last
        spark.createDataFrame([(n, T0 - dt.timedelta(days=i)) for i, n in enumerate(names)],
                              "file_name string, landed_at timestamp_ntz").write.parquet(f"{folder}/source_files.parquet")
        before = len(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
        [row] = q.incremental_landing_load(spark, folder).collect()
        assert (row.customer_id, row.age) == (1, 0)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(None)) - before

    more = (jobs_for(4) - jobs_for(2)) / 2
    assert more < 70, more
