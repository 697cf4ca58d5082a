"""What keeps the cost of large loads in proportion to their rows."""

import pytest
from helpers import message, messages, sale_row, sale_rows

from starloom.plans import queries
from starloom.plans.csv_load import load_landed, stage_landed
from starloom.plans.load import keyed_rows
from starloom.plans.storage import Warehouse
from starloom.session import materialize
from starloom.sources.landed import scan_landed


def _sales(spark, n: int):
    return sale_rows(spark, [sale_row("MOCK_DATA (1).csv", i, id=str(i), customer_email=f"c{i % 7}@example.com", seller_email="s@example.com",
                                      sale_date="3/4/2021", sale_quantity="2", sale_total_price=f"{i}.5", supplier_name=f"s{i % 3}",
                                      customer_pet_type="cat" if i % 2 else "dog") for i in range(1, n)])


def test_supplier_ids_reach_records_without_moving_them(spark, scratch):
    staged = materialize(stage_landed(scan_landed(_sales(spark, 30), f"{scratch}/n")), f"{scratch}/staged")
    wh = Warehouse(spark, f"{scratch}/star")
    load_landed(wh, _sales(spark, 30))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")  # as for a supplier table too large for Spark's own choice
    try:
        keyed = keyed_rows(staged, wh.current("dim_supplier"))
        assert keyed.where("supplier_id IS NOT NULL").count() == 29
        assert "SortMergeJoin" not in keyed._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_publishing_stores_no_staged_records(spark, scratch):
    _sales(spark, 30).write.parquet(f"{scratch}/sale_rows.parquet")
    messages = queries.csv_sales_publish(spark, scratch)
    assert sorted(r.seq for r in messages.select("seq").collect()) == list(range(1, 30))
    assert queries._scanned(spark, scratch).staged is None
