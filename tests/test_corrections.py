"""Change feed, quarantine salvage and file withdrawal on small made-up sales."""

import datetime as dt
import json

import pytest

from helpers import sale_row, sale_rows
from starloom.plans.csv_load import stage_landed
from starloom.plans.load import load_batch
from starloom.plans.salvage import open_quarantine, salvage
from starloom.plans.storage import Warehouse
from starloom.plans.withdrawal import withdraw_file
from starloom.session import materialize
from starloom.sources.landed import scan_landed
from starloom.spec import TABLE_KEYS, TABLES

A, B = "MOCK_DATA (1).csv", "MOCK_DATA (2).csv"


def sale(file, line, **cells):
    """A made-up sale that is valid unless ``cells`` say otherwise."""
    return sale_row(file, line, **({"id": str(line), "customer_email": "ann@inbox.test", "seller_email": "s@sellers.test",
                                    "sale_date": "1/2/2021", "product_name": "Ball"} | cells))


@pytest.fixture
def load(spark, scratch):
    """A function that loads rows as one batch and gives the star and the staged rows."""
    def run(rows):
        staged = materialize(stage_landed(scan_landed(sale_rows(spark, rows), f"{scratch}/n")), f"{scratch}/staged")
        wh = Warehouse(spark, f"{scratch}/star")
        load_batch(wh, staged, load_ts=dt.datetime(2024, 1, 1), materialized=True)
        return wh, staged
    return run


def test_salvage_loads_sales_that_lack_only_descriptions(spark, load):
    wh, staged = load([sale(A, 1, customer_age="40"), sale(A, 2, customer_age="x"), sale(A, 3, sale_date="2/30/2021"),
                       sale(A, 4, product_price="y", sale_quantity="z"), sale(A, 5, id="2", product_expiry_date="soon"),
                       sale(A, 6, id="1", product_rating="high", customer_email="new@inbox.test")])
    assert wh.current("quarantine").count() == 5
    batch = salvage(wh, staged, dt.datetime(2024, 1, 2)).batch_id
    facts = {r.event_id: r.fact_id for r in wh.current("fact_sales").collect()}
    assert facts == {f"{A}:1": 1, f"{A}:2": 7}
    customers = {r.customer_email: (r.customer_id, r.age) for r in wh.current("dim_customer").collect()}
    assert customers == {"ann@inbox.test": (1, None), "new@inbox.test": (9, None)}
    assert sorted(r.seq for r in open_quarantine(wh).collect()) == [3, 4]
    # Nothing is left to salvage
    salvage(wh, staged, dt.datetime(2024, 1, 3))
    assert wh.last_batch() == batch + 1 and wh.current("fact_sales").count() == 2


def test_withdrawal_leaves_the_star_that_the_other_files_give(spark, load, scratch):
    wh, staged = load([sale(A, 1, customer_email="only@inbox.test"), sale(A, 2, customer_age="20"), sale(A, 3, sale_date="?"),
                       sale(B, 1, customer_age="50"), sale(B, 2, customer_email="bob@inbox.test", sale_date="3/4/2022")])
    valid = staged.where("is_valid")
    left = withdraw_file(wh, valid, A, Warehouse(spark, f"{scratch}/a"))
    assert {r.customer_email: (r.customer_id, r.age) for r in left.current("dim_customer").collect()} == {
        "ann@inbox.test": (2, 50), "bob@inbox.test": (5, None)}
    assert {r.fact_id for r in left.current("fact_sales").collect()} == {4, 5}
    assert left.current("quarantine").count() == 0 and wh.current("fact_sales").count() == 4
    left = withdraw_file(wh, valid, B, Warehouse(spark, f"{scratch}/b"))
    assert {r.customer_email: r.age for r in left.current("dim_customer").collect()} == {
        "ann@inbox.test": 20, "only@inbox.test": None}
    assert left.current("dim_date").count() == 1
    again = withdraw_file(left, valid, B, Warehouse(spark, f"{scratch}/again"))
    for table in TABLES:
        assert sorted(map(str, again.current(table).collect())) == sorted(map(str, left.current(table).collect()))


def test_a_second_withdrawal_brings_nothing_of_the_first_back(spark, load, scratch):
    third = "MOCK_DATA (3).csv"
    wh, staged = load([sale(A, 1, customer_age="20"), sale(B, 1, customer_age="30"), sale(third, 1, customer_age="40")])
    valid = staged.where("is_valid")
    left = withdraw_file(wh, valid, B, Warehouse(spark, f"{scratch}/one"))
    left = withdraw_file(left, valid, third, Warehouse(spark, f"{scratch}/two"))
    assert [(r.customer_id, r.age) for r in left.current("dim_customer").collect()] == [(1, 20)]
    assert [r.fact_id for r in left.current("fact_sales").collect()] == [1]
