"""Customer segments of a small star."""

from helpers import sale_row, sale_rows

from starloom.plans.csv_load import load_landed
from starloom.plans.segments import customer_segments
from starloom.plans.storage import Warehouse


def test_segments_read_stored_features(spark, scratch):
    sales = sale_rows(spark, [sale_row(
        "MOCK_DATA (1).csv", i, id=str(i), customer_email=f"c{i % 7}@example.com", seller_email="s@example.com", sale_date="3/4/2021",
        sale_quantity="2", sale_total_price=f"{i}.5", customer_pet_type="cat" if i % 2 else "dog") for i in range(1, 60)])
    wh = Warehouse(spark, f"{scratch}/star")
    load_landed(wh, sales)
    segments = customer_segments(wh.star(), k=2)
    assert segments.count() == 7
    assert all("/starloom-features-" in f for f in segments.inputFiles())
