"""Stream-loaded tables equal the reference SQL over the topic, apart from
created_at (the time of the micro-batch that first wrote a row)."""

import pytest

from compare import duck, rows_of_duck, rows_of_spark, same_rows
from starloom.plans import queries as q
from starloom.plans.reference_sql import NUMBERED_STAR_CTES


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,star,table", [
    
    ("stream_multi_partition_order", NUMBERED_STAR_CTES, "fact_sales")])
def test_stream_tables_match_reference(spark, data_dir, folder, job, star, table):
    path = f"{data_dir}/{folder}"
    cols, expected = rows_of_duck(duck(path), star + f"SELECT * EXCLUDE (created_at) FROM {table}")
    got = getattr(q, job)(spark, path).drop("created_at")
    assert list(got.columns) == cols
    ok, msg = same_rows(rows_of_spark(got), expected)
    assert ok, msg
