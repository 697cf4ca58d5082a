"""Every job that has reference SQL returns exactly what the SQL returns."""

import pytest

from compare import duck, rows_of_duck, rows_of_spark, same_rows
from starloom.plans import queries as q
from starloom.plans.reference_sql import oracle_queries

ORDERED = {"load_report_ordered"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    path = f"{data_dir}/{folder}"
    cols, expected = rows_of_duck(duck(path), oracle_queries()[name])
    df = getattr(q, name)(spark, path)
    assert list(df.columns) == list(cols)
    ok, msg = same_rows(rows_of_spark(df), expected, ordered=name in ORDERED)
    assert ok, msg
