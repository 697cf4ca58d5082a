"""Jobs whose results are checked by rule rather than by reference SQL."""

import pytest
from pyspark.sql import functions as F

from compare import duck
from starloom.plans import queries as q


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_approx_distinct_customers_within_tolerance(spark, folder):
    exact = dict(duck(folder).sql(
        "SELECT source_file, count(DISTINCT customer_email) FROM read_parquet('" + folder + "/sale_rows.parquet') "
        "GROUP BY 1").fetchall())
    valid = q._valid(spark, folder).groupBy("source_file").agg(F.count_distinct("customer_email")).collect()
    exact = dict((r[0], r[1]) for r in valid)
    for f, est in q.approx_distinct_customers_by_file(spark, folder).collect():
        e = exact[f]
        assert abs(est - e) <= (2 if e < 40 else 0.05 * e)


def test_approx_quantiles_rank_error(spark, folder):
    vals = sorted(r[0] for r in q.csv_star_load(spark, folder).where("sale_total_price IS NOT NULL")
                  .select("sale_total_price").collect())
    n = len(vals)
    for p, v in q.approx_sale_total_quantiles(spark, folder).collect():
        assert v in vals
        lo = sum(1 for x in vals if x < v)
        hi = sum(1 for x in vals if x <= v)
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_approx_top_sellers_rule(spark, folder):
    valid = q._valid(spark, folder)
    n = valid.count()
    exact = {r[0]: r[1] for r in valid.groupBy("seller_email").count().collect()}
    got = {r[0]: r[1] for r in q.approx_top_sellers(spark, folder).collect()}
    for s, c in exact.items():
        if c >= 0.05 * n:
            assert s in got
        if c < 0.04 * n:
            assert s not in got
    for s, est in got.items():
        assert abs(est - exact[s]) <= 0.005 * n


def test_customer_history_current_versions_equal_dimension(spark, folder):
    hist = q.customer_change_history(spark, folder)
    current = hist.where("is_current").drop("version", "from_seq", "to_seq", "is_current")
    dim = q.dim_customer_upsert(spark, folder).drop("customer_id", "created_at")
    assert sorted(map(tuple, current.collect())) == sorted(map(tuple, dim.collect()))
    # Versions are numbered 1..n without gaps and chain by seq.
    for email, versions in hist.groupBy("customer_email").agg(
            F.sort_array(F.collect_list(F.struct("version", "from_seq", "to_seq"))).alias("v")).collect():
        assert [v.version for v in versions] == list(range(1, len(versions) + 1))
        assert all(a.to_seq == b.from_seq for a, b in zip(versions, versions[1:]))


def test_published_values_round_trip(spark, folder):
    import json

    msgs = q.csv_sales_publish(spark, folder)
    cleaned = q.missing_value_normalize(spark, folder)
    sample = {r.seq: json.loads(r.value) for r in msgs.orderBy("seq").limit(200).collect()}
    for row in cleaned.where(F.col("seq") <= 200).collect():
        body = sample[row.seq]
        assert len(body) == 49
        for c, v in row.asDict().items():
            if c != "seq":
                assert body[c] == v


def test_event_stream_source_delivers_every_message(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = sorted(map(tuple, q.event_stream_source(spark, folder).collect()))
    want = sorted(map(tuple, spark.read.parquet(f"{folder}/sale_messages.parquet").collect()))
    assert got == want


def test_schema_create_leaves_loaded_tables_untouched(spark, data_dir):
    out = {r.table_name: r for r in q.star_schema_create(spark, f"{data_dir}/sf0.001").collect()}
    assert sorted(out) == sorted(["dim_customer", "dim_seller", "dim_store", "dim_supplier",
                                  "dim_product", "dim_date", "fact_sales"])
    assert all(r.created_first and not r.created_again for r in out.values())
    assert out["fact_sales"].rows > 0


def test_all_or_nothing_job_lists_exactly_the_quarantined_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    report = sorted(map(tuple, q.all_or_nothing_load(spark, folder).collect()))
    quarantined = sorted(map(tuple, q.bad_record_quarantine(spark, folder).select(
        "seq", "source_file", "line_no").collect()))
    assert report == quarantined and report
