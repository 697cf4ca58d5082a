"""Message decoding keeps texts exactly and refuses what is not one JSON object;
streams read a table stored in one file or in many. All messages are made up."""

import pytest

from starloom.functions.conform import to_whole
from starloom.plans import queries
from starloom.plans.load import load_batch
from starloom.plans.storage import Warehouse
from starloom.sources.csv_files import read_landed_csv
from starloom.sources.messages import MESSAGE_SCHEMA, decode, stage_messages
from starloom.sources.publish import write_event_lines
from starloom.spec import SALE_COLUMNS
from starloom.streaming import reports

CASES = [
    ('{"id": 1.10}', True, "1.10"),
    ('{"id":12345678.5}', True, "12345678.5"),
    ('{"id":-1e5,"sale_date":"a 12, \\"7, 8\\" b"}', True, "-1e5"),
    ('\n\t{"id":5}', True, "5"),
    ('{"id":true}', True, "true"),
    ('{"id":"7, 8]"}', True, "7, 8]"),
    ('{"other":[1,{"id":2}]}', True, None),
    ("{}", True, None),
    ('{"id":null}', True, None),
    ('{"id":1} trailing', False, None),
    ('{"id":5}{"id":6}', False, None),
    ('{"id":5},{"id":6}', False, None),
    ('{"id":NaN}', False, None),
    ('{"id":01}', False, None),
    ("{'id':1}", False, None),
    ('{"id":1', False, None),
    ("[]", False, None),
    ("null", False, None),
    ("5", False, None),
    ("", False, None),
    (None, False, None),
]


def test_decoding_keeps_number_texts_and_refuses_other_values(spark):
    rows = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "msg_offset long, value string")
    got = {r.msg_offset: (r.ok, r.id) for r in decode(rows).select("msg_offset", "ok", "id").collect()}
    assert [got[i] for i in range(len(CASES))] == [c[1:] for c in CASES]


def test_quarantine_keeps_the_text_of_rejected_messages(spark, scratch):
    good = '{"_event_id":"f:1","_source_file":"f","id":"1","customer_email":"a@x","seller_email":"s@x","sale_date":"1/2/2020"}'
    texts = [good, good[:-1], good.replace("1/2/2020", "soon").replace("f:1", "f:2"), None]
    rows = spark.createDataFrame(list(enumerate(texts, 1)), "seq long, value string")
    load_batch(Warehouse(spark, scratch), stage_messages(decode(rows)))
    kept = {r.seq: r.message for r in Warehouse(spark, scratch).current("quarantine").collect()}
    assert kept == {2: texts[1], 3: texts[2], 4: None}


def test_number_followed_by_a_line_break_is_no_number(spark):
    rows = spark.createDataFrame([("25",), ("25\n",)], "x string")
    assert [r[0] for r in rows.select(to_whole("x")).collect()] == [25, None]


def test_stream_reads_a_folder_of_part_files_like_one_file(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.001"
    messages = spark.read.parquet(f"{source}/sale_messages.parquet")
    messages.repartition(3).write.parquet(f"{tmp_path}/sale_messages.parquet")
    one, many = (queries.event_stream_source(spark, d) for d in (source, str(tmp_path)))
    assert many.count() == messages.count() == one.count()
    assert many.exceptAll(one).isEmpty()


def test_reports_of_an_empty_topic_are_empty(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    for report in (reports.stream_daily_totals, reports.stream_file_counts, reports.minute_counts, reports.late_messages):
        assert report(warehouse).isEmpty()


def test_stream_schema_has_all_message_columns():
    assert MESSAGE_SCHEMA.fieldNames() == ["msg_offset", "topic_partition", "received_at", "value"]


@pytest.mark.parametrize("unused", [3, 150])
def test_csv_keeps_sale_columns_after_many_unknown_ones(spark, scratch, tmp_path, unused):
    header = [f"unused{i}" for i in range(unused)] + SALE_COLUMNS
    (tmp_path / "MOCK_DATA (1).csv").write_text("\n".join([",".join(header), ",".join(f"v{i}" for i in range(len(header)))]))
    row = read_landed_csv(spark, str(tmp_path), scratch).collect()[0]
    assert (row.source_file, row.line_no) == ("MOCK_DATA (1).csv", 1)
    assert [row[c] for c in SALE_COLUMNS] == [f"v{unused + i}" for i in range(len(SALE_COLUMNS))]


def test_changed_input_is_read_anew(spark, data_dir, tmp_path):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/sale_rows.parquet")
    for part in (rows, rows.where("line_no <= 20")):
        part.write.mode("overwrite").parquet(f"{tmp_path}/sale_rows.parquet")
        spark.catalog.refreshByPath(f"{tmp_path}/sale_rows.parquet")
        expected = queries.loadable_rows(part).count()
        assert queries.record_validate(spark, str(tmp_path)).count() == expected
        rows = spark.read.parquet(f"{data_dir}/sf0.001/sale_rows.parquet")


def test_published_lines_are_stored_compressed_and_read_back(spark, scratch):
    # Made-up messages that share most of their text
    sent = spark.range(1, 2001).selectExpr("id AS seq", "concat(repeat('text é ', 50), id) AS value")
    write_event_lines(sent, scratch)
    stored = spark.read.format("binaryFile").option("pathGlobFilter", "*.json*").load(scratch).agg({"length": "sum"}).first()[0]
    assert stored < 100_000  # of about 700,000 bytes of text
    assert sorted(spark.read.schema("seq bigint, value string").json(scratch).collect()) == sorted(sent.collect())
