"""Landed files are published once each, and a stream continues a loaded star."""

import json

import pytest

from helpers import message, messages
from starloom.streaming.publishing import PUBLISHED, start_publishing


def test_files_are_published_once_also_after_a_stop(spark, scratch, tmp_path):
    """The sales are made up; their files have differing headers."""
    landing, topic = tmp_path / "landing", f"{scratch}/topic"
    landing.mkdir()

    def publish(**more):
        start_publishing(spark, str(landing), topic, **more).awaitTermination()
        rows = spark.read.schema(PUBLISHED).parquet(topic).collect()
        return sorted((r.seq, json.loads(r.value)["_event_id"], json.loads(r.value)["product_name"]) for r in rows)

    def stop(number):
        raise RuntimeError("stopped on purpose")

    assert publish() == []
    (landing / "MOCK_DATA (2).csv").write_text('id,product_name\n7,"a\nb"\n8,NA\n')
    (landing / "MOCK_DATA (1).csv").write_text("product_name,id\nx,1\n")
    (landing / "other.csv").write_text("product_name,id\nx,1\n")
    first = [(1, "MOCK_DATA (1).csv:1", "x"), (2, "MOCK_DATA (2).csv:7", "a\nb"), (3, "MOCK_DATA (2).csv:8", None)]
    assert publish() == first and publish() == first
    (landing / "MOCK_DATA (3).csv").write_text("id,product_name\n")
    assert publish() == first
    (landing / "MOCK_DATA (4).csv").write_text("id,product_name\n1,y\n")
    with pytest.raises(Exception, match="stopped on purpose"):
        publish(on_sent=stop)
    # Sent a second time, with the same number
    assert publish() == [*first, *[(4, "MOCK_DATA (4).csv:1", "y")] * 2]
