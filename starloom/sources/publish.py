"""Publishing landed CSV rows as JSON sale-event messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.records import clean_cells, with_event_id
from starloom.spec import NA_TOKENS, SALE_COLUMNS


def event_messages(numbered: DataFrame, tokens=NA_TOKENS) -> DataFrame:
    """One message per numbered landed row: (seq, source_file, event_id, value).

    The value is a JSON object of the 47 fields as strings, missing values as
    JSON null (kept, not dropped), plus ``_source_file`` and ``_event_id``.
    """
    rows = with_event_id(clean_cells(numbered, tokens))
    body = F.struct(*SALE_COLUMNS, F.col("source_file").alias("_source_file"),
                    F.col("event_id").alias("_event_id"))
    value = F.to_json(body, {"ignoreNullFields": "false"})
    return rows.select("seq", "source_file", "event_id", value.alias("value"))


def write_event_lines(messages: DataFrame, folder: str, files: int | None = None) -> None:
    """Write messages as gzipped JSON lines ({"seq", "value"}) in seq order: each file
    holds one seq range and files are numbered in that order."""
    ordered = messages.select("seq", "value")
    ordered = ordered.repartitionByRange(files, "seq") if files else ordered.orderBy("seq")
    ordered.sortWithinPartitions("seq").write.mode("overwrite").json(folder, compression="gzip")


def seq_header(seq: Column) -> Column:
    """The message headers that hold ``seq``, as ``sources.messages`` reads them."""
    return F.array(F.struct(F.lit("seq").alias("key"), seq.cast("string").cast("binary").alias("value")))


def write_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send the messages to a Kafka topic (needs the Spark Kafka connector).
    Tasks send at the same time, so each message carries its seq in a header."""
    (messages.select("value", seq_header(F.col("seq")).alias("headers"))
     .write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic)
     .save())
