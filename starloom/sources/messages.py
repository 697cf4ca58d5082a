"""The sale-event stream: sources and decoding of JSON messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.records import stage
from starloom.spec import EVENT_FIELDS, SALE_COLUMNS, event_json_schema

MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("value", T.StringType()),
])
#: A topic whose sender numbers the messages: seq is the message's own number.
NUMBERED_SCHEMA = T.StructType([*MESSAGE_SCHEMA, T.StructField("seq", T.LongType())])

_CORRUPT = "_corrupt_record"
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE",
                 "columnNameOfCorruptRecord": _CORRUPT}
#: Text up to a number that stands outside strings, then the number. Every match
#: begins where the last one ended, so no match begins inside a string.
_BARE_NUMBER = (r'\G((?:[^"0-9-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
                r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=[\s,}\]])')


def table_message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                         schema: T.StructType = MESSAGE_SCHEMA) -> DataFrame:
    """Messages landed as Parquet, read as a stream from the first file (the
    file source's checkpoint records which were read). ``path`` is a folder, or
    a pattern that fits folders of part files or single files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def kafka_message_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                         options: dict | None = None) -> DataFrame:
    """Messages of a Kafka topic from the earliest offset, in the message
    layout (see ``topic_messages``). Needs the Spark Kafka connector on the
    classpath."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest").option("includeHeaders", "true"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return topic_messages(reader.load())


def topic_messages(records: DataFrame) -> DataFrame:
    """Kafka records in the message layout, plus the ``seq`` that their sender
    put into the headers (NULL without one)."""
    header = F.filter("headers", lambda h: h["key"] == "seq")
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("topic_partition"),
        F.col("timestamp").cast("timestamp_ntz").alias("received_at"),
        F.col("value").cast("string").alias("value"),
        F.get(header, F.lit(0))["value"].cast("string").cast("bigint").alias("seq"),
    )


def published_event_stream(spark: SparkSession, folder: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Published JSON-lines events ({"seq", "value"} per line) as a stream."""
    reader = spark.readStream.schema("seq bigint, value string")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(folder)


def decode(messages: DataFrame) -> DataFrame:
    """Decoded sale fields of each message plus ``ok``.

    ``ok`` is true when the value is a JSON object in strict syntax (double
    quotes only). Fields are read by exact member name; numbers keep their
    JSON text, booleans read 'true'/'false', and absent members are NULL.
    Every field is NULL when ``ok`` is false.
    """
    # Numbers are read as strings, so their text stays. As the only element of a
    # list, a value with anything after its object is no valid JSON.
    schema = T.StructType([T.StructField("w", T.ArrayType(event_json_schema())), T.StructField(_CORRUPT, T.StringType())])
    quoted = F.regexp_replace(F.concat(F.lit('{"w":['), F.col("value"), F.lit("]}")), _BARE_NUMBER, '$1"$2"')
    parsed = F.from_json(quoted, schema, _JSON_OPTIONS)
    ok = (F.col("value").rlike(r"^\s*\{") & parsed[_CORRUPT].isNull() & (F.size(parsed["w"]) == 1)
          & parsed["w"][0].isNotNull())
    d = messages.withColumn("_j", parsed).withColumn("ok", F.coalesce(ok, F.lit(False)))
    d = d.withColumn("_j", F.when(F.col("ok"), F.col("_j")["w"][0]))
    fields = [F.when(F.col("ok"), F.col("_j")[c]).alias(c) for c in SALE_COLUMNS + EVENT_FIELDS]
    keep = [c for c in messages.columns]
    return d.select(*keep, "ok", *fields)


def stage_messages(decoded: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decoded messages as staged records (no missing-value tokens apply).

    Needs ``seq`` on each message. An undecodable message is rejected with
    that single reason; a message without ``_event_id`` cannot become a fact
    and is rejected too. ``keep`` names further columns to carry along. Rejected
    rows keep their text in ``message``.
    """
    records = decoded.select(
        "seq", F.col("_source_file").alias("source_file"), F.lit(None).cast("bigint").alias("line_no"),
        F.col("_event_id").alias("event_id"), "ok", F.col("value").alias("message"), *SALE_COLUMNS, *keep,
    )
    staged = stage(records, {"_event_id missing": F.col("ok") & F.col("event_id").isNull()})
    reason = F.when(~F.col("ok"), F.lit("undecodable message")).otherwise(F.col("reject_reason"))
    return staged.withColumn("reject_reason", reason).withColumns({
        "is_valid": F.col("reject_reason").isNull(), "message": F.when(F.col("reject_reason").isNotNull(), F.col("message"))})
