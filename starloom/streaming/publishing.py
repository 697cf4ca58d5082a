"""Publishing landed CSV files as sale events, each file once.

The landing folder is read as a stream whose checkpoint knows the published files. A run
takes the files that landed since the last one, binds their cells by each file's own
header, and sends a message for each row. Messages are numbered without gaps over all
runs. A run that stopped midway sends its messages again with the same numbers, by which
``streaming.partitions`` tells those that it has already.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.session import materialize, new_run_dir, remove_run_dir
from starloom.sources.csv_files import landed_lines, rows_by_header
from starloom.sources.landed import NoMatchingFiles, scan_landed
from starloom.sources.publish import event_messages
from starloom.spec import DEFAULT_FILE_GLOB

PUBLISHED = "seq bigint, value string"


def start_publishing(spark: SparkSession, landing: str, topic: str, glob: str = DEFAULT_FILE_GLOB,
                     trigger: dict | None = None, on_sent=None) -> StreamingQuery:
    """Start publishing the files of ``landing`` that match ``glob`` into the folder ``topic``.

    Rows are numbered by file name and line; files of a later run come after those of
    earlier ones. Files must land whole (written elsewhere and moved) and never change.
    A file without rows sends nothing. ``topic`` holds PUBLISHED as Parquet.
    ``on_sent(run_number)`` is called when the messages of a run are written; it lets a
    caller stop at that point to exercise recovery.
    """
    spark.createDataFrame([], PUBLISHED).write.mode("ignore").parquet(topic)

    def progress(number: int) -> str:
        return f"{topic}/_progress/run={number}"

    def process(lines: DataFrame, number: int) -> None:
        sent = spark.read.parquet(progress(number - 1)).first()[0] if number else 0
        work = new_run_dir(spark, "publish")
        try:
            rows = scan_landed(rows_by_header(lines, f"{work}/csv"), f"{work}/numbers", start=sent, glob=glob)
        except NoMatchingFiles:
            last = sent
        else:
            messages = materialize(event_messages(rows).select("seq", "value"), f"{work}/messages")
            messages.write.mode("append").parquet(topic)
            last = messages.agg(F.max("seq")).first()[0]
        if on_sent:
            on_sent(number)
        spark.createDataFrame([(last,)], "seq bigint").coalesce(1).write.mode("overwrite").parquet(progress(number))
        remove_run_dir(spark, work)

    # Without a limit on their age, files that keep an old time stamp would be left out
    files = spark.readStream.option("maxFileAge", "36500d")
    return (landed_lines(files, landing, glob).writeStream.foreachBatch(process)
            .option("checkpointLocation", f"{topic}/_checkpoint")
            .trigger(**(trigger or {"availableNow": True})).start())
