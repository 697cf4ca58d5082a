"""Reading landed CSV files whose headers differ, bound by each file's header.

A large file is read in blocks by many tasks, although line breaks may stand inside
quotes. No task can know whether its block begins inside a quoted cell, so it works out
both cases. The short table of blocks then tells which case holds for each, and how many
records came before it. Only records of several lines are brought together by a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from starloom.session import materialize
from starloom.sources.landed import NoMatchingFiles
from starloom.spec import DEFAULT_FILE_GLOB, SALE_COLUMNS

#: For each line the case that its block begins outside quotes (0) and inside (1): whether
#: the line begins and ends inside, and how many records began in the block so far.
CASES = ", ".join(f"begins{c} boolean, ends{c} boolean, records{c} long" for c in (0, 1))
#: A comma and the cell after it, in text that begins with a comma.
_CELL = r',("[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+)'


def plain_file_name(path_col: Column) -> Column:
    """Base name of a file path as written (the path is URL-encoded)."""
    base = F.regexp_extract(path_col, r"([^/]*)$", 1)
    return F.url_decode(F.replace(base, F.lit("+"), F.lit("%2B")))


def ends_inside(line: str, inside: bool) -> bool:
    """Whether a quoted cell is open at the end of a line. Quotes open a cell only at its
    beginning, and two in a row inside one are text."""
    at = 0
    if not inside:
        if line[:1] == '"':
            inside, at = True, 1
    while True:
        if inside:
            at = line.find('"', at)
            if at < 0:
                return True
            inside = line[at + 1:at + 2] == '"'
            at += 2 if inside else 1
        else:
            at = line.find(',"', at)
            if at < 0:
                return False
            inside, at = True, at + 2


def _with_cases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add CASES and the line's place in its block to (file, block, text)."""
    now, place, inside, records = None, 0, [False, True], [0, 0]
    for batch in batches:
        n = batch.num_rows
        text = batch.column(2)
        blank = np.isin(pc.utf8_length(text), (0, 1)) & pc.is_in(text, pa.array(["", "\r"])).to_numpy(zero_copy_only=False)
        quoted = pc.match_substring(text, '"').to_numpy(zero_copy_only=False)
        keys = list(zip(*(batch.column(i).to_pylist() for i in (0, 1))))
        begins, ends, counts, places = np.zeros((2, n), bool), np.zeros((2, n), bool), np.zeros((2, n), np.int64), np.zeros(n, np.int64)
        for i in range(n):
            if keys[i] != now:
                now, place, inside, records = keys[i], 0, [False, True], [0, 0]
            places[i] = place
            place += 1
            line = text[i].as_py() if quoted[i] else None
            for case in (0, 1):
                begins[case, i] = inside[case]
                records[case] += not inside[case] and not blank[i]
                if line:
                    inside[case] = ends_inside(line, inside[case])
                ends[case, i], counts[case, i] = inside[case], records[case]
        cases = [pa.array(c[case]) for case in (0, 1) for c in (begins, ends, counts)]
        names = [c.split()[0] for c in CASES.split(", ")]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places), *cases], names=[*batch.schema.names, "place", *names])


def _block_starts(lines: DataFrame) -> DataFrame:
    """(file, block, inside, before): whether each block begins inside quotes, and how many
    records of the file began before it."""
    last = F.max_by(F.struct("ends0", "ends1", "records0", "records1"), "place")
    blocks = lines.groupBy("file", "block").agg(last.alias("last")).select("file", "block", "last.*")
    order = Window.partitionBy("file").orderBy("block")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    # A block ends in a fixed state, or in that of its beginning, or in the opposite one. So the
    # state is that after the last fixed block, turned over by each opposite one since
    turned = F.sum((F.col("ends0") & ~F.col("ends1")).cast("int")).over(order) % 2 == 1
    blocks = blocks.withColumn("turned", turned).withColumn(
        "fixed", F.when(F.col("ends0") == F.col("ends1"), F.col("ends0") != F.col("turned")))
    no = F.lit(False)
    inside = F.coalesce(F.last("fixed", ignorenulls=True).over(earlier), no) != F.coalesce(F.lag("turned").over(order), no)
    blocks = blocks.withColumn("inside", inside)
    own = F.when(F.col("inside"), F.col("records1")).otherwise(F.col("records0"))
    return blocks.withColumn("own", own).select(
        "file", "block", "inside", F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("before"))


def landed_lines(reader: DataFrameReader | DataStreamReader, folder: str, glob: str = DEFAULT_FILE_GLOB) -> DataFrame:
    """(file, block, text) of every line in the files of ``folder`` that match ``glob``, read at
    once (``spark.read``) or as files land (``spark.readStream``). Spark drops a byte-order mark
    at a file's start."""
    return reader.option("pathGlobFilter", glob).option("lineSep", "\n").text(folder).select(
        plain_file_name(F.col("_metadata.file_path")).alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("text"))


def csv_records(text: DataFrame, work_path: str) -> DataFrame:
    """(file, record, text) of every record in ``landed_lines``, numbered from 1 in each file.
    Lines without text outside quotes are no records."""
    lines = materialize(text.mapInArrow(_with_cases, f"file string, block long, text string, place long, {CASES}"), f"{work_path}/lines")

    def case(name: str) -> Column:
        return F.when(F.col("inside"), F.col(f"{name}1")).otherwise(F.col(f"{name}0"))
    starts = materialize(_block_starts(lines), f"{work_path}/blocks")
    known = lines.join(starts, ["file", "block"]).select(
        "file", "block", "place", "text", (F.col("before") + case("records")).alias("record"),
        case("begins").alias("begins"), case("ends").alias("ends")).where(F.col("begins") | ~F.col("text").isin("", "\r"))
    whole = ~F.col("begins") & ~F.col("ends")
    parts = F.sort_array(F.collect_list(F.struct("block", "place", "text")))
    long = known.where(~whole).groupBy("file", "record").agg(F.array_join(parts["text"], "\n").alias("text"))
    return known.where(whole).select("file", "record", "text").unionByName(long)


def cells(record: Column) -> Column:
    """The cells of a record's text. Quotes around a cell go, and two in a row inside it mean one."""
    found = F.regexp_extract_all(F.concat(F.lit(","), F.regexp_replace(record, r"\r\z", "")), F.lit(_CELL), F.lit(1))
    return F.transform(found, lambda c: F.when(
        c.startswith('"'), F.regexp_replace(F.substring(c, 2, 2**31 - 1), '"("?)', "$1")).otherwise(c))


def read_landed_csv(spark: SparkSession, folder: str, work_path: str,
                    glob: str = DEFAULT_FILE_GLOB, columns=SALE_COLUMNS) -> DataFrame:
    """The rows (see ``rows_by_header``) of the CSV files in ``folder`` matching ``glob``."""
    return rows_by_header(landed_lines(spark.read, folder, glob), work_path, columns)


def rows_by_header(lines: DataFrame, work_path: str, columns=SALE_COLUMNS) -> DataFrame:
    """Rows of the files in ``landed_lines`` as (source_file, line_no, *columns), all text.
    Raises ``NoMatchingFiles`` when there is no file with a header.

    A file's first record is its header. A column that the header lacks, or that is cut off
    the end of a short record, is NULL; an empty cell is ''. Everything else stays as
    written, line breaks inside quotes too.
    """
    records = materialize(csv_records(lines, work_path).select(
        F.col("file").alias("source_file"), (F.col("record") - 1).alias("line_no"), cells(F.col("text")).alias("cells")), f"{work_path}/records")
    # Where each file has each column: 0 when its header lacks it
    headers = materialize(records.where("line_no = 0").select("source_file", *[
        F.array_position("cells", c).cast("int").alias(f"at_{c}") for c in columns]), f"{work_path}/headers")
    if headers.isEmpty():
        raise NoMatchingFiles("no landed file has a header")
    return records.where("line_no > 0").join(headers, "source_file").select("source_file", "line_no", *[
        F.when(F.col(f"at_{c}") > 0, F.get("cells", F.col(f"at_{c}") - 1)).alias(c) for c in columns])
