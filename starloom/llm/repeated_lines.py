"""Lines that many documents repeat, such as licences, menus and footers.

An index of line hashes grows batch by batch. It is a set of sorted runs, which are
bucketed tables, so Spark merges a batch with them without moving them. A batch first
loses the lines that some run settles already, then becomes a run of its own. When a
level has ``FAN_OUT`` runs they are merged into one run of the next level, so there
are few runs to read, however many batches came.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.hot_keys import join_by_share
from starloom.session import materialize, new_run_dir

#: Runs of one level that are merged into a run of the next.
FAN_OUT = 4
#: Documents are dealt into so many batches by their doc_id.
BATCHES = 8
BLANKS = " \t\n\x0b\f\r"
KEY = ["key", "check"]
RUN = "key long, check long, docs long, last long"


def line_key(line: Column) -> Column:
    """What makes two lines the same: the line without blanks at its ends, A-Z in lower case."""
    line = F.btrim(line, F.lit(BLANKS))
    ascii_only = F.octet_length(line) == F.length(line)  # for these, lower() does the same and is faster
    return F.when(ascii_only, F.lower(line)).otherwise(
        F.translate(line, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


class LineRuns:
    """The levelled runs: for each line hash, in how many documents it was seen, and
    the largest doc_id of them.

    A document may come in one batch only. A line that is known from ``min_docs``
    documents is settled; from then on only documents with a larger doc_id add to it.
    """

    def __init__(self, spark: SparkSession, min_docs: int):
        self.spark, self.min_docs = spark, min_docs
        self.path = new_run_dir(spark, "lineruns")
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []
        self.made = 0

    def add(self, batch: DataFrame) -> None:
        """Take in a batch of ``key``, ``check`` (two hashes of a line), ``docs`` and ``last``."""
        new = batch.alias("new")
        for name in self._names():
            run = self.spark.table(name).where(F.col("docs") >= self.min_docs).alias("run")
            settled = [F.col(f"new.{c}") == F.col(f"run.{c}") for c in KEY] + [F.col("run.last") >= F.col("new.last")]
            new = new.join(run, settled, "left_anti")
        self._store(new, 0)

    def frequent(self) -> DataFrame:
        """The settled lines, each once. ``docs`` may be less than the true number, but not below ``min_docs``."""
        return self._merged(self._names()).where(F.col("docs") >= self.min_docs)

    def close(self) -> None:
        """Forget the tables' names; what was read from them stays valid only if it is stored."""
        for name in self._names():
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.levels = []

    def _names(self) -> list[str]:
        return [name for level in self.levels for name in level]

    def _merged(self, names: list[str]) -> DataFrame:
        # As plain files: Spark 4.1 doesn't bring equal keys of several bucketed tables together when it groups their union
        runs = self.spark.read.schema(RUN).parquet(*[f"{self.path}/{name}" for name in names])
        return runs.groupBy(*KEY).agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))

    def _store(self, rows: DataFrame, level: int) -> None:
        name = f"{self.path.rsplit('/', 1)[1].replace('-', '_')}_{self.made}"
        self.made += 1
        (rows.repartition(self.buckets, *KEY).write.bucketBy(self.buckets, *KEY).sortBy(*KEY)
         .option("path", f"{self.path}/{name}").saveAsTable(name))
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(name)
        if len(self.levels[level]) == FAN_OUT:
            merged, self.levels[level] = self.levels[level], []
            self._store(self._merged(merged), level + 1)
            for old in merged:
                self.spark.sql(f"DROP TABLE IF EXISTS {old}")


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` with ``n_lines``, ``n_dropped`` and ``kept_text``, replacing columns of these names.

    Lines are what line feeds divide. Two are the same if they differ only in blanks at
    their ends and in the case of A-Z. A line of at least ``min_chars`` code points that
    ``min_docs`` documents have is dropped everywhere but in the document with the largest
    doc_id that has it, where all its repetitions stay.

    A NULL or empty text is one empty line. Rows that repeat a doc_id count as one document
    and are treated alike. A row with a NULL doc_id counts as none and keeps all its lines.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_lines", "n_dropped", "kept_text")
    work = new_run_dir(spark, "lines")
    text = F.coalesce("text", F.lit(""))
    # Rows that repeat a doc_id may have different texts, so a row is known by both
    copy = F.xxhash64(text)
    lines = docs.where("doc_id IS NOT NULL").select(
        "doc_id", copy.alias("copy"), F.posexplode(F.split(text, "\n")).alias("line", "words")).where(
        F.length(F.btrim("words", F.lit(BLANKS))) >= min_chars).withColumn("words", line_key(F.col("words")))
    lines = lines.select("doc_id", "copy", "line", F.xxhash64("words").alias("key"),
                         F.xxhash64(F.lit(1), "words").alias("check"),
                         F.pmod(F.xxhash64("doc_id"), F.lit(BATCHES)).cast("int").alias("batch"))
    lines.write.partitionBy("batch").parquet(f"{work}/lines")
    lines = spark.read.schema(lines.schema).parquet(f"{work}/lines")

    runs = LineRuns(spark, min_docs)
    for batch in range(BATCHES):
        runs.add(lines.where(F.col("batch") == batch).groupBy(*KEY).agg(
            F.countDistinct("doc_id").alias("docs"), F.max("doc_id").alias("last")))
    frequent = materialize(runs.frequent(), f"{work}/frequent")
    runs.close()

    repeated = join_by_share(lines, frequent, KEY, "docs", lines.count()).where("doc_id <> last")
    # The rows are carried whole, so none of their columns can clash with those added here
    found = docs.select(F.struct("*").alias("doc"), "doc_id", F.split(text, "\n").alias("lines"), copy.alias("copy")).join(
        repeated.groupBy("doc_id", "copy").agg(F.collect_set("line").alias("dropped")), ["doc_id", "copy"], "left")

    def without(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped")
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    # The lambda's variable holds the lines, so a text is split only once
    rest = F.when(F.col("dropped").isNull(), F.coalesce("doc.text", F.lit(""))).otherwise(
        F.transform(F.array("lines"), without)[0])
    return found.select("doc", F.size("lines").cast("long").alias("n_lines"),
                        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"), rest.alias("kept_text")).select("doc.*", "n_lines", "n_dropped", "kept_text")
