"""The star warehouse on shared storage.

Layout: ``<root>/<table>/batch_id=N/`` holds the rows batch N wrote to a
table. A dimension batch writes only keys it inserted or changed, so the
current dimension is each key's row from its latest batch. The fact is
insert-only, so the current fact is every partition. ``<root>/_commits``
records finished batches; readers see committed batches only, so a batch
that failed halfway is invisible until it is run again, and a rerun of batch
N overwrites exactly the partitions batch N wrote before.

Every ``COMPACT_EVERY`` batches the dimensions are compacted: their current
rows go to ``_compacted/<table>/batch_id=N``, and readers then need only that
partition and the batches after N, however many came before.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.session import in_parallel, timestamp_lit
from starloom.spec import STAR_DDL, TABLE_KEYS, TABLES

# Extra column kept on stored dimension rows: seq of the row that set the
# attributes, so an older record replayed later never overwrites newer ones.
LAST_SEQ = "_last_seq"

# message: the text of a rejected stream message, so that it can be repaired and sent
# again. A landed record is found by its file and line.
QUARANTINE_DDL = (
    "seq bigint, source_file string, line_no bigint, event_id string, "
    "reason string, message string"
)
COMMIT_DDL = "load_ts timestamp_ntz, max_seq bigint"
COMPACT_EVERY = 16
DIMENSIONS = [t for t in TABLES if t != "fact_sales"]


def _stored_ddl(table: str) -> str:
    if table == "fact_sales":
        return STAR_DDL[table]
    if table == "quarantine":
        return QUARANTINE_DDL
    return STAR_DDL[table] + f", {LAST_SEQ} bigint"


@dataclass
class BatchInfo:
    batch_id: int
    load_ts: dt.datetime
    max_seq: int


class Warehouse:
    """Path-based star tables with batch partitions and commit markers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._batches: list[BatchInfo] | None = None
        self._compacted: list[int] | None = None
        self._present: set[str] = set()

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # -- creation -----------------------------------------------------------
    def _exists(self, path: str) -> bool:
        if path in self._present:
            return True
        try:
            self.spark.read.format("parquet").load(path).schema
        except AnalysisException:
            return False
        self._present.add(path)
        return True

    def holds(self, path: str) -> bool:
        """Whether there are stored rows at ``path`` now."""
        self._present.discard(path)
        return self._exists(path)

    def create(self) -> list[str]:
        """Create each star table (and the quarantine) that is absent, as an
        empty typed partition; existing tables are left untouched. Returns the
        names of the tables created."""
        made = []
        for table in [*TABLES, "quarantine"]:
            if self._exists(self.path(table)):
                continue
            schema = T.StructType.fromDDL(_stored_ddl(table))
            empty = self.spark.createDataFrame([], schema)
            empty.coalesce(1).write.mode("overwrite").parquet(f"{self.path(table)}/batch_id=0")
            made.append(table)
        return made

    # -- batches -------------------------------------------------------------
    def batches(self) -> list[BatchInfo]:
        """Committed batches, oldest first (a small driver-side list). Read
        once and kept; this object's own commits refresh it."""
        if self._batches is None:
            self._batches = self._read_batches()
        return list(self._batches)

    def refresh(self) -> None:
        """Forget the cached commit list (after another writer committed)."""
        self._batches = self._compacted = None

    def _read_batches(self) -> list[BatchInfo]:
        p = self.path("_commits")
        if not self._exists(p):
            return []
        rows = (
            self.spark.read.schema(T.StructType.fromDDL(COMMIT_DDL + ", batch_id int"))
            .parquet(p)
            .orderBy("batch_id")
            .collect()
        )
        return [BatchInfo(r.batch_id, r.load_ts, r.max_seq) for r in rows]

    def last_batch(self) -> int:
        b = self.batches()
        return b[-1].batch_id if b else 0

    def commit(self, batch_id: int, load_ts: dt.datetime, max_seq: int) -> None:
        known = [b for b in self.batches() if b.batch_id != batch_id]
        row = self.spark.range(1).coalesce(1).select(timestamp_lit(load_ts).alias("load_ts"), F.lit(int(max_seq)).cast("bigint").alias("max_seq"))
        row.write.mode("overwrite").parquet(f"{self.path('_commits')}/batch_id={batch_id}")
        self._batches = sorted([*known, BatchInfo(batch_id, load_ts, int(max_seq))], key=lambda b: b.batch_id)
        if batch_id % COMPACT_EVERY == 0:
            self.compact()

    # -- short lists kept beside the tables -----------------------------------
    def small_table(self, name: str, ddl: str) -> list[Row]:
        """All rows of a list that grows by a row every few batches."""
        p = self.path(name)
        return self.spark.read.schema(ddl).parquet(p).collect() if self._exists(p) else []

    def add_to_small_table(self, name: str, ddl: str, row: tuple) -> None:
        self.spark.createDataFrame([row], ddl).coalesce(1).write.mode("append").parquet(self.path(name))

    # -- compaction ----------------------------------------------------------
    def compactions(self) -> list[int]:
        """The batches up to which dimensions were compacted, oldest first."""
        if self._compacted is None:
            self._compacted = sorted({r.upto for r in self.small_table("_compactions", "upto int")})
        return list(self._compacted)

    def compacted(self, table: str, upto: int) -> DataFrame:
        """A dimension as the compaction after batch ``upto`` stored it."""
        return self.spark.read.schema(_stored_ddl(table)).parquet(f"{self.root}/_compacted/{table}/batch_id={upto}")

    def compact(self) -> int:
        """Store the current rows of every dimension in one partition each and
        return the last batch in them. Readers use the partitions once all are
        written, so a compaction that stops midway changes nothing."""
        upto = self.last_batch()
        if upto and upto not in self.compactions():
            def store(table: str) -> None:
                self.current(table, keep_internal=True).write.mode("overwrite").parquet(
                    f"{self.root}/_compacted/{table}/batch_id={upto}")

            in_parallel([lambda t=t: store(t) for t in DIMENSIONS if self._exists(self.path(t))])
            self.add_to_small_table("_compactions", "upto int", (upto,))
            self._compacted = None
        return upto

    def first_choice(self, name: str, ddl: str, value):
        """``value``, or what the first call with this ``name`` chose: a batch that is
        run again goes by the choices of its first attempt."""
        p = self.path(name)
        if self._exists(p):
            return self.spark.read.parquet(p).first()[0]
        self.spark.createDataFrame([(value,)], ddl).coalesce(1).write.mode("overwrite").parquet(p)
        return value

    def batch_load_ts(self, batch_id: int, default: dt.datetime) -> dt.datetime:
        """Load time of a batch: that of its first attempt, so a rerun never
        changes created_at values."""
        return self.first_choice(f"_attempts/batch_id={batch_id}", "load_ts timestamp_ntz", default)

    # -- tables --------------------------------------------------------------
    def write(self, table: str, df: DataFrame, batch_id: int) -> None:
        cols = [f.name for f in T.StructType.fromDDL(_stored_ddl(table)).fields]
        df.select(*cols).write.mode("overwrite").parquet(f"{self.path(table)}/batch_id={batch_id}")
        self._present.add(self.path(table))

    def stored(self, table: str, upto: int | None = None, after: int | None = None) -> DataFrame:
        """All stored rows of ``table`` from committed batches (partition
        pruned to ``after < batch_id <= upto``), with ``batch_id``."""
        schema = T.StructType.fromDDL(_stored_ddl(table) + ", batch_id int")
        if not self._exists(self.path(table)):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).option("basePath", self.path(table)).parquet(self.path(table))
        committed = [0] + [b.batch_id for b in self.batches()]
        df = df.where(F.col("batch_id").isin(committed))
        if after is not None:
            df = df.where(F.col("batch_id") > after)
        if upto is not None:
            df = df.where(F.col("batch_id") <= upto)
        return df

    def current(self, table: str, upto: int | None = None, below: int | None = None,
                keep_internal: bool = False) -> DataFrame:
        """The current rows of a table: for a dimension, each key's row from
        its latest batch; for the fact and quarantine, every stored row."""
        cols = [f.name for f in T.StructType.fromDDL(_stored_ddl(table)).fields]
        limit = below - 1 if below is not None else self.last_batch() if upto is None else upto
        if table not in DIMENSIONS:
            return self.stored(table, upto=limit).select(*cols)
        base = max([n for n in self.compactions() if n <= limit], default=None)
        df = self.stored(table, upto=limit, after=base)
        versions = sum((base or 0) < b.batch_id <= limit for b in self.batches())
        if base is not None:
            whole = self.compacted(table, base)
            df = df.unionByName(whole.withColumn("batch_id", F.lit(base))) if versions else whole
            versions += 1
        if versions > 1:
            latest = df.groupBy(TABLE_KEYS[table][1]).agg(F.max_by(F.struct(*cols), "batch_id").alias("r"))
            df = latest.select("r.*")
        out = df.select(*cols)
        return out if keep_internal else out.drop(LAST_SEQ)

    def star(self, upto: int | None = None) -> dict[str, DataFrame]:
        return {t: self.current(t, upto=upto) for t in TABLES}

    # -- other batch-partitioned tables (ledgers, running aggregates) --------
    def write_rows(self, name: str, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path(name)}/batch_id={batch_id}")

    def batch_rows(self, name: str, ddl: str, batch_id: int) -> DataFrame:
        """What one batch wrote to a table, however many batches there are."""
        return self.spark.read.schema(ddl).parquet(f"{self.path(name)}/batch_id={batch_id}")

    def read_rows(self, name: str, ddl: str, below: int | None = None) -> DataFrame | None:
        """Rows of committed batches (below ``below``) of a table written
        with ``write_rows``, with ``batch_id``; None when none exist yet."""
        committed = [b.batch_id for b in self.batches() if below is None or b.batch_id < below]
        if not committed or not self._exists(self.path(name)):
            return None
        schema = T.StructType.fromDDL(ddl + ", batch_id int")
        df = self.spark.read.schema(schema).option("basePath", self.path(name)).parquet(self.path(name))
        return df.where(F.col("batch_id").isin(committed))
