"""Session-level helpers: shared work folders, materialization, literals."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of a table of keys and numbers that every task may hold.
BROADCAST_ROWS = 1_000_000

_made: set[str] = set()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    A session in local mode that names none gets a temporary folder, since
    driver and tasks are one process there. On a cluster this raises: work
    folders must be on storage that every executor and a restarted driver
    can reach.
    """
    context = spark.sparkContext
    d = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d and re.fullmatch(r"local(\[[^\]]*\])?", context.master):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        d = context.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder "
            "(for example with SparkContext.setCheckpointDir)"
        )
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, prefix: str = "run") -> str:
    """A fresh, unique folder below the shared checkpoint folder."""
    path = f"{shared_dir(spark)}/starloom-{prefix}-{uuid.uuid4().hex[:12]}"
    _made.add(path)
    return path


def made_here(path: str) -> bool:
    """Whether ``new_run_dir`` named this folder in this process."""
    return path in _made


def remove_run_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``new_run_dir`` named in this process; any other
    path is refused."""
    if path not in _made:
        raise ValueError(f"not a work folder of this process: {path}")
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
    _made.discard(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet (replacing an earlier attempt) and
    read it back, cutting the lineage so later stages never recompute it."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def arrow_batches_upto(spark: SparkSession, size: int) -> Iterator[None]:
    """Jobs run inside hand rows to Python in batches of about ``size`` bytes at most,
    for rows so wide that a task could not hold many of Spark's usual batches."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    usual = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.set(name, usual)


def broadcast_upto(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A stored, narrow table, to be broadcast if it has at most ``rows`` rows, so that
    what it is joined with stays in place. Spark chooses the join for a larger one."""
    return F.broadcast(table) if table.count() <= rows else table


def in_parallel(tasks) -> list:
    """Run independent Spark jobs from a few driver threads; the scheduler
    interleaves their tasks on the executors."""
    if not tasks:
        return []
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


def timestamp_lit(ts) -> F.Column:
    """A TIMESTAMP_NTZ literal from a naive datetime, free of time-zone shifts."""
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")
