"""Prepare a corpus of documents for language-model training, stage by stage.

Toxic documents go, one document of each group of near copies stays, documents
that repeat benchmark items go, sources are mixed to their target weights, and
the result is placed into shards. Each stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import benchmark_scan, near_documents, poisson_mix, shard_tree, toxicity
from starloom.llm.jobs import CATEGORIES, SHARDS
from starloom.session import materialize, new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the toxicity classifiers don't reject."""
    # Trained on the labelled documents of the whole corpus
    chain = toxicity.fit_chain(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                               spark.read.parquet(f"{sf_dir}/labels.parquet"), CATEGORIES)
    return toxicity.score_documents(docs, chain, CATEGORIES).where("NOT rejected").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each class of near copies: the first one stored.

    Rows are told apart by a number of their own, so rows that share a doc_id, or have
    none, are copies only if their texts are. Rows without a text all stay.
    """
    numbered = materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")),
                           new_run_dir(spark, "numbered"))
    classes = near_documents.near_duplicates(numbered.select(F.col("row").alias("doc_id"), "doc.text"))
    copies = classes.where("doc_id <> class_id").select(F.col("doc_id").alias("row"))
    return numbered.join(copies, "row", "left_anti").select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return benchmark_scan.scan_documents(docs, benchmark).where("NOT contaminated").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated, or left out, so that sources have their target shares."""
    return poisson_mix.mix_sources(docs, poisson_mix.repetition_rates(docs)).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every row with its shard and its place there."""
    return shard_tree.shard_documents(docs, shard_tree.even_tree(SHARDS))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), new_run_dir(spark, "stage"))
    return docs
