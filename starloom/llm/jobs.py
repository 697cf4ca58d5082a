"""Jobs over whole tables: each reads its input from a folder of Parquet tables,
applies one operator with production parameters and returns the full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import (
    benchmark_scan,
    chat_trees,
    context_mixing,
    near_documents,
    near_vectors,
    poisson_mix,
    repeated_lines,
    repeated_passages,
    secret_forest,
    shard_tree,
    token_alignment,
    toxicity,
)
from starloom.session import materialize, new_run_dir

SHARDS = 40
#: In the order in which they are predicted; the last decides about a document.
CATEGORIES = ("quality", "toxic")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Each conversation as one training string, described by what reading that
    string back gives: its turns, the text under the loss mask, and its length."""
    spark = conversations.sparkSession
    messages = materialize(chat_trees.conversation_messages(conversations), new_run_dir(spark, "messages"))
    made = chat_trees.format_branches(messages).withColumns({
        "turns": chat_trees.read_turns(F.col("formatted")),
        "loss": chat_trees.trained_text(F.col("formatted"), F.col("loss_spans"))})
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return made.select(
        F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document is stored among 40 shards, and where it would be with
    one shard more. ``size`` is the text's UTF-8 bytes plus a 16-byte header; a
    NULL text has no bytes, so its checksum is 0."""
    docs = _table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long").alias("text_crc32"))
    tree = shard_tree.even_tree(SHARDS)
    grown = shard_tree.place(docs, shard_tree.with_new_shard(tree, SHARDS), name="grown_shard")
    return shard_tree.shard_documents(grown, tree).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability for every category, and whether it is rejected."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    chain = toxicity.fit_chain(docs, _table(spark, folder, "labels"), CATEGORIES)
    return toxicity.score_documents(docs, chain, CATEGORIES).drop("text")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    found = benchmark_scan.scan_documents(
        _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "spans")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents repeated so that each source's share is its size to the
    power 0.7, in a global random order."""
    docs = _table(spark, folder, "documents")
    return poisson_mix.mix_sources(docs, poisson_mix.repetition_rates(docs))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near copies; one document of each class is kept."""
    found = near_documents.near_duplicates(_table(spark, folder, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every occurrence of a passage that several documents share."""
    return repeated_passages.repeated_passages(_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's links to near copies of its label; one of each component is kept."""
    found = near_vectors.near_vectors(_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log probability under the context-mixing model and under word frequencies."""
    return context_mixing.score_texts(_table(spark, folder, "documents"))


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The credentials in the documents, told by a forest trained from those findings
    whose form leaves no doubt. The value itself is replaced by its SHA-256, so the
    report can be passed on."""
    return secret_findings(_table(spark, folder, "documents"))


def secret_findings(docs: DataFrame) -> DataFrame:
    found = materialize(secret_forest.candidates(docs), new_run_dir(docs.sparkSession, "candidates"))
    words = secret_forest.frequent_words(docs)
    forest = secret_forest.fit_forest(secret_forest.label_known(found, words), words)
    return secret_forest.secrets(found, forest, words).withColumn("value", F.sha2("value", 256))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document has, how many of them go because many documents
    repeat them, and the SHA-256 of the text that is left."""
    kept = repeated_lines.drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """How a byte-level and a sentencepiece vocabulary cut each document, and how far its
    links between the two are those that the whole corpus has most often. The vocabulary
    files are in the folder ``vocabularies``, or else in the one that TOKENIZER_DIR names."""
    files = [os.path.join(vocabularies or os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = token_alignment.align_tokens(_table(spark, folder, "documents").select("doc_id", "text"), *files)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    stored = materialize(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links"), new_run_dir(spark, "aligned"))
    return token_alignment.link_totals(stored)
