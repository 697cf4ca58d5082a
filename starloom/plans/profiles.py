"""Data-quality profiles of the landed input and of the load's decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.records import DATES, TYPED
from starloom.operators.sequence import number_rows
from starloom.sources.landed import matches_glob
from starloom.spec import (
    DEFAULT_FILE_GLOB,
    KEY_WHITESPACE,
    NA_TOKENS,
    SALE_COLUMNS,
    STORE_KEY_FIELDS,
    SUPPLIER_KEY_FIELDS,
)

def _cells(columns) -> F.Column:
    return F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("cell")) for c in columns])


def missing_value_profile(loadable: DataFrame, tokens=NA_TOKENS) -> DataFrame:
    """(column, token, cells) for every NULL or missing-value token cell.

    Only missing cells leave the scan (a filtered array of cells is
    exploded), so the aggregation input is as sparse as the gaps."""
    toks = F.array(*[F.lit(t) for t in tokens])
    missing = F.filter(_cells(SALE_COLUMNS),
                       lambda x: x["cell"].isNull() | F.array_contains(toks, x["cell"]))
    return loadable.select(F.inline(missing)).groupBy("column_name", F.col("cell").alias("token")).agg(
        F.count(F.lit(1)).alias("cells"))


def unparseable_value_profile(staged: DataFrame) -> DataFrame:
    """(column, bad text, cells, first seq) for typed cells that fail."""
    checks = [(f, F.col(f).isNotNull() & F.col(DATES[f]).isNull()) for f in DATES]
    checks += [(f, F.col(f).isNotNull() & F.col(t).isNull()) for f, t in TYPED.items()]
    bad = F.array(*[F.when(cond, F.struct(F.lit(f).alias("column_name"), F.col(f).alias("bad_value")))
                    for f, cond in checks])
    exploded = staged.select("seq", F.inline(F.filter(bad, lambda x: x.isNotNull())))
    return exploded.groupBy("column_name", "bad_value").agg(
        F.count(F.lit(1)).alias("cells"), F.min("seq").alias("first_seq"))


def file_header_conformance(source_files: DataFrame, glob: str = DEFAULT_FILE_GLOB) -> DataFrame:
    expected = F.array(*[F.lit(c) for c in SALE_COLUMNS])
    header = F.split(F.regexp_replace("header_line", "^\ufeff", ""), ",", -1)
    df = source_files.select("file_name", header.alias("h"))
    in_expected = F.filter("h", lambda x: F.array_contains(expected, x))
    in_header = F.filter(expected, lambda x: F.array_contains(F.col("h"), x))
    return df.select(
        "file_name",
        matches_glob("file_name", glob).alias("matches_glob"),
        F.array_sort(F.array_except(expected, "h")).alias("missing_columns"),
        F.array_sort(F.array_except("h", expected)).alias("extra_columns"),
        (in_expected != in_header).alias("reordered"),
    )


def landing_file_inventory(source_files: DataFrame, sale_rows: DataFrame, work_path: str,
                           glob: str = DEFAULT_FILE_GLOB) -> DataFrame:
    """Every landed file: landing rank, stored rows, whether it is loaded.
    Files without a landing time come first."""
    landed = F.coalesce(F.unix_micros(F.col("landed_at").cast("timestamp")), F.lit(-1 << 63))
    files = source_files.select("file_name", "landed_at", landed.alias("_landed"),
                                F.coalesce("file_name", F.lit("")).alias("_name"))
    ranked = number_rows(files, ["_landed", "_name"], work_path, name="landing_rank")
    rows = sale_rows.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("rows"))
    return ranked.join(rows, "file_name", "left").select(
        "file_name", "landed_at", F.col("landing_rank").cast("int"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        matches_glob("file_name", glob).alias("loadable"))


def email_variant_groups(valid: DataFrame) -> DataFrame:
    """Customer emails equal after trimming and lower-casing, but stored as
    different keys."""
    norm = F.lower(F.btrim(F.col("customer_email"), F.lit(KEY_WHITESPACE)))
    per_email = valid.groupBy(norm.alias("normalized_email"), "customer_email").agg(
        F.count(F.lit(1)).alias("n"))
    return per_email.groupBy("normalized_email").agg(
        F.count(F.lit(1)).alias("_variants"),
        F.array_sort(F.collect_list("customer_email")).alias("variants"),
        F.sum("n").cast("bigint").alias("rows"),
    ).where("_variants >= 2").drop("_variants")


def business_key_collisions(valid: DataFrame) -> DataFrame:
    frames = []
    for kind, key, fields in [("store", "store_key", STORE_KEY_FIELDS),
                              ("supplier", "supplier_key", SUPPLIER_KEY_FIELDS)]:
        per_tuple = valid.groupBy(key, F.struct(*fields).alias("_raw")).agg(F.count(F.lit(1)).alias("n"))
        frames.append(per_tuple.groupBy(key).agg(
            F.count(F.lit(1)).alias("raw_tuples"), F.sum("n").cast("bigint").alias("rows"),
        ).where("raw_tuples >= 2").select(
            F.lit(kind).alias("key_kind"), F.col(key).alias("business_key"), "raw_tuples", "rows"))
    return frames[0].unionByName(frames[1])


def duplicate_event_report(valid: DataFrame) -> DataFrame:
    """Events carried by two or more valid rows; ``identical`` tells exact
    redeliveries from reused row ids. Whole-row comparison runs only on the
    rows of repeated events."""
    per = valid.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
    ).where("rows >= 2")
    rows = valid.join(per.select("event_id"), "event_id", "left_semi")
    content = F.struct(*SALE_COLUMNS)
    same = rows.groupBy("event_id").agg(F.min(content).alias("_lo"), F.max(content).alias("_hi")).select(
        "event_id", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))
    return per.join(same, "event_id").select("event_id", "rows", "first_seq", "last_seq", "identical")


def sent_vs_loaded_by_file(staged: DataFrame) -> DataFrame:
    per = staged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_sent"),
        F.count(F.when(~F.col("is_valid"), 1)).alias("rows_invalid"),
        F.count_distinct(F.when(F.col("is_valid"), F.col("event_id"))).alias("events_loaded"),
    )
    return per.select("source_file", "rows_sent", "rows_invalid", "events_loaded",
                      (F.col("rows_sent") - F.col("rows_invalid") - F.col("events_loaded")).alias("rows_repeated"))


def rows_sent_by_file(loadable: DataFrame) -> DataFrame:
    """Rows per loadable file, plus a total row with NULL file."""
    return loadable.rollup("source_file").agg(F.count(F.lit(1)).alias("rows_sent"))


def product_price_drift(keyed: DataFrame) -> DataFrame:
    """Products (by key) whose rows carry two or more distinct prices."""
    price = F.col(TYPED["product_price"])
    return keyed.groupBy("product_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(price).alias("distinct_prices"),
        F.min_by(price, F.when(price.isNotNull(), F.col("seq"))).alias("first_price"),
        F.max_by(price, "seq").alias("last_price"),
    ).where("distinct_prices >= 2")
