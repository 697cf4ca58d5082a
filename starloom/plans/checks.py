"""Post-load checks of a star: counts, key uniqueness, reference integrity.

Each check takes the star's current tables (``{table: DataFrame}``) and
returns a small DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.spec import REFERENCES, TABLE_KEYS, TABLES

COUNT_NAMES = {
    "dim_customer": "customer_count", "dim_seller": "seller_count",
    "dim_store": "store_count", "dim_supplier": "supplier_count",
    "dim_product": "product_count", "dim_date": "date_count",
    "fact_sales": "fact_count",
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_counts_long(star: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows) for the seven tables."""
    return _union([star[t].agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(t).alias("table_name"), "rows") for t in TABLES])


def star_table_counts(star: dict[str, DataFrame]) -> DataFrame:
    """The seven table counts as one row."""
    long = table_counts_long(star)
    wide = long.groupBy().pivot("table_name", TABLES).agg(F.first("rows"))
    return wide.select(*[F.coalesce(F.col(t), F.lit(0)).cast("bigint").alias(COUNT_NAMES[t]) for t in TABLES])


def rows_loaded_by_file(fact: DataFrame) -> DataFrame:
    """Facts per source file."""
    return fact.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_loaded"))


def load_report_ordered(fact: DataFrame) -> DataFrame:
    """Facts per source file, sorted by file name in binary order."""
    return rows_loaded_by_file(fact).orderBy(F.col("source_file").asc_nulls_last())


def _key_stats(df: DataFrame, table: str, column: str) -> DataFrame:
    per_value = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return per_value.agg(
        F.count(F.when(F.col(column).isNotNull() & (F.col("n") > 1), 1)).alias("duplicate_values"),
        F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("n"))), F.lit(0)).alias("null_rows"),
    ).select(F.lit(table).alias("table_name"), F.lit(column).alias("key_column"),
             F.col("duplicate_values").cast("bigint"), F.col("null_rows").cast("bigint"))


def unique_key_check(star: dict[str, DataFrame]) -> DataFrame:
    """Per table and key column (id and natural key): values held by more
    than one row, and NULL rows. Both are 0 on a correct load."""
    return _union([_key_stats(star[t], t, c) for t in TABLES for c in TABLE_KEYS[t]])


def foreign_key_check(star: dict[str, DataFrame]) -> DataFrame:
    """Per reference: child rows with a non-NULL key, and those without a
    parent row."""
    frames = []
    for child, fk, parent, pk in REFERENCES:
        keys = star[child].where(F.col(fk).isNotNull()).select(F.col(fk).alias("_k"))
        parents = star[parent].select(F.col(pk).alias("_k")).distinct().withColumn("_hit", F.lit(True))
        frames.append(keys.join(parents, "_k", "left").agg(
            F.count(F.lit(1)).alias("checked"),
            F.count(F.when(F.col("_hit").isNull(), 1)).alias("missing"),
        ).select(F.lit(f"{child}.{fk}").alias("child"), F.lit(f"{parent}.{pk}").alias("parent"),
                 F.col("checked").cast("bigint"), F.col("missing").cast("bigint")))
    return _union(frames)


def post_load_checks(star: dict[str, DataFrame]) -> DataFrame:
    """One report: ('count', table), ('rows_loaded', file),
    ('duplicate_key', table) and ('dangling_reference', child column)."""
    counts = table_counts_long(star).select(
        F.lit("count").alias("check"), F.col("table_name").alias("subject"), F.col("rows").alias("value"))
    loaded = rows_loaded_by_file(star["fact_sales"]).select(
        F.lit("rows_loaded").alias("check"), F.col("source_file").alias("subject"),
        F.col("rows_loaded").alias("value"))
    dup = unique_key_check(star).groupBy("table_name").agg(F.sum("duplicate_values").alias("value")).select(
        F.lit("duplicate_key").alias("check"), F.col("table_name").alias("subject"), "value")
    dangling = foreign_key_check(star).select(
        F.lit("dangling_reference").alias("check"), F.col("child").alias("subject"),
        F.col("missing").alias("value"))
    return _union([counts, loaded, dup, dangling]).select(
        "check", "subject", F.col("value").cast("bigint"))
