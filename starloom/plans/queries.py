"""Named jobs over a folder of input tables, each ``(spark, folder) -> DataFrame``.

The folder holds ``sale_rows.parquet`` (rows of the landed CSV files, as
written), ``sale_messages.parquet`` (the sale-event topic as received) and
``source_files.parquet`` (the landing manifest). Jobs that need a loaded
star build it once per session and folder, in a fresh folder below the
session's shared checkpoint folder; the reports then read the stored tables.
"""

from __future__ import annotations

import datetime as dt
import threading
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starloom.functions import calendar_columns, normalize_key_field
from starloom.operators.records import DATES, TYPED
from starloom.operators.sequence import number_rows
from starloom.plans import checks, dimensions, history, profiles, reports, segments
from starloom.plans.csv_load import load_landed, stage_landed
from starloom.plans.load import DEFAULT_LOAD_TS, BatchRejected, keyed_rows, load_batch
from starloom.plans.salvage import salvage
from starloom.plans.storage import LAST_SEQ, Warehouse
from starloom.plans.withdrawal import latest_file, withdraw_file
from starloom.session import materialize, new_run_dir
from starloom.sources.drift import event_field_types
from starloom.sources.landed import loadable_rows, number_landed, scan_landed
from starloom.sources.messages import MESSAGE_SCHEMA, NUMBERED_SCHEMA, decode, stage_messages, table_message_stream
from starloom.sources.publish import event_messages, write_event_lines
from starloom.spec import (
    PRODUCT_KEY_FIELDS,
    SALE_COLUMNS,
    STAR_DDL,
    STORE_KEY_FIELDS,
    SUPPLIER_KEY_FIELDS,
    TABLE_KEYS,
    TABLES,
)
from starloom.streaming import reports as stream_reports
from starloom.streaming.partitions import load_waiting, start_partitioned_load
from starloom.streaming.receipts import receipts_by_day, start_receipt_load


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


# -- shared, once-per-session intermediates ----------------------------------
@dataclass
class _Prepared:
    numbered: DataFrame
    path: str
    staged: DataFrame | None = None
    warehouse: Warehouse | None = None


_CACHE: dict = {}
_LOCK = threading.Lock()


def _key(spark: SparkSession, folder: str) -> tuple:
    """The session, the folder, and its sale rows' files with their sizes and
    times, so that changed input is read anew."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/sale_rows.parquet")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    state = [f"{f.getPath().getName()} {f.getLen()} {f.getModificationTime()}" for f in files]
    return (spark.sparkContext.applicationId, folder, *sorted(state))


def _scanned(spark: SparkSession, folder: str) -> _Prepared:
    """Numbered landed rows, with their numbers stored once per folder."""
    with _LOCK:
        k = _key(spark, folder)
        if k not in _CACHE:
            run = new_run_dir(spark, "rows")
            _CACHE[k] = _Prepared(scan_landed(table(spark, folder, "sale_rows"), f"{run}/numbered"), run)
        return _CACHE[k]


def _prepared(spark: SparkSession, folder: str) -> _Prepared:
    """Numbered and staged landed rows, materialized once per folder."""
    p = _scanned(spark, folder)
    with _LOCK:
        if p.staged is None:
            p.staged = materialize(stage_landed(p.numbered), f"{p.path}/staged")
        return p


def _messages_to_publish(spark: SparkSession, folder: str) -> DataFrame:
    """The landed rows as event messages. They hold text only, so staged records aren't
    stored for them, and Spark leaves out types and keys."""
    return event_messages(stage_landed(_scanned(spark, folder).numbered))


def loaded_star(spark: SparkSession, folder: str) -> Warehouse:
    """A warehouse loaded from the folder's landed rows (one batch, from
    empty tables, at the default load time), built once per session."""
    p = _prepared(spark, folder)
    with _LOCK:
        if p.warehouse is None:
            wh = Warehouse(spark, new_run_dir(spark, "star"))
            load_batch(wh, p.staged, batch_id=1, load_ts=DEFAULT_LOAD_TS, materialized=True)
            p.warehouse = wh
        return p.warehouse


def _star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return loaded_star(spark, folder).star()


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return _prepared(spark, folder).staged.where("is_valid")


def _keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Valid staged rows with supplier_id and product_key, as the load made them."""
    wh = loaded_star(spark, folder)
    return keyed_rows(_valid(spark, folder), wh.current("dim_supplier"))


# -- scans, cleaning, typing, keys -------------------------------------------
def csv_multi_file_scan(spark, folder):
    return _scanned(spark, folder).numbered


def missing_value_normalize(spark, folder):
    return _prepared(spark, folder).staged.select("seq", *SALE_COLUMNS)


def event_lineage_stamp(spark, folder):
    return _prepared(spark, folder).staged.select("seq", "source_file", "id", "event_id")


def type_conform(spark, folder):
    s = _prepared(spark, folder).staged
    return s.select("seq", F.col(TYPED["id"]).alias("source_row_id"),
                    *[F.col(TYPED[c]).alias(c) for c in
                      ["customer_age", "product_quantity", "product_reviews", "sale_quantity",
                       "product_price", "product_weight", "sale_total_price", "product_rating"]])


def record_validate(spark, folder):
    return _prepared(spark, folder).staged.select("seq", "event_id", "is_valid", "reject_reason")


def date_columns_parse(spark, folder):
    s = _prepared(spark, folder).staged
    out = [F.col(DATES[f]).alias(name) for f, name in
           [("sale_date", "sale_date"), ("product_release_date", "release_date"),
            ("product_expiry_date", "expiry_date")]]
    bad = [(F.col(f).isNotNull() & F.col(DATES[f]).isNull()).alias(f"bad_{name}") for f, name in
           [("sale_date", "sale_date"), ("product_release_date", "release_date"),
            ("product_expiry_date", "expiry_date")]]
    return s.select("seq", *out, *bad)


def key_columns_normalize(spark, folder):
    rows = _prepared(spark, folder).staged
    fields = [*STORE_KEY_FIELDS, *SUPPLIER_KEY_FIELDS, *PRODUCT_KEY_FIELDS]
    return rows.select("seq", *[normalize_key_field(c).alias(c) for c in fields])


def hash_business_key(spark, folder):
    return _prepared(spark, folder).staged.select("seq", "store_key", "supplier_key")


def calendar_attributes(spark, folder):
    d = _prepared(spark, folder).staged.where(F.col(DATES["sale_date"]).isNotNull())
    dates = d.select(F.col(DATES["sale_date"]).alias("full_date")).distinct()
    return dates.select("full_date", *[c.cast("int").alias(n) for n, c in calendar_columns("full_date").items()])


def entity_projection(spark, folder):
    """Each valid record split into one struct per target table, with the
    target column names (ids and keys not yet resolved)."""
    keyed = _keyed(spark, folder)
    out = [F.col("seq")]
    for make in [dimensions.customer, dimensions.seller, dimensions.store,
                 dimensions.supplier, dimensions.product, dimensions.date]:
        spec = make()
        out.append(F.struct(spec.key.alias(spec.key_col),
                            *[c.alias(n) for n, c in spec.attrs.items()]).alias(spec.table))
    out.append(F.struct("event_id", "source_file", F.col(TYPED["id"]).alias("source_row_id"),
                        F.col(TYPED["sale_quantity"]).alias("sale_quantity"),
                        F.col(TYPED["sale_total_price"]).alias("sale_total_price")).alias("fact_sales"))
    return keyed.select(*out)


# -- the star -------------------------------------------------------------------
def csv_star_load(spark, folder):
    return _star(spark, folder)["fact_sales"]


def _dim(name):
    def run(spark, folder):
        return _star(spark, folder)[name]
    run.__name__ = f"{name}_upsert"
    run.__doc__ = f"The loaded {name} table."
    return run


dim_customer_upsert = _dim("dim_customer")
dim_seller_upsert = _dim("dim_seller")
dim_store_upsert = _dim("dim_store")
dim_supplier_upsert = _dim("dim_supplier")
dim_product_upsert = _dim("dim_product")
dim_date_upsert = _dim("dim_date")


def fact_sales_insert(spark, folder):
    return _star(spark, folder)["fact_sales"].select(
        "fact_id", "event_id", "source_file", "source_row_id", "sale_quantity", "sale_total_price")


def surrogate_key_assign(spark, folder):
    star = _star(spark, folder)
    frames = [star[t].select(F.lit(t).alias("table_name"), F.col(TABLE_KEYS[t][1]).cast("string").alias("natural_key"),
                             F.col(TABLE_KEYS[t][0]).alias("id")) for t in TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _resolve_ids(keyed: DataFrame, star: dict[str, DataFrame]) -> DataFrame:
    out = keyed.select("seq", "event_id", "customer_email", "seller_email", "store_key",
                       "product_key", "supplier_id", F.col(DATES["sale_date"]).alias("full_date"))
    for t in ["dim_customer", "dim_seller", "dim_store", "dim_product", "dim_date"]:
        id_col, key_col = TABLE_KEYS[t]
        out = out.join(star[t].select(key_col, id_col), key_col, "left")
    return out.select("seq", "event_id", "customer_id", "seller_id", "store_id", "product_id",
                      "supplier_id", F.col("date_id").alias("sale_date_id"))


def fact_key_resolve(spark, folder):
    return _resolve_ids(_keyed(spark, folder), _star(spark, folder))


def product_supplier_link(spark, folder):
    return _keyed(spark, folder).select("seq", "supplier_key", "supplier_id", "product_key")


def bad_record_quarantine(spark, folder):
    return loaded_star(spark, folder).current("quarantine").drop("message")


def star_table_counts(spark, folder):
    return checks.star_table_counts(_star(spark, folder))


def rows_loaded_by_file(spark, folder):
    return checks.rows_loaded_by_file(_star(spark, folder)["fact_sales"])


def load_report_ordered(spark, folder):
    return checks.load_report_ordered(_star(spark, folder)["fact_sales"])


def unique_key_check(spark, folder):
    return checks.unique_key_check(_star(spark, folder))


def foreign_key_check(spark, folder):
    return checks.foreign_key_check(_star(spark, folder))


def post_load_checks(spark, folder):
    return checks.post_load_checks(_star(spark, folder))


def rows_sent_by_file(spark, folder):
    return profiles.rows_sent_by_file(loadable_rows(table(spark, folder, "sale_rows")))


def star_schema_create(spark, folder):
    """Create the star in a fresh folder, load the landed rows, create again
    (a no-op on existing tables) and list each table with its columns and
    rows, showing the second create left them untouched."""
    wh = Warehouse(spark, new_run_dir(spark, "schema"))
    created = wh.create()
    load_landed(wh, table(spark, folder, "sale_rows"), load_ts=DEFAULT_LOAD_TS)
    again = wh.create()
    rows = checks.table_counts_long(wh.star())
    meta = spark.createDataFrame(
        [(t, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in wh.current(t).schema.fields),
          t in created, t in again) for t in TABLES],
        "table_name string, columns string, created_first boolean, created_again boolean")
    return meta.join(rows, "table_name")


def all_or_nothing_load(spark, folder):
    """Load the landed rows all-or-nothing into an empty star; returns the
    rows that made the batch fail (empty when it loaded)."""
    wh = Warehouse(spark, new_run_dir(spark, "strict"))
    try:
        load_landed(wh, table(spark, folder, "sale_rows"), all_or_nothing=True)
    except BatchRejected as rejected:
        return rejected.report.select("seq", "source_file", "line_no")
    return spark.createDataFrame([], "seq bigint, source_file string, line_no bigint")


def replay_idempotent_load(spark, folder):
    wh = Warehouse(spark, new_run_dir(spark, "replay"))
    rows = table(spark, folder, "sale_rows")
    load_landed(wh, rows, load_ts=DEFAULT_LOAD_TS)
    load_landed(wh, rows, load_ts=DEFAULT_LOAD_TS + dt.timedelta(days=1))
    return wh.current("fact_sales")


def _staged_parts(rows: DataFrame, by: str, path: str) -> list[tuple[object, DataFrame]]:
    """Number and stage loadable ``rows`` for batches by the value of ``by`` (few values,
    none NULL); give the values in order, each with its staged rows.

    Numbers run on from one batch to the next, as if each were numbered when it loads.
    All rows are staged and stored together, so a batch costs only its own load.
    """
    staged = stage_landed(number_landed(rows, f"{path}/numbers", order=[by]))
    staged.write.partitionBy(by).parquet(f"{path}/staged")
    stored = rows.sparkSession.read.schema(staged.schema).parquet(f"{path}/staged")
    values = [r[0] for r in stored.select(by).distinct().collect()]
    return [(v, stored.where(F.col(by) == F.lit(v)).drop(by)) for v in sorted(values)]


def created_at_audit(spark, folder):
    """Two batches: the first half of the loadable file names (rounded up)
    at one load time, the rest a day later. Returns each key's created_at,
    which is the time of the first batch that carried it."""
    run = new_run_dir(spark, "audit")
    rows = loadable_rows(table(spark, folder, "sale_rows"))
    files = materialize(rows.select("source_file").distinct(), f"{run}/files")
    later = (F.col("place") > (files.count() + 1) // 2).cast("int").alias("later")
    halves = number_rows(files, ["source_file"], f"{run}/order", name="place").select("source_file", later)
    wh = Warehouse(spark, f"{run}/star")
    for half, part in _staged_parts(rows.join(F.broadcast(halves), "source_file"), "later", f"{run}/rows"):
        load_batch(wh, part, load_ts=DEFAULT_LOAD_TS + dt.timedelta(days=half), materialized=True)
    star = wh.star()
    frames = [star[t].select(F.lit(t).alias("table_name"),
                             F.col(TABLE_KEYS[t][1]).cast("string").alias("natural_key"),
                             "created_at") for t in TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


#: The landing day of files that the manifest lacks: after all others
_UNLISTED = dt.date(9999, 12, 31)


def _load_daily(spark, folder, listed_only: bool = False) -> Warehouse:
    """Load the landed rows in one batch for each landing day. Files that the
    manifest lacks make a last batch, or are left out with ``listed_only``."""
    run = new_run_dir(spark, "daily")
    rows = loadable_rows(table(spark, folder, "sale_rows"))
    days = table(spark, folder, "source_files").groupBy(F.col("file_name").alias("source_file")).agg(
        F.min(F.to_date("landed_at")).alias("landing_day"))
    wh = Warehouse(spark, f"{run}/star")
    rows = rows.join(F.broadcast(days), "source_file", "inner" if listed_only else "left").withColumn(
        "landing_day", F.coalesce("landing_day", F.lit(_UNLISTED)))
    for day, part in _staged_parts(rows, "landing_day", f"{run}/rows"):
        load_ts = DEFAULT_LOAD_TS if day == _UNLISTED else dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1)
        load_batch(wh, part, load_ts=load_ts, materialized=True)
    return wh


def incremental_landing_load(spark, folder):
    """Daily batches by landing day; returns dim_customer after the last."""
    return _load_daily(spark, folder).current("dim_customer")


def dimension_compaction(spark, folder):
    """Load daily batches, fold every dimension's versions into one partition,
    and return the products as that partition stores them."""
    wh = _load_daily(spark, folder, listed_only=True)
    return wh.compacted("dim_product", wh.compact()).drop(LAST_SEQ)


def quarantine_salvage(spark, folder):
    """Load the landed rows, then load the quarantined sales that are complete but
    for unreadable descriptive cells; return the facts which that adds."""
    staged = _prepared(spark, folder).staged
    wh = Warehouse(spark, new_run_dir(spark, "salvaged"))
    load_batch(wh, staged, load_ts=DEFAULT_LOAD_TS, materialized=True)
    added = salvage(wh, staged, load_ts=DEFAULT_LOAD_TS + dt.timedelta(days=1))
    return wh.batch_rows("fact_sales", STAR_DDL["fact_sales"], added.batch_id)


def landed_file_withdrawal(spark, folder, source_file: str | None = None):
    """Take a file (by default the one that landed last) out of the loaded star;
    return the customers that are left."""
    source_file = source_file or latest_file(table(spark, folder, "source_files"))
    target = Warehouse(spark, new_run_dir(spark, "withdrawn"))
    return withdraw_file(loaded_star(spark, folder), _valid(spark, folder), source_file, target).current("dim_customer")


def sales_wide_mart(spark, folder):
    """Publish each sale with its dimensions' current attributes as one flat
    table, stored by month so that a report on one month reads only that."""
    mart = reports.sales_wide(_star(spark, folder))
    path = new_run_dir(spark, "mart")
    mart.write.partitionBy("year_num", "month_num").parquet(path)
    return spark.read.schema(mart.schema).parquet(path).select(mart.columns)


# -- input profiles ---------------------------------------------------------------
def missing_value_profile(spark, folder):
    return profiles.missing_value_profile(loadable_rows(table(spark, folder, "sale_rows")))


def unparseable_value_profile(spark, folder):
    return profiles.unparseable_value_profile(_prepared(spark, folder).staged)


def file_header_conformance(spark, folder):
    return profiles.file_header_conformance(table(spark, folder, "source_files"))


def landing_file_inventory(spark, folder):
    return profiles.landing_file_inventory(table(spark, folder, "source_files"),
                                           table(spark, folder, "sale_rows"), new_run_dir(spark, "inventory"))


def email_variant_groups(spark, folder):
    return profiles.email_variant_groups(_valid(spark, folder))


def business_key_collisions(spark, folder):
    return profiles.business_key_collisions(_valid(spark, folder))


def duplicate_event_report(spark, folder):
    return profiles.duplicate_event_report(_valid(spark, folder))


def sent_vs_loaded_by_file(spark, folder):
    return profiles.sent_vs_loaded_by_file(_prepared(spark, folder).staged)


def product_price_drift(spark, folder):
    return profiles.product_price_drift(_keyed(spark, folder))


def customer_change_history(spark, folder):
    return history.customer_change_history(_valid(spark, folder))


# -- sales reports ---------------------------------------------------------------
def _report(fn):
    def run(spark, folder):
        return fn(_star(spark, folder))
    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


daily_sales_totals = _report(reports.daily_sales_totals)
monthly_store_revenue = _report(reports.monthly_store_revenue)
category_revenue_by_quarter = _report(reports.category_revenue_by_quarter)
top_sellers_by_revenue = _report(reports.top_sellers_by_revenue)
top_products_by_quantity = _report(reports.top_products_by_quantity)
customer_lifetime_totals = _report(reports.customer_lifetime_totals)
customer_monthly_cohorts = _report(reports.customer_monthly_cohorts)
store_rolling_7day_revenue = _report(reports.store_rolling_7day_revenue)
seller_revenue_share = _report(reports.seller_revenue_share)
country_cross_sales = _report(reports.country_cross_sales)
supplier_product_counts = _report(reports.supplier_product_counts)
product_date_anomalies = _report(reports.product_date_anomalies)
pet_type_category_sales = _report(reports.pet_type_category_sales)
monthly_new_vs_returning_customers = _report(reports.monthly_new_vs_returning_customers)
products_bought_together = _report(reports.products_bought_together)
customer_segment_clustering = _report(segments.customer_segments)


# -- approximate reports -------------------------------------------------------------
def approx_distinct_customers_by_file(spark, folder):
    return _valid(spark, folder).groupBy("source_file").agg(
        F.approx_count_distinct("customer_email", 0.01).cast("bigint").alias("customers_est"))


QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_sale_total_quantiles(spark, folder):
    fact = _star(spark, folder)["fact_sales"].where(F.col("sale_total_price").isNotNull())
    est = fact.agg(F.percentile_approx("sale_total_price", QUANTILES, 10000).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in QUANTILES]).alias("p"), F.col("q").alias("v"))
    return est.select(F.inline(pairs)).select(F.col("p").cast("double"), F.col("v").cast("decimal(12,2)").alias("value_est"))


def approx_top_sellers(spark, folder, min_share: float = 0.045):
    """Sellers whose estimated rows reach ``min_share`` of all valid rows. One
    aggregation of bounded memory gives the estimates and the number of rows."""
    both = _valid(spark, folder).agg(
        F.count(F.lit(1)).alias("n"), F.expr("approx_top_k(seller_email, 100, 10000)").alias("top"))
    return both.select("n", F.inline("top")).where(F.col("count") >= F.lit(min_share) * F.col("n")).select(
        F.col("item").alias("seller_email"), F.col("count").cast("bigint").alias("rows_est"))


# -- the event stream --------------------------------------------------------------
def _messages_stream(spark, folder, max_files_per_trigger=None):
    # The pattern fits a single file as well as a folder of part files.
    return table_message_stream(spark, f"{folder.rstrip('/')}/sale_messages.parque[t]", max_files_per_trigger)


def event_stream_source(spark, folder):
    """Drain the topic into a Parquet sink (exactly-once through its
    checkpoint) and return what the sink holds."""
    run = new_run_dir(spark, "source")
    q = (_messages_stream(spark, folder).writeStream.format("parquet")
         .option("checkpointLocation", f"{run}/_checkpoint").option("path", f"{run}/messages")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{run}/messages")


def stream_multi_partition_order(spark, folder):
    """Load a topic with several partitions by the messages' own numbers."""
    stream = table_message_stream(spark, f"{folder.rstrip('/')}/sale_topic_messages.parque[t]", schema=NUMBERED_SCHEMA)
    wh = Warehouse(spark, new_run_dir(spark, "partitions"))
    start_partitioned_load(stream, wh).awaitTermination()
    load_waiting(wh)
    return wh.current("fact_sales")


class SimulatedStop(Exception):
    """Raised on purpose to stop a load part-way through a micro-batch."""


def message_redelivery_report(spark, folder):
    """Values delivered more than once. Candidates are found by a 64-bit hash
    (cheap to shuffle); only their rows are grouped by the exact value."""
    msgs = table(spark, folder, "sale_messages").where(F.col("value").isNotNull())
    h = msgs.withColumn("_h", F.xxhash64("value"))
    dup_h = h.groupBy("_h").agg(F.count(F.lit(1)).alias("n")).where("n >= 2").select("_h")
    cand = h.join(dup_h, "_h", "left_semi")
    grouped = cand.groupBy("value").agg(
        F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("last_offset"),
        F.count(F.lit(1)).alias("copies")).where("copies >= 2")
    return decode(grouped).select("first_offset", "last_offset", "copies", F.col("_event_id").alias("event_id"))


def event_schema_drift(spark, folder):
    """New, missing and retyped fields of the sale events."""
    return event_field_types(table(spark, folder, "sale_messages"))


def stream_receive_minute_counts(spark, folder):
    wh = Warehouse(spark, new_run_dir(spark, "minutes"))
    stream_reports.start_minute_counts(_messages_stream(spark, folder), wh).awaitTermination()
    return stream_reports.minute_counts(wh)


def stream_late_message_report(spark, folder):
    wh = Warehouse(spark, new_run_dir(spark, "late"))
    stream_reports.start_late_messages(_messages_stream(spark, folder), wh).awaitTermination()
    return stream_reports.late_messages(wh)


def csv_sales_publish(spark, folder):
    """Publish the landed rows as JSON event lines (in seq order), with a
    report of the rows sent beside them, and return the messages."""
    run = new_run_dir(spark, "publish")
    msgs = _messages_to_publish(spark, folder)
    write_event_lines(msgs, f"{run}/events")
    profiles.rows_sent_by_file(msgs).write.parquet(f"{run}/rows_sent")
    return msgs


