"""Sales reports over a loaded star.

Every report joins the fact to the dimensions it needs and aggregates. Sums
of ``sale_total_price`` stay decimal (exact); facts are counted once per
event because the fact already holds one row per event id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

def _revenue() -> F.Column:
    """Exact sum of sale totals (NULL when every total is NULL)."""
    return F.sum("sale_total_price").cast("decimal(22,2)")


def _facts_with_dates(star: dict[str, DataFrame]) -> DataFrame:
    dates = star["dim_date"].select(F.col("date_id").alias("sale_date_id"), "full_date",
                                    "year_num", "quarter_num")
    return star["fact_sales"].join(dates, "sale_date_id")


def daily_sales_totals(star: dict[str, DataFrame]) -> DataFrame:
    return _facts_with_dates(star).groupBy(F.col("full_date").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("facts"),
        F.sum("sale_quantity").cast("bigint").alias("quantity"),
        _revenue().alias("revenue"),
    )


def monthly_store_revenue(star: dict[str, DataFrame]) -> DataFrame:
    by = _facts_with_dates(star).groupBy("store_id", F.trunc("full_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("facts"), _revenue().alias("revenue"))
    stores = star["dim_store"].select("store_id", "store_name")
    return by.join(stores, "store_id", "left").select("store_id", "store_name", "month", "facts", "revenue")


def category_revenue_by_quarter(star: dict[str, DataFrame]) -> DataFrame:
    products = star["dim_product"].select("product_id", "category")
    return _facts_with_dates(star).join(products, "product_id", "left").groupBy(
        "category", "year_num", "quarter_num").agg(
        F.count(F.lit(1)).alias("facts"),
        F.sum("sale_quantity").cast("bigint").alias("quantity"),
        _revenue().alias("revenue"),
    )


def _ranked(df: DataFrame, k: int, order: list) -> DataFrame:
    """Top ``k`` rows by ``order`` with rank 1..k. The limit runs as a
    distributed top-k, so only k rows per task are kept before ranking."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_sellers_by_revenue(star: dict[str, DataFrame], k: int = 10) -> DataFrame:
    per = star["fact_sales"].groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("facts"),
        F.coalesce(_revenue(), F.lit(0).cast("decimal(22,2)")).alias("revenue"))
    per = per.join(star["dim_seller"].select("seller_id", "seller_email"), "seller_id", "left")
    ranked = _ranked(per, k, [F.col("revenue").desc(), F.col("seller_email").asc()])
    return ranked.select("rank", "seller_id", "seller_email", "facts", "revenue")


def top_products_by_quantity(star: dict[str, DataFrame], k: int = 20) -> DataFrame:
    per = star["fact_sales"].groupBy("product_id").agg(
        F.coalesce(F.sum("sale_quantity"), F.lit(0)).cast("bigint").alias("quantity"),
        F.count(F.lit(1)).alias("facts"))
    ranked = _ranked(per, k, [F.col("quantity").desc(), F.col("product_id").asc()])
    names = star["dim_product"].select("product_id", "product_name")
    return ranked.join(names, "product_id", "left").select(
        "rank", "product_id", "product_name", "quantity", "facts")


def customer_lifetime_totals(star: dict[str, DataFrame]) -> DataFrame:
    return _facts_with_dates(star).groupBy("customer_id").agg(
        F.min("full_date").alias("first_sale_date"),
        F.max("full_date").alias("last_sale_date"),
        F.count(F.lit(1)).alias("facts"),
        F.sum("sale_quantity").cast("bigint").alias("quantity"),
        _revenue().alias("revenue"),
        F.count_distinct("product_id").alias("distinct_products"),
    )


def _customer_months(star: dict[str, DataFrame]) -> DataFrame:
    """Distinct (customer, month of sale) pairs, with the customer's first month."""
    months = _facts_with_dates(star).select(
        "customer_id", F.trunc("full_date", "month").alias("month")).distinct()
    first = months.groupBy("customer_id").agg(F.min("month").alias("first_month"))
    return months.join(first, "customer_id")


def customer_monthly_cohorts(star: dict[str, DataFrame]) -> DataFrame:
    cm = _customer_months(star)
    sizes = cm.groupBy(F.col("first_month").alias("cohort_month")).agg(
        F.count_distinct("customer_id").alias("cohort_size"))
    active = cm.select(
        F.col("first_month").alias("cohort_month"),
        F.months_between("month", "first_month").cast("int").alias("month_offset"),
        "customer_id",
    ).groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_customers"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", "cohort_size", "active_customers")


def monthly_new_vs_returning_customers(star: dict[str, DataFrame]) -> DataFrame:
    cm = _customer_months(star)
    return cm.groupBy("month").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(F.col("month") == F.col("first_month"), 1)).alias("new_buyers"),
    ).select("month", "buyers", "new_buyers",
             (F.col("buyers") - F.col("new_buyers")).alias("returning_buyers"))


def store_rolling_7day_revenue(star: dict[str, DataFrame]) -> DataFrame:
    """Daily store revenue and its trailing seven-calendar-day total. The
    window runs over the daily aggregate (one row per store and day), so a
    busy store adds days, not sales, to its window partition."""
    daily = _facts_with_dates(star).groupBy("store_id", F.col("full_date").alias("sale_date")).agg(
        _revenue().alias("revenue_day"))
    day_no = F.datediff("sale_date", F.lit("1970-01-01"))
    w = Window.partitionBy("store_id").orderBy(day_no).rangeBetween(-6, 0)
    return daily.select("store_id", "sale_date", "revenue_day",
                        F.sum("revenue_day").over(w).cast("decimal(22,2)").alias("revenue_7d"))


def seller_revenue_share(star: dict[str, DataFrame]) -> DataFrame:
    per = star["fact_sales"].groupBy("seller_id").agg(
        F.coalesce(_revenue(), F.lit(0).cast("decimal(22,2)")).alias("revenue"))
    total = per.agg(F.sum("revenue")).first()[0]
    share = F.col("revenue").cast("double") / F.lit(float(total)) if total else F.lit(None).cast("double")
    per = per.join(star["dim_seller"].select("seller_id", "seller_email"), "seller_id", "left")
    return per.select("seller_id", "seller_email", "revenue", share.alias("share"))


def country_cross_sales(star: dict[str, DataFrame]) -> DataFrame:
    cust = star["dim_customer"].select("customer_id", F.col("country").alias("customer_country"))
    store = star["dim_store"].select("store_id", F.col("country").alias("store_country"))
    return star["fact_sales"].join(cust, "customer_id", "left").join(store, "store_id", "left").groupBy(
        "customer_country", "store_country").agg(F.count(F.lit(1)).alias("facts"), _revenue().alias("revenue"))


def supplier_product_counts(star: dict[str, DataFrame]) -> DataFrame:
    products = star["dim_product"].groupBy("supplier_id").agg(F.count(F.lit(1)).alias("products"))
    sales = star["fact_sales"].groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("facts"), _revenue().alias("revenue"))
    return star["dim_supplier"].select("supplier_id", "supplier_name").join(
        products, "supplier_id", "left").join(sales, "supplier_id", "left").select(
        "supplier_id", "supplier_name",
        F.coalesce("products", F.lit(0)).cast("bigint").alias("products"),
        F.coalesce("facts", F.lit(0)).cast("bigint").alias("facts"),
        "revenue")


def product_date_anomalies(star: dict[str, DataFrame]) -> DataFrame:
    p = star["dim_product"]
    return p.where(F.col("expiry_date") < F.col("release_date")).select(
        "product_id", "product_key", "product_name", "release_date", "expiry_date",
        F.datediff("release_date", "expiry_date").cast("int").alias("days"))


def pet_type_category_sales(star: dict[str, DataFrame]) -> DataFrame:
    cust = star["dim_customer"].select("customer_id", "pet_type")
    prod = star["dim_product"].select("product_id", "category")
    return star["fact_sales"].join(cust, "customer_id", "left").join(prod, "product_id", "left").groupBy(
        "pet_type", "category").agg(
        F.count(F.lit(1)).alias("facts"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("sale_quantity").cast("bigint").alias("quantity"),
        _revenue().alias("revenue"))


def sales_wide(star: dict[str, DataFrame]) -> DataFrame:
    """One row per sale with the current attributes of its dimension rows."""
    def attributes(table: str, id_col: str, **names: str) -> DataFrame:
        return star[table].select(id_col, *[F.col(c).alias(n) for n, c in names.items()])

    sales = (
        star["fact_sales"]
        .join(attributes("dim_date", "date_id", sale_date="full_date", year_num="year_num", quarter_num="quarter_num",
                         month_num="month_num", day_of_week_num="day_of_week_num")
              .withColumnRenamed("date_id", "sale_date_id"), "sale_date_id")
        .join(attributes("dim_customer", "customer_id", customer_email="customer_email", customer_age="age",
                         customer_country="country", pet_type="pet_type", pet_category="pet_category"), "customer_id")
        .join(attributes("dim_seller", "seller_id", seller_email="seller_email", seller_country="country"), "seller_id")
        .join(attributes("dim_store", "store_id", store_name="store_name", store_city="city", store_country="country"),
              "store_id")
        .join(attributes("dim_supplier", "supplier_id", supplier_name="supplier_name", supplier_country="country"),
              "supplier_id")
        .join(attributes("dim_product", "product_id", product_name="product_name", product_category="category",
                         product_brand="brand", product_price="price", product_rating="rating"), "product_id"))
    return sales.select(
        "fact_id", "event_id", "sale_date", "year_num", "quarter_num", "month_num", "day_of_week_num",
        "customer_id", "customer_email", "customer_age", "customer_country", "pet_type", "pet_category",
        "seller_id", "seller_email", "seller_country", "store_id", "store_name", "store_city", "store_country",
        "supplier_id", "supplier_name", "supplier_country", "product_id", "product_name", "product_category",
        "product_brand", "product_price", "product_rating", "sale_quantity", "sale_total_price")


def products_bought_together(star: dict[str, DataFrame], min_customers: int = 5, products_per_task: int = 1000) -> DataFrame:
    """Pairs of products that at least ``min_customers`` customers both bought.

    Products with fewer customers are in no such pair and go first. The pairs of a
    customer with very many products are made in parts of ``products_per_task``.
    """
    bought = star["fact_sales"].select("customer_id", "product_id").distinct()
    customers = star["fact_sales"].agg(F.count_distinct("customer_id")).first()[0]
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("customers")).where(F.col("customers") >= min_customers)
    often = bought.join(buyers, "product_id", "left_semi")
    parts = often.groupBy("customer_id").agg(F.ceil(F.count(F.lit(1)) / products_per_task).alias("parts"))
    often = often.join(parts, "customer_id")
    left = often.select("customer_id", F.col("product_id").alias("product_id_a"),
                        F.pmod(F.xxhash64("product_id"), "parts").alias("part"))
    right = often.select("customer_id", F.col("product_id").alias("product_id_b"),
                         F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"))
    pairs = left.join(right, ["customer_id", "part"]).where("product_id_a < product_id_b").groupBy(
        "product_id_a", "product_id_b").agg(F.count(F.lit(1)).alias("customers_both")).where(
        F.col("customers_both") >= min_customers)
    for side in "ab":
        pairs = pairs.join(buyers.toDF(f"product_id_{side}", f"customers_{side}"), f"product_id_{side}")
    lift = F.col("customers_both") * customers / (F.col("customers_a") * F.col("customers_b"))
    return pairs.select("product_id_a", "product_id_b", "customers_both", "customers_a", "customers_b", lift.alias("lift"))
