"""The six dimensions of the sales star as merge specifications."""

from __future__ import annotations

from pyspark.sql import functions as F

from starloom.functions import calendar_columns, product_key
from starloom.operators.records import DATES, TYPED
from starloom.operators.scd1 import DimensionSpec


def customer() -> DimensionSpec:
    return DimensionSpec("dim_customer", "customer_id", "customer_email", F.col("customer_email"), {
        "first_name": F.col("customer_first_name"),
        "last_name": F.col("customer_last_name"),
        "age": F.col(TYPED["customer_age"]),
        "country": F.col("customer_country"),
        "postal_code": F.col("customer_postal_code"),
        "pet_type": F.col("customer_pet_type"),
        "pet_name": F.col("customer_pet_name"),
        "pet_breed": F.col("customer_pet_breed"),
        "pet_category": F.col("pet_category"),
    })


def seller() -> DimensionSpec:
    return DimensionSpec("dim_seller", "seller_id", "seller_email", F.col("seller_email"), {
        "first_name": F.col("seller_first_name"),
        "last_name": F.col("seller_last_name"),
        "country": F.col("seller_country"),
        "postal_code": F.col("seller_postal_code"),
    })


def store() -> DimensionSpec:
    return DimensionSpec("dim_store", "store_id", "store_key", F.col("store_key"), {
        "store_name": F.col("store_name"),
        "location": F.col("store_location"),
        "city": F.col("store_city"),
        "state": F.col("store_state"),
        "country": F.col("store_country"),
        "phone": F.col("store_phone"),
        "email": F.col("store_email"),
    })


def supplier() -> DimensionSpec:
    return DimensionSpec("dim_supplier", "supplier_id", "supplier_key", F.col("supplier_key"), {
        "supplier_name": F.col("supplier_name"),
        "contact_name": F.col("supplier_contact"),
        "email": F.col("supplier_email"),
        "phone": F.col("supplier_phone"),
        "address": F.col("supplier_address"),
        "city": F.col("supplier_city"),
        "country": F.col("supplier_country"),
    })


def product() -> DimensionSpec:
    """Needs ``supplier_id`` on each record (resolved before hashing)."""
    return DimensionSpec("dim_product", "product_id", "product_key", product_key("supplier_id"), {
        "product_name": F.col("product_name"),
        "category": F.col("product_category"),
        "price": F.col(TYPED["product_price"]),
        "quantity": F.col(TYPED["product_quantity"]),
        "weight": F.col(TYPED["product_weight"]),
        "color": F.col("product_color"),
        "size": F.col("product_size"),
        "brand": F.col("product_brand"),
        "material": F.col("product_material"),
        "description": F.col("product_description"),
        "rating": F.col(TYPED["product_rating"]),
        "reviews": F.col(TYPED["product_reviews"]),
        "release_date": F.col(DATES["product_release_date"]),
        "expiry_date": F.col(DATES["product_expiry_date"]),
        "supplier_id": F.col("supplier_id"),
    })


def date() -> DimensionSpec:
    d = F.col(DATES["sale_date"])
    return DimensionSpec("dim_date", "date_id", "full_date", d, calendar_columns(d))


INDEPENDENT = [customer, seller, store, supplier, date]
