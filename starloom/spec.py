"""Declarative description of the sales input and the star it loads into.

Everything the loader needs to know about columns lives here: the 47 text
fields of a sale record, the missing-value tokens, the characters stripped
from business-key fields, and the typed layout of the seven star tables.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 47 fields of a sale record, in the order of the landed CSV header.
SALE_COLUMNS = [
    "id", "customer_first_name", "customer_last_name", "customer_age",
    "customer_email", "customer_country", "customer_postal_code",
    "customer_pet_type", "customer_pet_name", "customer_pet_breed",
    "seller_first_name", "seller_last_name", "seller_email", "seller_country",
    "seller_postal_code", "product_name", "product_category", "product_price",
    "product_quantity", "sale_date", "sale_quantity", "sale_total_price",
    "store_name", "store_location", "store_city", "store_state", "store_country",
    "store_phone", "store_email", "pet_category", "product_weight",
    "product_color", "product_size", "product_brand", "product_material",
    "product_description", "product_rating", "product_reviews",
    "product_release_date", "product_expiry_date", "supplier_name",
    "supplier_contact", "supplier_email", "supplier_phone", "supplier_address",
    "supplier_city", "supplier_country",
]

# Message-only lineage fields carried by a published sale event.
EVENT_FIELDS = ["_source_file", "_event_id"]

# Cell texts that a CSV reader treats as missing (pandas' default NA list).
NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# Characters that count as whitespace when trimming business-key fields
# (what Python's str.strip() removes): U+0009-000D, U+001C-0020, U+0085,
# U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
KEY_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Landed files the loader reads; others in the folder are skipped.
DEFAULT_FILE_GLOB = "MOCK_DATA (*.csv"

# Separator of the hashed business-key fields.
KEY_SEPARATOR = "|"

# Business-key fields, in hashing order.
STORE_KEY_FIELDS = ["store_name", "store_email", "store_phone", "store_city",
                    "store_country", "store_location", "store_state"]
SUPPLIER_KEY_FIELDS = ["supplier_name", "supplier_email", "supplier_phone",
                       "supplier_city"]
PRODUCT_KEY_FIELDS = ["product_name", "product_category", "product_brand",
                      "product_color", "product_size", "product_material"]

# Numeric text fields and their target types: (precision, scale) for decimals,
# "int"/"bigint" for whole numbers.
INT_FIELDS = ["customer_age", "product_quantity", "product_reviews", "sale_quantity"]
DECIMAL_FIELDS = {
    "product_price": (12, 2),
    "product_weight": (12, 2),
    "sale_total_price": (12, 2),
    "product_rating": (4, 2),
}
DATE_FIELDS = {"sale_date": "sale_date", "product_release_date": "release_date",
               "product_expiry_date": "expiry_date"}

TABLES = ["dim_customer", "dim_seller", "dim_store", "dim_supplier",
          "dim_product", "dim_date", "fact_sales"]

STAR_DDL = {
    "dim_customer": (
        "customer_id bigint, customer_email string, first_name string, "
        "last_name string, age int, country string, postal_code string, "
        "pet_type string, pet_name string, pet_breed string, "
        "pet_category string, created_at timestamp_ntz"
    ),
    "dim_seller": (
        "seller_id bigint, seller_email string, first_name string, "
        "last_name string, country string, postal_code string, "
        "created_at timestamp_ntz"
    ),
    "dim_store": (
        "store_id bigint, store_key string, store_name string, location string, "
        "city string, state string, country string, phone string, email string, "
        "created_at timestamp_ntz"
    ),
    "dim_supplier": (
        "supplier_id bigint, supplier_key string, supplier_name string, "
        "contact_name string, email string, phone string, address string, "
        "city string, country string, created_at timestamp_ntz"
    ),
    "dim_product": (
        "product_id bigint, product_key string, product_name string, "
        "category string, price decimal(12,2), quantity int, "
        "weight decimal(12,2), color string, size string, brand string, "
        "material string, description string, rating decimal(4,2), "
        "reviews int, release_date date, expiry_date date, supplier_id bigint, "
        "created_at timestamp_ntz"
    ),
    "dim_date": (
        "date_id bigint, full_date date, day_num int, month_num int, "
        "year_num int, quarter_num int, day_of_week_num int, "
        "created_at timestamp_ntz"
    ),
    "fact_sales": (
        "fact_id bigint, event_id string, source_file string, "
        "source_row_id bigint, customer_id bigint, seller_id bigint, "
        "store_id bigint, product_id bigint, supplier_id bigint, "
        "sale_date_id bigint, sale_quantity int, "
        "sale_total_price decimal(12,2), created_at timestamp_ntz"
    ),
}

# (table, id column, natural key column) of the seven star tables.
TABLE_KEYS = {
    "dim_customer": ("customer_id", "customer_email"),
    "dim_seller": ("seller_id", "seller_email"),
    "dim_store": ("store_id", "store_key"),
    "dim_supplier": ("supplier_id", "supplier_key"),
    "dim_product": ("product_id", "product_key"),
    "dim_date": ("date_id", "full_date"),
    "fact_sales": ("fact_id", "event_id"),
}

# Foreign keys: (child table, child column, parent table, parent column).
REFERENCES = [
    ("fact_sales", "customer_id", "dim_customer", "customer_id"),
    ("fact_sales", "seller_id", "dim_seller", "seller_id"),
    ("fact_sales", "store_id", "dim_store", "store_id"),
    ("fact_sales", "product_id", "dim_product", "product_id"),
    ("fact_sales", "supplier_id", "dim_supplier", "supplier_id"),
    ("fact_sales", "sale_date_id", "dim_date", "date_id"),
    ("dim_product", "supplier_id", "dim_supplier", "supplier_id"),
]


def sale_text_schema() -> T.StructType:
    """All 47 sale fields as nullable strings."""
    return T.StructType([T.StructField(c, T.StringType()) for c in SALE_COLUMNS])


def event_json_schema() -> T.StructType:
    """Schema used to decode a sale-event message: 47 fields plus lineage."""
    return T.StructType(
        [T.StructField(c, T.StringType()) for c in SALE_COLUMNS + EVENT_FIELDS]
    )


def table_schema(table: str) -> T.StructType:
    return T.StructType.fromDDL(STAR_DDL[table])


def table_columns(table: str) -> list[str]:
    return [f.name for f in table_schema(table).fields]
