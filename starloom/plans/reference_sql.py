"""Reference SQL for DuckDB that states what the batch load computes.

Each constant is a full query over the input tables registered as views
(``sale_rows``, ``sale_messages``, ``source_files``). It is written the plain
way — global windows and row-at-a-time rules — so it is an independent check
of the distributed Spark jobs, which tests compare against it.
"""

from __future__ import annotations

from starloom.spec import (
    DECIMAL_FIELDS,
    INT_FIELDS,
    KEY_WHITESPACE,
    NA_TOKENS,
    PRODUCT_KEY_FIELDS,
    SALE_COLUMNS,
    STORE_KEY_FIELDS,
    SUPPLIER_KEY_FIELDS,
)


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_WS = "||".join(f"chr({ord(c)})" for c in KEY_WHITESPACE)
_TOKENS = ", ".join(_quote(t) for t in NA_TOKENS)


def _norm(c: str) -> str:
    return f"trim(coalesce({c}, ''), {_WS})"


def _hash(cols) -> str:
    return "md5(concat_ws('|', " + ", ".join(_norm(c) for c in cols) + "))"


def _whole(c: str, t: str) -> str:
    cut = f"regexp_extract({c}, '^[+-]?[0-9]+(\\.[0-9])?', 0)"
    return (f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN "
            f"TRY_CAST(round(TRY_CAST({cut} AS DECIMAL(38,1)), 0) AS {t}) END")


def _dec(c: str, p: int, s: int) -> str:
    cut = f"regexp_extract({c}, '^[+-]?[0-9]+(\\.[0-9]{{1,{s + 1}}})?', 0)"
    return (f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN "
            f"TRY_CAST(round(TRY_CAST({cut} AS DECIMAL(38,{s + 1})), {s}) AS DECIMAL({p},{s})) END")


def _date(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"AND split_part({c}, '/', 3) <> '0000' THEN TRY_CAST(split_part({c}, '/', 3) || '-' || "
            f"lpad(split_part({c}, '/', 1), 2, '0') || '-' || lpad(split_part({c}, '/', 2), 2, '0') AS DATE) END")


_LOAD_TS = "TIMESTAMP '2024-03-20 00:00:00'"
_GLOB = "starts_with(source_file, 'MOCK_DATA (') AND ends_with(source_file, '.csv')"
_CLEAN = ",\n  ".join(f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in SALE_COLUMNS)
_TYPED = ",\n  ".join(
    [f"{_whole('id', 'BIGINT')} AS t_id"]
    + [f"{_whole(c, 'INTEGER')} AS t_{c}" for c in INT_FIELDS]
    + [f"{_dec(c, p, s)} AS t_{c}" for c, (p, s) in DECIMAL_FIELDS.items()]
    + [f"{_date('sale_date')} AS d_sale_date",
       f"{_date('product_release_date')} AS d_release_date",
       f"{_date('product_expiry_date')} AS d_expiry_date"]
)
# (reason, failing condition) in the order the loader reports them.
_RULES = [
    ("customer_email missing", "customer_email IS NULL"),
    ("seller_email missing", "seller_email IS NULL"),
    ("sale_date missing", "sale_date IS NULL"),
    ("sale_date not a month/day/year date", "sale_date IS NOT NULL AND d_sale_date IS NULL"),
    ("product_release_date not a month/day/year date",
     "product_release_date IS NOT NULL AND d_release_date IS NULL"),
    ("product_expiry_date not a month/day/year date",
     "product_expiry_date IS NOT NULL AND d_expiry_date IS NULL"),
    ("id not convertible", "id IS NOT NULL AND t_id IS NULL"),
] + [(f"{c} not convertible", f"{c} IS NOT NULL AND t_{c} IS NULL") for c in [*INT_FIELDS, *DECIMAL_FIELDS]]
_REASON = "NULLIF(concat_ws('; ', " + ", ".join(
    f"CASE WHEN {cond} THEN {_quote(msg)} END" for msg, cond in _RULES) + "), '')"

_LOADABLE = f"""
WITH loadable AS (
  SELECT row_number() OVER (ORDER BY source_file, line_no) AS seq, *
  FROM sale_rows WHERE {_GLOB}
)"""


def _staged(loadable: str) -> str:
    """The loadable rows, numbered, cleaned, typed, keyed and judged."""
    return loadable + f""", cleaned AS (
  SELECT seq, source_file, line_no,
  {_CLEAN}
  FROM loadable
), typed AS (
  SELECT *, source_file || ':' || coalesce(id, 'None') AS event_id,
  {_TYPED},
  {_hash(STORE_KEY_FIELDS)} AS store_key,
  {_hash(SUPPLIER_KEY_FIELDS)} AS supplier_key
  FROM cleaned
), staged AS (
  SELECT *, {_REASON} AS reject_reason FROM typed
), judged AS (
  SELECT *, reject_reason IS NULL AS is_valid FROM staged
), valid AS (
  SELECT * FROM judged WHERE is_valid
), keyed AS (
  SELECT *, {_hash([*PRODUCT_KEY_FIELDS, 'CAST(supplier_id AS VARCHAR)'])} AS product_key
  FROM (SELECT *, min(seq) OVER (PARTITION BY supplier_key) AS supplier_id FROM valid)
)"""


STAGED_CTES = _staged(_LOADABLE)


def _dim(name: str, key: str, id_col: str, attrs: dict[str, str]) -> str:
    sel = ", ".join(f"{expr} AS {col}" for col, expr in attrs.items())
    return f""", {name} AS (
  SELECT first_seq AS {id_col}, k AS {key}, {', '.join(attrs)}, {_LOAD_TS} AS created_at FROM (
    SELECT {key.replace('full_date', 'd_sale_date')} AS k, {sel},
      min(seq) OVER (PARTITION BY {key.replace('full_date', 'd_sale_date')}) AS first_seq,
      row_number() OVER (PARTITION BY {key.replace('full_date', 'd_sale_date')} ORDER BY seq DESC) AS rn
    FROM keyed) WHERE rn = 1
)"""


def _star(staged: str) -> str:
    return staged + _dim("dim_customer", "customer_email", "customer_id", {
    "first_name": "customer_first_name", "last_name": "customer_last_name",
    "age": "t_customer_age", "country": "customer_country",
    "postal_code": "customer_postal_code", "pet_type": "customer_pet_type",
    "pet_name": "customer_pet_name", "pet_breed": "customer_pet_breed",
    "pet_category": "pet_category"}) + _dim("dim_seller", "seller_email", "seller_id", {
    "first_name": "seller_first_name", "last_name": "seller_last_name",
    "country": "seller_country", "postal_code": "seller_postal_code"}) + _dim(
    "dim_store", "store_key", "store_id", {
    "store_name": "store_name", "location": "store_location", "city": "store_city",
    "state": "store_state", "country": "store_country", "phone": "store_phone",
    "email": "store_email"}) + _dim("dim_supplier", "supplier_key", "supplier_id", {
    "supplier_name": "supplier_name", "contact_name": "supplier_contact",
    "email": "supplier_email", "phone": "supplier_phone", "address": "supplier_address",
    "city": "supplier_city", "country": "supplier_country"}) + _dim(
    "dim_product", "product_key", "product_id", {
    "product_name": "product_name", "category": "product_category",
    "price": "t_product_price", "quantity": "t_product_quantity",
    "weight": "t_product_weight", "color": "product_color", "size": "product_size",
    "brand": "product_brand", "material": "product_material",
    "description": "product_description", "rating": "t_product_rating",
    "reviews": "t_product_reviews", "release_date": "d_release_date",
    "expiry_date": "d_expiry_date", "supplier_id": "supplier_id"}) + _dim(
    "dim_date", "full_date", "date_id", {
    "day_num": "CAST(day(d_sale_date) AS INTEGER)", "month_num": "CAST(month(d_sale_date) AS INTEGER)",
    "year_num": "CAST(year(d_sale_date) AS INTEGER)", "quarter_num": "CAST(quarter(d_sale_date) AS INTEGER)",
    "day_of_week_num": "CAST(isodow(d_sale_date) AS INTEGER)"}) + """, firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY seq) AS rn FROM keyed
  ) WHERE rn = 1
), fact_sales AS (
  SELECT f.seq AS fact_id, f.event_id, f.source_file, f.t_id AS source_row_id,
    c.customer_id, s.seller_id, st.store_id, p.product_id, f.supplier_id,
    d.date_id AS sale_date_id, f.t_sale_quantity AS sale_quantity,
    f.t_sale_total_price AS sale_total_price, TIMESTAMP '2024-03-20 00:00:00' AS created_at
  FROM firsts f
  JOIN dim_customer c ON c.customer_email = f.customer_email
  JOIN dim_seller s ON s.seller_email = f.seller_email
  JOIN dim_store st ON st.store_key = f.store_key
  JOIN dim_product p ON p.product_key = f.product_key
  JOIN dim_date d ON d.full_date = f.d_sale_date
)
"""


STAR_CTES = _star(STAGED_CTES)




def _kv(table: str, key: str, id_col: str) -> str:
    return f"SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS natural_key, {id_col} AS id FROM {table}"


_FWD = """, fd AS (
  SELECT f.*, d.full_date, d.year_num, d.quarter_num FROM fact_sales f JOIN dim_date d ON d.date_id = f.sale_date_id
)
"""
_REV = "CAST(sum(sale_total_price) AS DECIMAL(22,2))"
_QTY = "CAST(sum(sale_quantity) AS BIGINT)"
_TABLE_ROWS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS n FROM {t}" for t in
    ["dim_customer", "dim_seller", "dim_store", "dim_supplier", "dim_product", "dim_date", "fact_sales"])
_KEYS = [("dim_customer", "customer_id", "customer_email"), ("dim_seller", "seller_id", "seller_email"),
         ("dim_store", "store_id", "store_key"), ("dim_supplier", "supplier_id", "supplier_key"),
         ("dim_product", "product_id", "product_key"), ("dim_date", "date_id", "full_date"),
         ("fact_sales", "fact_id", "event_id")]
_UNIQUE = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS key_column, "
    f"(SELECT count(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)) AS duplicate_values, "
    f"(SELECT count(*) FROM {t} WHERE {c} IS NULL) AS null_rows"
    for t, i, k in _KEYS for c in (i, k))
_REFS = [("fact_sales", "customer_id", "dim_customer", "customer_id"),
         ("fact_sales", "seller_id", "dim_seller", "seller_id"),
         ("fact_sales", "store_id", "dim_store", "store_id"),
         ("fact_sales", "product_id", "dim_product", "product_id"),
         ("fact_sales", "supplier_id", "dim_supplier", "supplier_id"),
         ("fact_sales", "sale_date_id", "dim_date", "date_id"),
         ("dim_product", "supplier_id", "dim_supplier", "supplier_id")]
_FK = " UNION ALL ".join(
    f"SELECT '{c}.{fk}' AS child, '{p}.{pk}' AS parent, "
    f"(SELECT count(*) FROM {c} WHERE {fk} IS NOT NULL) AS checked, "
    f"(SELECT count(*) FROM {c} x WHERE {fk} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pk} = x.{fk})) AS missing"
    for c, fk, p, pk in _REFS)
_CELLS = " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS cell FROM loadable" for c in SALE_COLUMNS)
_EXPECTED = "[" + ", ".join(_quote(c) for c in SALE_COLUMNS) + "]"
_BAD = " UNION ALL ".join(
    [f"SELECT '{c}' AS column_name, {c} AS bad_value, seq FROM staged WHERE {c} IS NOT NULL AND d_{n} IS NULL"
     for c, n in [("sale_date", "sale_date"), ("product_release_date", "release_date"),
                  ("product_expiry_date", "expiry_date")]]
    + [f"SELECT '{c}' AS column_name, {c} AS bad_value, seq FROM staged WHERE {c} IS NOT NULL AND t_{c} IS NULL"
       for c in ["id", *INT_FIELDS, *DECIMAL_FIELDS]])

ORACLE: dict[str, str] = {
    "csv_multi_file_scan": STAGED_CTES + "SELECT seq, source_file, line_no, "
    + ", ".join(SALE_COLUMNS) + " FROM loadable",
    "missing_value_normalize": STAGED_CTES + "SELECT seq, " + ", ".join(SALE_COLUMNS) + " FROM cleaned",
    "event_lineage_stamp": STAGED_CTES + "SELECT seq, source_file, id, event_id FROM typed",
    "type_conform": STAGED_CTES + "SELECT seq, t_id AS source_row_id, t_customer_age AS customer_age, "
    "t_product_quantity AS product_quantity, t_product_reviews AS product_reviews, "
    "t_sale_quantity AS sale_quantity, t_product_price AS product_price, t_product_weight AS product_weight, "
    "t_sale_total_price AS sale_total_price, t_product_rating AS product_rating FROM typed",
    "record_validate": STAGED_CTES + "SELECT seq, event_id, is_valid, reject_reason FROM judged",
    "date_columns_parse": STAGED_CTES + "SELECT seq, d_sale_date AS sale_date, d_release_date AS release_date, "
    "d_expiry_date AS expiry_date, sale_date IS NOT NULL AND d_sale_date IS NULL AS bad_sale_date, "
    "product_release_date IS NOT NULL AND d_release_date IS NULL AS bad_release_date, "
    "product_expiry_date IS NOT NULL AND d_expiry_date IS NULL AS bad_expiry_date FROM typed",
    "key_columns_normalize": STAGED_CTES + "SELECT seq, " + ", ".join(
        f"{_norm(c)} AS {c}" for c in [*STORE_KEY_FIELDS, *SUPPLIER_KEY_FIELDS, *PRODUCT_KEY_FIELDS]) + " FROM cleaned",
    "hash_business_key": STAGED_CTES + "SELECT seq, store_key, supplier_key FROM typed",
    "calendar_attributes": STAGED_CTES + "SELECT DISTINCT d_sale_date AS full_date, "
    "CAST(day(d_sale_date) AS INTEGER) AS day_num, CAST(month(d_sale_date) AS INTEGER) AS month_num, "
    "CAST(year(d_sale_date) AS INTEGER) AS year_num, CAST(quarter(d_sale_date) AS INTEGER) AS quarter_num, "
    "CAST(isodow(d_sale_date) AS INTEGER) AS day_of_week_num FROM typed WHERE d_sale_date IS NOT NULL",
    "csv_star_load": STAR_CTES + "SELECT * FROM fact_sales",
    "replay_idempotent_load": STAR_CTES + "SELECT * FROM fact_sales",
    "sales_wide_mart": STAR_CTES + "SELECT fact_id, event_id, full_date AS sale_date, year_num, quarter_num, month_num, "
    "day_of_week_num, customer_id, customer_email, c.age AS customer_age, c.country AS customer_country, pet_type, "
    "pet_category, seller_id, seller_email, s.country AS seller_country, store_id, store_name, st.city AS store_city, "
    "st.country AS store_country, f.supplier_id, supplier_name, su.country AS supplier_country, product_id, product_name, "
    "p.category AS product_category, p.brand AS product_brand, p.price AS product_price, p.rating AS product_rating, "
    "sale_quantity, sale_total_price FROM fact_sales f JOIN dim_date d ON date_id = sale_date_id "
    "JOIN dim_customer c USING (customer_id) JOIN dim_seller s USING (seller_id) JOIN dim_store st USING (store_id) "
    "JOIN dim_supplier su ON su.supplier_id = f.supplier_id JOIN dim_product p USING (product_id)",
    "dim_customer_upsert": STAR_CTES + "SELECT * FROM dim_customer",
    "dim_seller_upsert": STAR_CTES + "SELECT * FROM dim_seller",
    "dim_store_upsert": STAR_CTES + "SELECT * FROM dim_store",
    "dim_supplier_upsert": STAR_CTES + "SELECT * FROM dim_supplier",
    "dim_product_upsert": STAR_CTES + "SELECT * FROM dim_product",
    "dim_date_upsert": STAR_CTES + "SELECT * FROM dim_date",
    "fact_sales_insert": STAR_CTES + "SELECT fact_id, event_id, source_file, source_row_id, sale_quantity, "
    "sale_total_price FROM fact_sales",
    "surrogate_key_assign": STAR_CTES + " UNION ALL ".join(_kv(t, k, i) for t, i, k in _KEYS),
    "fact_key_resolve": STAR_CTES + "SELECT k.seq, k.event_id, c.customer_id, s.seller_id, st.store_id, "
    "p.product_id, k.supplier_id, d.date_id AS sale_date_id FROM keyed k "
    "JOIN dim_customer c ON c.customer_email = k.customer_email JOIN dim_seller s ON s.seller_email = k.seller_email "
    "JOIN dim_store st ON st.store_key = k.store_key JOIN dim_product p ON p.product_key = k.product_key "
    "JOIN dim_date d ON d.full_date = k.d_sale_date",
    "product_supplier_link": STAR_CTES + "SELECT seq, supplier_key, supplier_id, product_key FROM keyed",
    "bad_record_quarantine": STAGED_CTES + "SELECT seq, source_file, line_no, event_id, reject_reason AS reason "
    "FROM judged WHERE NOT is_valid",
    "all_or_nothing_load": STAGED_CTES + "SELECT seq, source_file, line_no FROM judged WHERE NOT is_valid",
    "star_table_counts": STAR_CTES + "SELECT (SELECT count(*) FROM dim_customer) AS customer_count, "
    "(SELECT count(*) FROM dim_seller) AS seller_count, (SELECT count(*) FROM dim_store) AS store_count, "
    "(SELECT count(*) FROM dim_supplier) AS supplier_count, (SELECT count(*) FROM dim_product) AS product_count, "
    "(SELECT count(*) FROM dim_date) AS date_count, (SELECT count(*) FROM fact_sales) AS fact_count",
    "rows_loaded_by_file": STAR_CTES + "SELECT source_file, count(*) AS rows_loaded FROM fact_sales GROUP BY 1",
    "load_report_ordered": STAR_CTES + "SELECT source_file, count(*) AS rows_loaded FROM fact_sales GROUP BY 1 "
    "ORDER BY source_file NULLS LAST",
    "rows_sent_by_file": STAGED_CTES + "SELECT source_file, count(*) AS rows_sent FROM loadable GROUP BY ROLLUP (source_file)",
    "unique_key_check": STAR_CTES + _UNIQUE,
    "foreign_key_check": STAR_CTES + _FK,
    "post_load_checks": STAR_CTES + ", counts AS (" + _TABLE_ROWS + "), uniq AS (" + _UNIQUE + "), fk AS ("
    + _FK + ") SELECT 'count' AS \"check\", table_name AS subject, n AS value FROM counts "
    "UNION ALL SELECT 'rows_loaded', source_file, count(*) FROM fact_sales GROUP BY source_file "
    "UNION ALL SELECT 'duplicate_key', table_name, CAST(sum(duplicate_values) AS BIGINT) FROM uniq GROUP BY table_name "
    "UNION ALL SELECT 'dangling_reference', child, missing FROM fk",
    "sent_vs_loaded_by_file": STAGED_CTES + "SELECT source_file, count(*) AS rows_sent, "
    "count(*) FILTER (WHERE NOT is_valid) AS rows_invalid, count(DISTINCT event_id) FILTER (WHERE is_valid) AS events_loaded, "
    "count(*) - count(*) FILTER (WHERE NOT is_valid) - count(DISTINCT event_id) FILTER (WHERE is_valid) AS rows_repeated "
    "FROM judged GROUP BY source_file",
    "duplicate_event_report": STAGED_CTES + "SELECT event_id, count(*) AS rows, min(seq) AS first_seq, "
    "max(seq) AS last_seq, count(DISTINCT (" + ", ".join(SALE_COLUMNS) + ")) = 1 AS identical "
    "FROM valid GROUP BY event_id HAVING count(*) >= 2",
    "file_header_conformance": "WITH h AS (SELECT file_name, string_split(regexp_replace(header_line, '^' || chr(65279), ''), ',') AS h "
    "FROM source_files) SELECT file_name, starts_with(file_name, 'MOCK_DATA (') AND ends_with(file_name, '.csv') AS matches_glob, "
    f"list_sort(list_distinct(list_filter({_EXPECTED}, lambda x: NOT list_contains(h, x)))) AS missing_columns, "
    f"list_sort(list_distinct(list_filter(h, lambda x: NOT list_contains({_EXPECTED}, x)))) AS extra_columns, "
    f"list_filter(h, lambda x: list_contains({_EXPECTED}, x)) <> list_filter({_EXPECTED}, lambda x: list_contains(h, x)) AS reordered FROM h",
    "landing_file_inventory": "SELECT f.file_name, f.landed_at, CAST(row_number() OVER (ORDER BY f.landed_at, f.file_name) AS INTEGER) "
    "AS landing_rank, coalesce(r.n, 0) AS rows, starts_with(f.file_name, 'MOCK_DATA (') AND ends_with(f.file_name, '.csv') AS loadable "
    "FROM source_files f LEFT JOIN (SELECT source_file, count(*) AS n FROM sale_rows GROUP BY 1) r ON r.source_file = f.file_name",
    "missing_value_profile": STAGED_CTES + ", cells AS (" + _CELLS + ") SELECT column_name, cell AS token, count(*) AS cells "
    f"FROM cells WHERE cell IS NULL OR cell IN ({_TOKENS}) GROUP BY column_name, cell",
    "unparseable_value_profile": STAGED_CTES + ", bad AS (" + _BAD + ") SELECT column_name, bad_value, count(*) AS cells, "
    "min(seq) AS first_seq FROM bad GROUP BY column_name, bad_value",
    "email_variant_groups": STAGED_CTES + f", e AS (SELECT lower(trim(customer_email, {_WS})) AS normalized_email, "
    "customer_email FROM valid) SELECT normalized_email, list_sort(list(DISTINCT customer_email)) AS variants, count(*) AS rows "
    "FROM e GROUP BY normalized_email HAVING count(DISTINCT customer_email) >= 2",
    "business_key_collisions": STAGED_CTES + " SELECT 'store' AS key_kind, store_key AS business_key, "
    "count(DISTINCT (" + ", ".join(f"coalesce({c}, chr(0))" for c in STORE_KEY_FIELDS) + ")) AS raw_tuples, count(*) AS rows "
    "FROM valid GROUP BY store_key HAVING raw_tuples >= 2 UNION ALL SELECT 'supplier', supplier_key, "
    "count(DISTINCT (" + ", ".join(f"coalesce({c}, chr(0))" for c in SUPPLIER_KEY_FIELDS) + ")), count(*) "
    "FROM valid GROUP BY supplier_key HAVING count(DISTINCT (" + ", ".join(
        f"coalesce({c}, chr(0))" for c in SUPPLIER_KEY_FIELDS) + ")) >= 2",
    "product_price_drift": STAR_CTES + "SELECT product_key, count(*) AS rows, count(DISTINCT t_product_price) AS distinct_prices, "
    "arg_min(t_product_price, seq) FILTER (WHERE t_product_price IS NOT NULL) AS first_price, "
    "(SELECT t_product_price FROM keyed k2 WHERE k2.product_key = k.product_key ORDER BY seq DESC LIMIT 1) AS last_price "
    "FROM keyed k GROUP BY product_key HAVING count(DISTINCT t_product_price) >= 2",
    "daily_sales_totals": STAR_CTES + _FWD + f"SELECT full_date AS sale_date, count(*) AS facts, {_QTY} AS quantity, "
    f"{_REV} AS revenue FROM fd GROUP BY full_date",
    "monthly_store_revenue": STAR_CTES + _FWD + f"SELECT fd.store_id, s.store_name, CAST(date_trunc('month', full_date) AS DATE) AS month, "
    f"count(*) AS facts, {_REV} AS revenue FROM fd JOIN dim_store s ON s.store_id = fd.store_id GROUP BY ALL",
    "category_revenue_by_quarter": STAR_CTES + _FWD + f"SELECT p.category, year_num, quarter_num, count(*) AS facts, "
    f"{_QTY} AS quantity, {_REV} AS revenue FROM fd JOIN dim_product p ON p.product_id = fd.product_id GROUP BY ALL",
    "top_sellers_by_revenue": STAR_CTES + ", per AS (SELECT f.seller_id, s.seller_email, count(*) AS facts, "
    f"coalesce({_REV}, 0) AS revenue FROM fact_sales f JOIN dim_seller s ON s.seller_id = f.seller_id GROUP BY ALL) "
    "SELECT CAST(row_number() OVER (ORDER BY revenue DESC, seller_email) AS INTEGER) AS rank, seller_id, seller_email, "
    "facts, CAST(revenue AS DECIMAL(22,2)) AS revenue FROM per ORDER BY revenue DESC, seller_email LIMIT 10",
    "top_products_by_quantity": STAR_CTES + ", per AS (SELECT f.product_id, p.product_name, "
    f"coalesce({_QTY}, 0) AS quantity, count(*) AS facts FROM fact_sales f JOIN dim_product p ON p.product_id = f.product_id "
    "GROUP BY ALL) SELECT CAST(row_number() OVER (ORDER BY quantity DESC, product_id) AS INTEGER) AS rank, product_id, "
    "product_name, quantity, facts FROM per ORDER BY quantity DESC, product_id LIMIT 20",
    "customer_lifetime_totals": STAR_CTES + _FWD + "SELECT customer_id, min(full_date) AS first_sale_date, "
    f"max(full_date) AS last_sale_date, count(*) AS facts, {_QTY} AS quantity, {_REV} AS revenue, "
    "count(DISTINCT product_id) AS distinct_products FROM fd GROUP BY customer_id",
    "customer_monthly_cohorts": STAR_CTES + _FWD + ", cm AS (SELECT DISTINCT customer_id, "
    "CAST(date_trunc('month', full_date) AS DATE) AS month FROM fd), c AS (SELECT *, min(month) OVER "
    "(PARTITION BY customer_id) AS cohort_month FROM cm) SELECT cohort_month, "
    "CAST(date_diff('month', cohort_month, month) AS INTEGER) AS month_offset, "
    "(SELECT count(DISTINCT customer_id) FROM c c2 WHERE c2.cohort_month = c.cohort_month) AS cohort_size, "
    "count(*) AS active_customers FROM c GROUP BY cohort_month, month",
    "monthly_new_vs_returning_customers": STAR_CTES + _FWD + ", cm AS (SELECT DISTINCT customer_id, "
    "CAST(date_trunc('month', full_date) AS DATE) AS month FROM fd), c AS (SELECT *, min(month) OVER "
    "(PARTITION BY customer_id) AS first_month FROM cm) SELECT month, count(*) AS buyers, "
    "count(*) FILTER (WHERE month = first_month) AS new_buyers, count(*) FILTER (WHERE month <> first_month) "
    "AS returning_buyers FROM c GROUP BY month",
    "store_rolling_7day_revenue": STAR_CTES + _FWD + f", daily AS (SELECT store_id, full_date AS sale_date, {_REV} AS revenue_day "
    "FROM fd GROUP BY ALL) SELECT store_id, sale_date, revenue_day, CAST(sum(revenue_day) OVER (PARTITION BY store_id "
    "ORDER BY sale_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS revenue_7d FROM daily",
    "seller_revenue_share": STAR_CTES + f", per AS (SELECT f.seller_id, s.seller_email, coalesce({_REV}, 0) AS revenue "
    "FROM fact_sales f JOIN dim_seller s ON s.seller_id = f.seller_id GROUP BY ALL) SELECT seller_id, seller_email, "
    "CAST(revenue AS DECIMAL(22,2)) AS revenue, CAST(revenue AS DOUBLE) / (SELECT CAST(sum(revenue) AS DOUBLE) FROM per) "
    "AS share FROM per",
    "country_cross_sales": STAR_CTES + "SELECT c.country AS customer_country, s.country AS store_country, count(*) AS facts, "
    f"{_REV} AS revenue FROM fact_sales f JOIN dim_customer c ON c.customer_id = f.customer_id "
    "JOIN dim_store s ON s.store_id = f.store_id GROUP BY ALL",
    "supplier_product_counts": STAR_CTES + "SELECT s.supplier_id, s.supplier_name, "
    "(SELECT count(*) FROM dim_product p WHERE p.supplier_id = s.supplier_id) AS products, "
    "(SELECT count(*) FROM fact_sales f WHERE f.supplier_id = s.supplier_id) AS facts, "
    f"(SELECT {_REV} FROM fact_sales f WHERE f.supplier_id = s.supplier_id) AS revenue FROM dim_supplier s",
    "product_date_anomalies": STAR_CTES + "SELECT product_id, product_key, product_name, release_date, expiry_date, "
    "CAST(release_date - expiry_date AS INTEGER) AS days FROM dim_product WHERE expiry_date < release_date",
    "pet_type_category_sales": STAR_CTES + "SELECT c.pet_type, p.category, count(*) AS facts, "
    f"count(DISTINCT f.customer_id) AS customers, {_QTY} AS quantity, {_REV} AS revenue FROM fact_sales f "
    "JOIN dim_customer c ON c.customer_id = f.customer_id JOIN dim_product p ON p.product_id = f.product_id GROUP BY ALL",
}


def oracle_queries() -> dict[str, str]:
    """Reference SQL by job name."""
    return dict(ORACLE)


# -- the sale-event topic ---------------------------------------------------------
_MSG_FIELDS = ",\n  ".join(
    f"CASE WHEN ok THEN json_extract_string(value, '$.\"{c}\"') END AS {c}"
    for c in [*SALE_COLUMNS, "_source_file", "_event_id"])
_MSG_TYPED = _TYPED
_MSG_REASON = ("CASE WHEN NOT ok THEN 'undecodable message' ELSE NULLIF(concat_ws('; ', "
               "CASE WHEN event_id IS NULL THEN '_event_id missing' END, "
               + ", ".join(f"CASE WHEN {cond} THEN {_quote(msg)} END" for msg, cond in _RULES) + "), '') END")

MESSAGE_CTES = f"""
WITH decoded AS (
  SELECT msg_offset + 1 AS seq, msg_offset, topic_partition, received_at, value,
    coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS ok
  FROM sale_messages
), fields AS (
  SELECT seq, msg_offset, topic_partition, received_at, value, ok,
  {_MSG_FIELDS}
  FROM decoded
), mtyped AS (
  SELECT *, _source_file AS source_file, _event_id AS event_id,
  {_MSG_TYPED},
  {_hash(STORE_KEY_FIELDS)} AS store_key,
  {_hash(SUPPLIER_KEY_FIELDS)} AS supplier_key
  FROM fields
), mjudged AS (
  SELECT *, {_MSG_REASON} AS reject_reason FROM mtyped
), mvalid AS (
  SELECT * FROM mjudged WHERE reject_reason IS NULL
), mfirst AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY seq) AS rn FROM mvalid) WHERE rn = 1
)
"""

_INCREMENTAL_LOADABLE = f"""
WITH manifest AS (
  SELECT file_name, CAST(landed_at AS DATE) AS landing_day FROM source_files
), loadable AS (
  SELECT row_number() OVER (ORDER BY m.landing_day NULLS LAST, r.source_file, r.line_no) AS seq, r.*
  FROM sale_rows r LEFT JOIN manifest m ON m.file_name = r.source_file
  WHERE starts_with(r.source_file, 'MOCK_DATA (') AND ends_with(r.source_file, '.csv')
)"""

_CUSTOMER_ATTRS = ("customer_first_name AS first_name, customer_last_name AS last_name, t_customer_age AS age, "
                   "customer_country AS country, customer_postal_code AS postal_code, customer_pet_type AS pet_type, "
                   "customer_pet_name AS pet_name, customer_pet_breed AS pet_breed, pet_category")
_CUSTOMER_NAMES = "first_name, last_name, age, country, postal_code, pet_type, pet_name, pet_breed, pet_category"

_HALF = """, files AS (
  SELECT source_file, row_number() OVER (ORDER BY source_file) AS i, count(*) OVER () AS n
  FROM (SELECT DISTINCT source_file FROM loadable)
), tagged AS (
  SELECT k.*, f.i <= ceil(f.n / 2) AS first_half FROM keyed k JOIN files f USING (source_file)
)"""
_T1, _T2 = "TIMESTAMP '2024-03-20 00:00:00'", "TIMESTAMP '2024-03-21 00:00:00'"


def _audit(table: str, key: str) -> str:
    return (f"SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS natural_key, "
            f"CASE WHEN bool_or(first_half) THEN {_T1} ELSE {_T2} END AS created_at FROM tagged GROUP BY {key}")


ORACLE.update({
    "event_stream_source": "SELECT msg_offset, topic_partition, received_at, value FROM sale_messages",
    "message_redelivery_report": MESSAGE_CTES + "SELECT min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, "
    "count(*) AS copies, any_value(_event_id) AS event_id FROM fields WHERE value IS NOT NULL GROUP BY value "
    "HAVING count(*) >= 2",
    "stream_receive_minute_counts": MESSAGE_CTES + "SELECT topic_partition, date_trunc('minute', received_at) AS window_start, "
    "date_trunc('minute', received_at) + INTERVAL 1 MINUTE AS window_end, count(*) AS messages, "
    "count(*) FILTER (WHERE NOT ok) AS bad FROM decoded GROUP BY ALL",
    "stream_late_message_report": "SELECT msg_offset, topic_partition, received_at, high_water, "
    "(epoch_us(high_water) - epoch_us(received_at)) / 1e6 AS lateness_seconds FROM (SELECT *, max(received_at) OVER "
    "(PARTITION BY topic_partition ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water "
    "FROM sale_messages) WHERE (epoch_us(high_water) - epoch_us(received_at)) / 1e6 > 60",
    "customer_change_history": STAGED_CTES + f""", attrs AS (
  SELECT customer_email, seq, {_CUSTOMER_ATTRS} FROM valid
), marked AS (
  SELECT *, lag(struct_pack({_CUSTOMER_NAMES})) OVER (PARTITION BY customer_email ORDER BY seq) AS prev FROM attrs
), starts AS (
  SELECT * FROM marked WHERE prev IS NULL OR prev IS DISTINCT FROM struct_pack({_CUSTOMER_NAMES})
)
SELECT customer_email, CAST(row_number() OVER w AS INTEGER) AS version, seq AS from_seq, lead(seq) OVER w AS to_seq,
  lead(seq) OVER w IS NULL AS is_current, {_CUSTOMER_NAMES}
FROM starts WINDOW w AS (PARTITION BY customer_email ORDER BY seq)""",
    "incremental_landing_load": _staged(_INCREMENTAL_LOADABLE) + f""", days AS (
  SELECT k.customer_email, min(m.landing_day) AS first_day, bool_or(m.landing_day IS NULL) AS any_unlisted
  FROM keyed k LEFT JOIN manifest m ON m.file_name = k.source_file GROUP BY k.customer_email
), cust AS (
  SELECT customer_email, min(seq) OVER (PARTITION BY customer_email) AS customer_id,
    row_number() OVER (PARTITION BY customer_email ORDER BY seq DESC) AS rn, {_CUSTOMER_ATTRS} FROM keyed
)
SELECT c.customer_id, c.customer_email, {', '.join('c.' + n.strip() for n in _CUSTOMER_NAMES.split(','))},
  CASE WHEN d.first_day IS NULL THEN {_T1} ELSE CAST(d.first_day + INTERVAL 1 DAY AS TIMESTAMP) END AS created_at
FROM cust c JOIN days d USING (customer_email) WHERE c.rn = 1""",
    "created_at_audit": STAR_CTES + _HALF + " UNION ALL ".join([
        _audit("dim_customer", "customer_email"), _audit("dim_seller", "seller_email"),
        _audit("dim_store", "store_key"), _audit("dim_supplier", "supplier_key"),
        _audit("dim_product", "product_key"), _audit("dim_date", "d_sale_date"),
        _audit("fact_sales", "event_id")]),
})

# The star loaded from the topic (created_at is the micro-batch time, so
# comparisons leave it out).
STREAM_STAR_CTES = _star(MESSAGE_CTES.rstrip() + f""", valid AS (
  SELECT * FROM mvalid
), keyed AS (
  SELECT *, {_hash([*PRODUCT_KEY_FIELDS, 'CAST(supplier_id AS VARCHAR)'])} AS product_key
  FROM (SELECT *, min(seq) OVER (PARTITION BY supplier_key) AS supplier_id FROM valid)
)""")

# The same for a topic whose messages carry their own seq.
NUMBERED_STAR_CTES = STREAM_STAR_CTES.replace("msg_offset + 1 AS seq", "seq").replace(
    "FROM sale_messages", "FROM (SELECT DISTINCT * FROM sale_topic_messages)")

# The same for a topic that continues the star of the landed rows.
CONTINUED_STAR_CTES = STREAM_STAR_CTES.replace(
    "WITH decoded AS", STAGED_CTES.split(", valid AS (")[0] + ", decoded AS", 1).replace(
    "msg_offset + 1 AS seq", "(SELECT max(seq) FROM loadable) + msg_offset + 1 AS seq").replace(
    "SELECT * FROM mvalid\n), keyed", "SELECT * FROM judged WHERE is_valid UNION ALL BY NAME SELECT * FROM mvalid\n), keyed")

ORACLE.update({
    "products_bought_together": STAR_CTES + """, bought AS (
  SELECT DISTINCT customer_id, product_id FROM fact_sales
), buyers AS (
  SELECT product_id, count(*) AS n FROM bought GROUP BY 1
), pairs AS (
  SELECT a.product_id AS product_id_a, b.product_id AS product_id_b, count(*) AS customers_both
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
  GROUP BY ALL HAVING count(*) >= 5
)
SELECT product_id_a, product_id_b, customers_both, a.n AS customers_a, b.n AS customers_b,
  customers_both * (SELECT count(DISTINCT customer_id) FROM fact_sales) / (a.n * b.n) AS lift
FROM pairs JOIN buyers a ON a.product_id = product_id_a JOIN buyers b ON b.product_id = product_id_b""",
    "landed_file_withdrawal": STAR_CTES + f""", gone AS (
  SELECT file_name FROM source_files WHERE {_GLOB.replace('source_file', 'file_name')}
  ORDER BY landed_at DESC, file_name DESC LIMIT 1
), others AS (
  SELECT customer_email, row_number() OVER (PARTITION BY customer_email ORDER BY seq DESC) AS rn, {_CUSTOMER_ATTRS}
  FROM keyed WHERE source_file <> (SELECT file_name FROM gone)
)
SELECT d.customer_id, o.* EXCLUDE (rn), d.created_at
FROM others o JOIN dim_customer d USING (customer_email) WHERE rn = 1""",
})
