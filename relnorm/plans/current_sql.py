"""Reference SQL (DuckDB) for the current-state, key and parsing jobs."""

from __future__ import annotations

from relnorm.plans.shop_sql import date_text, int_text, price_text

LATEST = "ORDER BY exported_at DESC, src_file DESC, line_no DESC"

CURRENT_ROWS_CTE = f"""cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, {int_text('order_id', 'BIGINT')} AS oid,
           row_number() OVER (PARTITION BY {int_text('order_id', 'BIGINT')} {LATEST}) AS rn
    FROM order_rows WHERE {int_text('order_id', 'BIGINT')} IS NOT NULL) WHERE rn = 1)"""

CURRENT_ORDERS_UPSERT_SQL = f"""WITH {CURRENT_ROWS_CTE}
SELECT oid AS order_id, src_file, line_no, exported_at, trim(status, ' ') AS status FROM cur"""

RESUMABLE_ORDER_LOAD_SQL = CURRENT_ORDERS_UPSERT_SQL

CURRENT_PRODUCTS_UPSERT_SQL = f"""
SELECT article, exported_at, price, stock FROM (
  SELECT trim(article, ' ') AS article, exported_at, {price_text('price')} AS price,
         {int_text('stock')} AS stock,
         row_number() OVER (PARTITION BY trim(article, ' ') {LATEST}) AS rn
  FROM product_rows WHERE article IS NOT NULL) WHERE rn = 1"""

CURRENT_USERS_UPSERT_SQL = f"""
SELECT login, exported_at, role, full_name FROM (
  SELECT trim(login, ' ') AS login, exported_at, trim(role, ' ') AS role,
         trim(full_name, ' ') AS full_name,
         row_number() OVER (PARTITION BY trim(login, ' ') {LATEST}) AS rn
  FROM user_rows WHERE login IS NOT NULL) WHERE rn = 1"""

DEDUPE_EXPORT_ROWS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY src_file, line_no) AS rn FROM order_rows)
WHERE rn = 1"""

DENSE_ORDER_ROW_KEYS_SQL = """
SELECT src_file, line_no, CAST(row_number() OVER (ORDER BY src_file, line_no) AS BIGINT) AS row_key
FROM (SELECT DISTINCT src_file, line_no FROM order_rows)"""

UNPACK_ORDER_PAIRS_SQL = f"""
WITH lines AS (SELECT DISTINCT src_file, line_no, items FROM order_rows WHERE items IS NOT NULL),
toks AS (SELECT src_file, line_no, string_split(items, ',') AS t FROM lines),
pairs AS (
  SELECT src_file, line_no, CAST(k AS INTEGER) AS pair_no,
         trim(substr(t[2 * k - 1], 1, 100), ' ') AS article,
         trim(substr(t[2 * k], 1, 100), ' ') AS quantity_text
  FROM (SELECT *, unnest(range(1, len(t) // 2 + 1)) AS k FROM toks))
SELECT src_file, line_no, pair_no, article, quantity_text,
       CASE WHEN quantity_text = '' THEN 0 ELSE {int_text('quantity_text')} END AS quantity
FROM pairs"""

PARSE_GROUPED_PRICES_SQL = f"""
SELECT price AS price_text, {price_text('price')} AS price
FROM (SELECT DISTINCT price FROM product_rows WHERE price IS NOT NULL)"""

PARSE_DAY_FIRST_DATES_SQL = f"""
SELECT d AS date_text, {date_text('d')} AS value FROM (
  SELECT order_date AS d FROM order_rows WHERE order_date IS NOT NULL
  UNION SELECT delivery_date FROM order_rows WHERE delivery_date IS NOT NULL)"""

EXTRACT_CATEGORY_IGNORE_CASE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY category_name) AS BIGINT) AS category_id, category_name,
       spellings
FROM (SELECT min(n) AS category_name, CAST(count(DISTINCT n) AS INTEGER) AS spellings
      FROM (SELECT trim(category, ' ') AS n FROM product_rows WHERE category IS NOT NULL)
      GROUP BY lower(n))"""

INCREMENTAL_CATEGORY_KEYS_SQL = """
SELECT category_name,
       CAST(row_number() OVER (ORDER BY first_seen, category_name) AS BIGINT) AS category_id,
       first_seen
FROM (SELECT trim(category, ' ') AS category_name,
             min(CAST(timezone('UTC', exported_at) AS DATE)) AS first_seen
      FROM product_rows WHERE category IS NOT NULL GROUP BY 1)"""

STREAM_CURRENT_ORDERS_SQL = CURRENT_ORDERS_UPSERT_SQL

STREAM_DAILY_STATUS_COUNTS_SQL = """
SELECT CAST(timezone('UTC', exported_at) AS DATE) AS day, trim(status, ' ') AS status,
       count(*) AS row_count
FROM (SELECT DISTINCT ON (src_file, line_no) * FROM order_rows)
GROUP BY 1, 2"""
