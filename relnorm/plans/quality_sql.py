"""Reference SQL (DuckDB) for the data-quality checks."""

from __future__ import annotations

from relnorm.plans.current_sql import CURRENT_ROWS_CTE
from relnorm.plans.shop_sql import (
    ORDER_PRODUCTS_CTE,
    ORDERS_CTE,
    PAIRS_CTE,
    PRODUCTS_CTE,
    USERS_CTE,
    date_text,
    dimension,
    int_text,
    whole_number,
)


def once(table: str) -> str:
    """Rows of ``table`` with copies of a file line counted once."""
    return (f"(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
            f"(PARTITION BY src_file, line_no) AS rn FROM {table}) WHERE rn = 1)")


def reasons(*cases: str) -> str:
    return f"list_sort(list_distinct(list_filter([{', '.join(cases)}], lambda x: x IS NOT NULL)))"


def blank(x: str) -> str:
    return f"({x} IS NULL OR trim({x}, ' ') = '')"


VALIDATE_POINT_ROWS_SQL = f"""
WITH p AS (SELECT line_no, trim(postal_code, ' ') AS pc, trim(city, ' ') AS city,
                  trim(street, ' ') AS street, trim(house, ' ') AS house FROM point_rows),
f AS (SELECT pc, city, street, house, min(line_no) AS first FROM p GROUP BY ALL),
r AS (SELECT p.line_no, {reasons(
    "CASE WHEN p.pc IS NULL OR NOT regexp_full_match(p.pc, '[0-9]{6}') THEN 'bad_postal_code' END",
    f"CASE WHEN {blank('p.city')} THEN 'no_city' END",
    f"CASE WHEN {blank('p.street')} THEN 'no_street' END",
    f"CASE WHEN {blank('p.house')} THEN 'no_house' END",
    "CASE WHEN p.line_no > f.first THEN 'duplicate_address' END")} AS reasons
  FROM p JOIN f ON p.pc IS NOT DISTINCT FROM f.pc AND p.city IS NOT DISTINCT FROM f.city
   AND p.street IS NOT DISTINCT FROM f.street AND p.house IS NOT DISTINCT FROM f.house)
SELECT line_no, reasons FROM r WHERE len(reasons) > 0"""

VALIDATE_ORDER_ROWS_SQL = f"""
WITH v AS (
  SELECT src_file, line_no, order_id, {whole_number('order_id')} AS whole_id, status,
         {date_text('order_date')} AS od, {date_text('delivery_date')} AS dd,
         {whole_number('pickup_point')} AS whole_point, {int_text('pickup_point', 'BIGINT')} AS pp,
         client_name, items
  FROM {once('order_rows')}),
r AS (SELECT src_file, line_no, order_id, {reasons(
    "CASE WHEN NOT whole_id THEN 'bad_order_id' END",
    f"CASE WHEN {blank('status')} THEN 'no_status' END",
    "CASE WHEN od IS NULL THEN 'bad_order_date' END",
    "CASE WHEN dd IS NULL THEN 'bad_delivery_date' END",
    "CASE WHEN dd < od THEN 'delivery_before_order' END",
    "CASE WHEN NOT whole_point THEN 'bad_pickup_point' END",
    "CASE WHEN whole_point AND coalesce(pp NOT IN (SELECT line_no FROM point_rows), true) "
    "THEN 'unknown_pickup_point' END",
    f"CASE WHEN {blank('client_name')} THEN 'no_client' END",
    "CASE WHEN items IS NULL THEN 'no_items' END")} AS reasons FROM v)
SELECT * FROM r WHERE len(reasons) > 0"""

_DEGROUPED = "replace(replace(price, ' ', ''), chr(160), '')"

VALIDATE_PRODUCT_ROWS_SQL = f"""
WITH r AS (SELECT src_file, line_no, article, {reasons(
    f"CASE WHEN {blank('article')} THEN 'no_article' END",
    f"CASE WHEN price IS NULL OR NOT regexp_full_match({_DEGROUPED}, '[+-]?[0-9]+(\\.[0-9]+)?') "
    "THEN 'bad_price' END",
    f"CASE WHEN discount IS NOT NULL AND {int_text('discount')} IS NULL THEN 'bad_discount' END",
    f"CASE WHEN stock IS NOT NULL AND {int_text('stock')} IS NULL THEN 'bad_stock' END",
    "CASE WHEN category IS NULL THEN 'no_category' END",
    "CASE WHEN manufacturer IS NULL THEN 'no_manufacturer' END",
    "CASE WHEN supplier IS NULL THEN 'no_supplier' END")} AS reasons
  FROM {once('product_rows')})
SELECT * FROM r WHERE len(reasons) > 0"""

VALIDATE_USER_ROWS_SQL = f"""
WITH r AS (SELECT src_file, line_no, login, {reasons(
    "CASE WHEN role IS NULL OR trim(role, ' ') NOT IN ('Administrator', 'Manager', 'Client') "
    "THEN 'unknown_role' END",
    f"CASE WHEN {blank('login')} THEN 'no_login' END",
    f"CASE WHEN {blank('full_name')} THEN 'no_name' END")} AS reasons
  FROM {once('user_rows')})
SELECT * FROM r WHERE len(reasons) > 0"""


def _misses(word: str, col: str, table: str, names: str) -> str:
    return (f"SELECT '{word}' AS dimension, trim({col}, ' ') AS value, count(*) AS row_count "
            f"FROM {table} WHERE {col} IS NULL OR trim({col}, ' ') NOT IN ({names}) GROUP BY 2")


DIMENSION_LOOKUP_MISSES_SQL = "\nUNION ALL ".join([
    _misses("role", "role", "user_rows", "'Administrator', 'Manager', 'Client'"),
    _misses("status", "status", "order_rows", f"SELECT n FROM ({dimension('status', 'order_rows')})"),
    _misses("category", "category", "product_rows",
            f"SELECT n FROM ({dimension('category', 'product_rows')})"),
    _misses("manufacturer", "manufacturer", "product_rows",
            f"SELECT n FROM ({dimension('manufacturer', 'product_rows')})"),
    _misses("supplier", "supplier", "product_rows",
            f"SELECT n FROM ({dimension('supplier', 'product_rows')})"),
])

ORDER_LOAD_RECONCILIATION_SQL = f"""WITH {ORDERS_CTE},
k AS (SELECT full_name, count(*) AS k FROM users WHERE role_id = 3 GROUP BY full_name),
o AS (
  SELECT CASE WHEN {int_text('o.order_id', 'BIGINT')} IS NULL THEN 'dropped_bad_order_id'
              WHEN s.n IS NULL THEN 'dropped_no_status'
              WHEN coalesce(k.k, 0) = 0 THEN 'no_client'
              WHEN k.k = 1 THEN 'one_client' ELSE 'several_clients' END AS outcome,
         CASE WHEN {int_text('o.order_id', 'BIGINT')} IS NULL OR s.n IS NULL THEN 0
              WHEN coalesce(k.k, 0) = 0 THEN 1 ELSE k.k END AS out_rows
  FROM order_rows o LEFT JOIN statuses s ON trim(o.status, ' ') = s.n
  LEFT JOIN k ON trim(o.client_name, ' ') = k.full_name)
SELECT outcome, count(*) AS input_rows, CAST(sum(out_rows) AS BIGINT) AS output_rows
FROM o GROUP BY outcome"""

ORDER_LINE_REJECTS_SQL = f"""WITH {PRODUCTS_CTE}, {PAIRS_CTE},
r AS (
  SELECT 'unpaired_token' AS reason FROM toks WHERE len(t) % 2 = 1
  UNION ALL
  SELECT CASE WHEN quantity IS NULL THEN 'bad_quantity'
              WHEN article NOT IN (SELECT article FROM products WHERE article IS NOT NULL)
                THEN 'unknown_article' END
  FROM qpairs)
SELECT reason, count(*) AS entry_count FROM r WHERE reason IS NOT NULL GROUP BY reason"""

ORPHAN_ORDER_LINES_SQL = f"""WITH {ORDERS_CTE}, {ORDER_PRODUCTS_CTE}
SELECT order_id, count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM order_products WHERE order_id NOT IN (SELECT order_id FROM shop_orders)
GROUP BY order_id"""

INVALID_PICKUP_REFERENCES_SQL = f"""
SELECT trim(pickup_point, ' ') AS pickup_point, count(*) AS row_count FROM order_rows
WHERE {int_text('pickup_point', 'BIGINT')} IS NULL
   OR {int_text('pickup_point', 'BIGINT')} NOT IN (SELECT line_no FROM point_rows)
GROUP BY 1"""

AMBIGUOUS_CLIENT_NAMES_SQL = f"""WITH {USERS_CTE},
s AS (SELECT full_name, count(*) AS client_count FROM users WHERE role_id = 3
      GROUP BY full_name HAVING count(*) >= 2)
SELECT s.full_name, s.client_count,
       (SELECT count(*) FROM order_rows o WHERE trim(o.client_name, ' ') = s.full_name)
         AS order_rows_count
FROM s"""

DIMENSION_CASE_VARIANTS_SQL = """
WITH v AS (
  SELECT 'category' AS dimension, category AS raw FROM product_rows WHERE category IS NOT NULL
  UNION ALL SELECT 'manufacturer', manufacturer FROM product_rows WHERE manufacturer IS NOT NULL
  UNION ALL SELECT 'supplier', supplier FROM product_rows WHERE supplier IS NOT NULL
  UNION ALL SELECT 'status', status FROM order_rows WHERE status IS NOT NULL)
SELECT dimension, lower(trim(raw, ' ')) AS folded, list_sort(list_distinct(list(raw))) AS variants,
       count(*) AS row_count
FROM v GROUP BY 1, 2 HAVING count(DISTINCT raw) >= 2"""


def _copies(name: str) -> str:
    return (f"SELECT '{name}' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS total_rows, "
            f"count(*) FILTER (WHERE n >= 2) AS copy_groups, "
            f"CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows "
            f"FROM (SELECT count(*) AS n FROM {name} GROUP BY src_file, line_no)")


DUPLICATE_EXPORT_ROWS_SQL = "\nUNION ALL ".join(
    _copies(t) for t in ("product_rows", "user_rows", "order_rows"))

LATE_ORDER_EXPORTS_SQL = f"""
SELECT src_file, line_no, order_id, od AS order_date, days_late FROM (
  SELECT src_file, line_no, order_id, {date_text('order_date')} AS od,
         CAST(CAST(timezone('UTC', exported_at) AS DATE) - {date_text('order_date')} AS INTEGER)
           AS days_late
  FROM {once('order_rows')})
WHERE od IS NOT NULL AND days_late > 7"""

LOGIN_CONFLICTS_SQL = """
WITH u AS (SELECT trim(login, ' ') AS login, trim(full_name, ' ') AS n, trim(role, ' ') AS r
           FROM user_rows WHERE login IS NOT NULL),
c AS (SELECT login,
             count(DISTINCT n) + max(CASE WHEN n IS NULL THEN 1 ELSE 0 END) AS name_count,
             count(DISTINCT r) + max(CASE WHEN r IS NULL THEN 1 ELSE 0 END) AS role_count,
             count(*) AS row_count FROM u GROUP BY login)
SELECT login, CAST(name_count AS BIGINT) AS name_count, CAST(role_count AS BIGINT) AS role_count,
       row_count FROM c WHERE name_count >= 2 OR role_count >= 2"""

DUPLICATE_PICKUP_ADDRESSES_SQL = """
SELECT min(line_no) AS first_point_id, list_sort(list(line_no)) AS point_ids,
       pc AS postal_code, city, street, house
FROM (SELECT line_no, trim(postal_code, ' ') AS pc, trim(city, ' ') AS city,
             trim(street, ' ') AS street, trim(house, ' ') AS house FROM point_rows)
GROUP BY pc, city, street, house HAVING count(*) >= 2"""

RECEIVE_CODE_COLLISIONS_SQL = f"""WITH {CURRENT_ROWS_CTE},
o AS (SELECT oid, {int_text('pickup_point', 'BIGINT')} AS pid, trim(receive_code, ' ') AS code
      FROM cur WHERE trim(status, ' ') IN ('New', 'In delivery'))
SELECT pid AS pickup_point_id, code AS receive_code, count(*) AS order_count,
       list_sort(list(oid)) AS order_ids
FROM o WHERE pid IS NOT NULL AND code IS NOT NULL AND code <> ''
GROUP BY pid, code HAVING count(*) >= 2"""

_WS = ("[\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}"
       "\\x{202F}\\x{205F}\\x{3000}]")


def _norm(x: str) -> str:
    squeezed = f"regexp_replace(nfc_normalize({x}), '{_WS}+', ' ', 'g')"
    return f"regexp_replace({squeezed}, '^ | $', '', 'g')"


RESOLVE_CLIENTS_NORMALIZED_SQL = f"""WITH {USERS_CTE},
c AS (SELECT {_norm('full_name')} AS n, user_id FROM users WHERE role_id = 3),
o AS (SELECT DISTINCT src_file, line_no, {_norm('client_name')} AS n FROM order_rows)
SELECT o.src_file, o.line_no, c.user_id FROM o LEFT JOIN c ON o.n = c.n"""

CLIENT_NAME_COLLISIONS_SQL = f"""WITH {USERS_CTE},
c AS (SELECT {_norm('full_name')} AS normalized_name, full_name FROM users WHERE role_id = 3)
SELECT normalized_name, list_sort(list_distinct(list(full_name))) AS spellings,
       count(*) AS client_count
FROM c WHERE normalized_name IS NOT NULL
GROUP BY normalized_name HAVING count(DISTINCT full_name) >= 2"""
