"""Reference SQL (DuckDB) for splitting, checking and ingesting raw export lines."""

from __future__ import annotations

from relnorm.plans.shop_sql import STATUSES_CTE, USERS_CTE, date_text, int_text

SPLIT_CTE = """cleaned AS (
  SELECT file_name, line_no,
         CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{FEFF}', '')
              ELSE regexp_replace(line, '\\r$', '') END AS l
  FROM export_lines),
split AS (
  SELECT file_name, line_no,
         list_transform(regexp_extract_all(';' || l, ';("[^"]*(?:""[^"]*)*"|[^;]*)', 1),
           lambda f: nullif(CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                 THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS fields
  FROM cleaned WHERE l <> ''),
headers AS (
  SELECT file_name, CAST(p AS INTEGER) AS position, fields[p] AS caption,
         replace(replace(trim(fields[p], ' '), ' ', '_'), '-', '_') AS column_name
  FROM (SELECT file_name, fields, unnest(range(1, len(fields) + 1)) AS p FROM split
        WHERE line_no = 1)),
report AS (
  SELECT d.file_name, d.line_no, split_part(d.file_name, '_', 1) AS kind,
         CAST(len(d.fields) AS INTEGER) AS field_count,
         coalesce(len(d.fields) = len(h.fields), false) AS accepted, d.fields
  FROM split d LEFT JOIN (SELECT file_name, fields FROM split WHERE line_no = 1) h
    ON d.file_name = h.file_name
  WHERE d.line_no >= 2)"""

SPLIT_DELIMITED_LINES_SQL = f"WITH {SPLIT_CTE} SELECT file_name, line_no, fields FROM split"

NORMALIZE_EXPORT_HEADERS_SQL = f"WITH {SPLIT_CTE} SELECT * FROM headers"

_EXPECTED = """CASE split_part(file_name, '_', 1)
  WHEN 'products' THEN ['Article', 'Product_title', 'Unit', 'Price', 'Supplier', 'Manufacturer',
                        'Product_category', 'Current_discount', 'Qty_in_stock',
                        'Product_description', 'Photo']
  WHEN 'users' THEN ['Staff_role', 'Full_name', 'Login', 'Password']
  WHEN 'orders' THEN ['Order_number', 'Order_items', 'Order_date', 'Delivery_date',
                      'Pickup_point', 'Client_full_name', 'Receive_code', 'Order_status']
  ELSE CAST([] AS VARCHAR[]) END"""

CHECK_EXPORT_HEADERS_SQL = f"""WITH {SPLIT_CTE},
n AS (SELECT file_name, list(column_name ORDER BY position) AS names, {_EXPECTED} AS expected
      FROM headers GROUP BY file_name)
SELECT file_name, split_part(file_name, '_', 1) AS kind,
       list_filter(expected, lambda x: NOT list_contains(names, x)) AS missing,
       list_filter(names, lambda x: NOT list_contains(expected, x)) AS unexpected,
       coalesce(names = expected, false) AS in_order
FROM n"""

INGEST_EXPORT_FILES_SQL = f"""WITH {SPLIT_CTE}
SELECT file_name, line_no, kind, field_count, accepted FROM report"""

LOAD_NEW_ORDER_FILES_SQL = f"""WITH {SPLIT_CTE}, {USERS_CTE}, {STATUSES_CTE},
o AS (SELECT fields[1] AS order_id, fields[3] AS order_date, fields[4] AS delivery_date,
             fields[5] AS pickup_point, fields[6] AS client_name, fields[7] AS receive_code,
             fields[8] AS status
      FROM report WHERE kind = 'orders' AND accepted)
SELECT {int_text('o.order_id', 'BIGINT')} AS order_id,
       {date_text('o.order_date')} AS order_date,
       {date_text('o.delivery_date')} AS delivery_date,
       {int_text('o.pickup_point', 'BIGINT')} AS pickup_point_id,
       u.user_id,
       {int_text('o.receive_code')} AS receive_code,
       s.id AS status_id
FROM o JOIN statuses s ON trim(o.status, ' ') = s.n
LEFT JOIN users u ON trim(o.client_name, ' ') = u.full_name AND u.role_id = 3
WHERE {int_text('o.order_id', 'BIGINT')} IS NOT NULL"""
