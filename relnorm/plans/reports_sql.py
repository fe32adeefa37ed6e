"""Reference SQL (DuckDB) for the sales and operations reports.

Line nets are computed in integer units of 1/10000 and rounded half up to
cents, since DuckDB divides decimals in floating point.
"""

from __future__ import annotations

from relnorm.plans.current_sql import CURRENT_ROWS_CTE, LATEST
from relnorm.plans.shop_sql import (
    ORDER_PRODUCTS_CTE,
    PRODUCTS_CTE,
    USERS_CTE,
    date_text,
    int_text,
)

LINES_CTE = f"""{PRODUCTS_CTE},
curprod AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY article {LATEST}) AS rn FROM products) WHERE rn = 1),
{CURRENT_ROWS_CTE},
ctoks AS (SELECT oid, string_split(items, ',') AS t FROM cur WHERE items IS NOT NULL),
cpairs AS (
  SELECT oid, trim(substr(t[2 * k - 1], 1, 100), ' ') AS article,
         trim(substr(t[2 * k], 1, 100), ' ') AS qt
  FROM (SELECT *, unnest(range(1, len(t) // 2 + 1)) AS k FROM ctoks)),
cq AS (SELECT oid, article, CASE WHEN qt = '' THEN 0 ELSE {int_text('qt')} END AS quantity FROM cpairs),
lines0 AS (
  SELECT cq.oid AS order_id, cq.article, cq.quantity, cp.price, cp.category_id, cp.discount,
         CAST(cq.quantity AS HUGEINT) * CAST(cp.price * 100 AS HUGEINT)
           * (100 - coalesce(cp.discount, 0)) AS net4
  FROM cq JOIN curprod cp ON cq.article = cp.article
  WHERE cq.quantity IS NOT NULL),
lines AS (
  SELECT *, CAST(price AS DECIMAL(38,2)) * quantity AS gross,
         CAST(CAST(sign(net4) * ((abs(net4) + 50) // 100) AS DECIMAL(36,0))
              * CAST(0.01 AS DECIMAL(2,2)) AS DECIMAL(38,2)) AS net
  FROM lines0),
totals AS (
  SELECT order_id, count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS total_quantity,
         CAST(coalesce(sum(gross), 0) AS DECIMAL(38,2)) AS gross_amount,
         CAST(coalesce(sum(net), 0) AS DECIMAL(38,2)) AS net_amount
  FROM lines GROUP BY order_id)"""

ORDER_TOTALS_SQL = f"WITH {LINES_CTE} SELECT * FROM totals"

TOP_PRODUCTS_BY_QUANTITY_SQL = f"""WITH {LINES_CTE}
SELECT CAST(row_number() OVER (ORDER BY total_quantity DESC, article) AS INTEGER) AS rank,
       article, total_quantity, order_count
FROM (SELECT article, CAST(sum(quantity) AS BIGINT) AS total_quantity,
             count(DISTINCT order_id) AS order_count FROM lines GROUP BY article)
ORDER BY total_quantity DESC, article LIMIT 100"""

CATEGORY_SALES_SQL = f"""WITH {LINES_CTE}
SELECT cat.n AS category_name, count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(coalesce(sum(net), 0) AS DECIMAL(38,2)) AS net_amount
FROM lines JOIN cat ON lines.category_id = cat.id GROUP BY cat.n"""

DAILY_ORDERS_BY_STATUS_SQL = f"""WITH {CURRENT_ROWS_CTE}
SELECT {date_text('order_date')} AS order_date, trim(status, ' ') AS status, count(*) AS order_count
FROM cur GROUP BY 1, 2"""

PICKUP_POINT_LOAD_SQL = f"""WITH {CURRENT_ROWS_CTE},
c AS (SELECT {int_text('pickup_point', 'BIGINT')} AS pid, count(*) AS n FROM cur GROUP BY 1)
SELECT p.line_no AS pickup_point_id, trim(p.city, ' ') AS city, coalesce(c.n, 0) AS order_count
FROM point_rows p LEFT JOIN c ON p.line_no = c.pid"""

CLIENT_ORDER_HISTORY_SQL = f"""WITH {LINES_CTE}, {USERS_CTE},
m AS (SELECT cur.oid, {date_text('cur.order_date')} AS od, u.user_id
      FROM cur JOIN users u ON trim(cur.client_name, ' ') = u.full_name AND u.role_id = 3)
SELECT m.user_id, count(DISTINCT m.oid) AS order_count, min(m.od) AS first_order,
       max(m.od) AS last_order, CAST(coalesce(sum(t.total_quantity), 0) AS BIGINT) AS total_quantity
FROM m LEFT JOIN totals t ON m.oid = t.order_id GROUP BY m.user_id"""

DELIVERY_LEAD_TIME_STATS_SQL = f"""WITH {CURRENT_ROWS_CTE},
v AS (SELECT {int_text('pickup_point', 'BIGINT')} AS pid, {date_text('order_date')} AS od,
             {date_text('delivery_date')} AS dd FROM cur)
SELECT pid AS pickup_point_id, count(*) AS order_count, avg(dd - od) AS avg_days,
       CAST(min(dd - od) AS INTEGER) AS min_days, CAST(max(dd - od) AS INTEGER) AS max_days
FROM v WHERE od IS NOT NULL AND dd IS NOT NULL AND dd >= od
  AND pid IN (SELECT line_no FROM point_rows)
GROUP BY pid"""

DIMENSION_USAGE_COUNTS_SQL = f"""WITH {PRODUCTS_CTE}
SELECT 'category' AS dimension, d.id, d.n AS name,
       (SELECT count(*) FROM products p WHERE p.category_id = d.id) AS product_count FROM cat d
UNION ALL SELECT 'manufacturer', d.id, d.n,
       (SELECT count(*) FROM products p WHERE p.manufacturer_id = d.id) FROM man d
UNION ALL SELECT 'supplier', d.id, d.n,
       (SELECT count(*) FROM products p WHERE p.supplier_id = d.id) FROM sup d"""

USERS_PER_ROLE_SQL = f"""WITH {USERS_CTE}
SELECT r.role_id, r.role_name, (SELECT count(*) FROM users u WHERE u.role_id = r.role_id) AS user_count
FROM roles r"""

OPEN_ORDERS_VS_STOCK_SQL = f"""WITH {LINES_CTE},
stock AS (
  SELECT article, stock FROM (
    SELECT trim(article, ' ') AS article, {int_text('stock')} AS stock,
           row_number() OVER (PARTITION BY trim(article, ' ') {LATEST}) AS rn
    FROM product_rows WHERE article IS NOT NULL) WHERE rn = 1),
d AS (SELECT l.article, CAST(sum(l.quantity) AS BIGINT) AS open_quantity FROM lines l
      JOIN cur ON l.order_id = cur.oid WHERE trim(cur.status, ' ') IN ('New', 'In delivery')
      GROUP BY l.article)
SELECT d.article, d.open_quantity, s.stock, CAST(d.open_quantity - s.stock AS BIGINT) AS shortfall
FROM d LEFT JOIN stock s ON d.article = s.article
WHERE s.stock IS NULL OR d.open_quantity > s.stock"""

MONTHLY_SALES_SQL = f"""WITH {LINES_CTE},
m AS (SELECT oid, date_trunc('month', {date_text('order_date')}) AS month FROM cur)
SELECT CAST(m.month AS DATE) AS month, count(*) AS order_count,
       CAST(coalesce(sum(t.total_quantity), 0) AS BIGINT) AS total_quantity,
       CAST(coalesce(sum(t.net_amount), 0) AS DECIMAL(38,2)) AS net_amount
FROM m LEFT JOIN totals t ON m.oid = t.order_id WHERE m.month IS NOT NULL GROUP BY m.month"""

MERGED_ORDER_LINES_SQL = f"""WITH {ORDER_PRODUCTS_CTE}
SELECT order_id, article, CAST(sum(quantity) AS BIGINT) AS quantity, count(*) AS line_count
FROM order_products GROUP BY order_id, article"""

PACK_ORDER_LINES_SQL = f"""WITH {ORDER_PRODUCTS_CTE},
m AS (SELECT order_id, article, CAST(sum(quantity) AS BIGINT) AS quantity
      FROM order_products GROUP BY order_id, article)
SELECT order_id, string_agg(article || ', ' || CAST(quantity AS VARCHAR), ', ' ORDER BY article) AS items,
       CAST(count(*) AS INTEGER) AS pair_count
FROM m GROUP BY order_id"""
