"""Reference SQL (DuckDB) for the published shop: the migration's rules over current rows only."""

from __future__ import annotations

from relnorm.plans.current_sql import LATEST
from relnorm.plans.shop_sql import PRODUCTS_CTE, USERS_CTE, int_text


def _current(table: str, key: str) -> str:
    return (f"{table} AS (SELECT * FROM main.{table} WHERE {key} IS NOT NULL "
            f"QUALIFY row_number() OVER (PARTITION BY {key} {LATEST}) = 1)")


PUBLISH_CURRENT_SHOP_SQL = f"""WITH
{_current("user_rows", "trim(login, ' ')")},
{_current("product_rows", "trim(article, ' ')")},
{_current("order_rows", int_text("order_id", "BIGINT"))},
{PRODUCTS_CTE}, {USERS_CTE},
clients AS (SELECT full_name FROM users WHERE role_id = 3 AND full_name IS NOT NULL GROUP BY full_name HAVING count(*) = 1),
shop_orders AS (
  SELECT {int_text("order_id", "BIGINT")} AS order_id, items,
         coalesce(trim(client_name, ' ') IN (SELECT full_name FROM clients), false)
         AND coalesce({int_text("pickup_point", "BIGINT")} IN (SELECT line_no FROM point_rows), false) AS complete
  FROM order_rows WHERE status IS NOT NULL),
toks AS (SELECT order_id, string_split(items, ',') AS t FROM shop_orders WHERE items IS NOT NULL),
pairs AS (SELECT order_id, trim(substr(t[2 * k - 1], 1, 100), ' ') AS article, trim(substr(t[2 * k], 1, 100), ' ') AS qt
          FROM (SELECT *, unnest(range(1, len(t) // 2 + 1)) AS k FROM toks)),
order_products AS (SELECT DISTINCT order_id, article FROM pairs
                   WHERE (qt = '' OR {int_text("qt")} IS NOT NULL) AND article IN (SELECT article FROM products))
SELECT 'roles' AS table_name, count(*) AS row_count, CAST(0 AS BIGINT) AS null_reference_rows FROM roles
UNION ALL SELECT 'order_statuses', count(DISTINCT trim(status, ' ')), 0 FROM order_rows
UNION ALL SELECT 'categories', count(*), 0 FROM cat
UNION ALL SELECT 'manufacturers', count(*), 0 FROM man
UNION ALL SELECT 'suppliers', count(*), 0 FROM sup
UNION ALL SELECT 'pickup_points', count(*), 0 FROM point_rows
UNION ALL SELECT 'users', count(*), 0 FROM users
UNION ALL SELECT 'products', count(*), 0 FROM products
UNION ALL SELECT 'shop_orders', count(*), count(*) FILTER (NOT complete) FROM shop_orders
UNION ALL SELECT 'order_products', count(*), 0 FROM order_products"""
