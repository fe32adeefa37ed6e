"""Reference SQL (DuckDB) stating what each shop load returns.

Written independently of the Spark code, over the raw export tables
registered as views under their own names, for tests to compare against.
"""

from __future__ import annotations


def int_text(x: str, sql_type: str = "INTEGER") -> str:
    """SQL for: trimmed optionally signed integer text in range, else NULL."""
    t = f"trim({x}, ' ')"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS {sql_type}) END)"


def whole_number(x: str) -> str:
    """SQL for: is the text, without spaces around it, an optionally signed integer of any length?"""
    return f"coalesce(regexp_full_match(trim({x}, ' '), '[+-]?[0-9]+'), false)"


def price_text(x: str) -> str:
    """SQL for: grouped price text as DECIMAL(18,2), else NULL."""
    d = f"replace(replace({x}, ' ', ''), chr(160), '')"
    return (f"(CASE WHEN regexp_full_match({d}, '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST({d} AS DECIMAL(18,2)) END)")


def date_text(x: str) -> str:
    """SQL for: exact dd.MM.yyyy calendar date after trimming, else NULL."""
    t = f"trim({x}, ' ')"
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{4}}') "
            f"AND substr({t}, 7, 4) <> '0000' THEN CAST(try_strptime({t}, '%d.%m.%Y') AS DATE) END)")


def dimension(col: str, table: str) -> str:
    return (f"SELECT CAST(row_number() OVER (ORDER BY n) AS BIGINT) AS id, n FROM "
            f"(SELECT DISTINCT trim({col}, ' ') AS n FROM {table} WHERE {col} IS NOT NULL)")


ROLES_CTE = ("roles AS (SELECT * FROM (VALUES (CAST(1 AS BIGINT), 'Administrator'), "
             "(CAST(2 AS BIGINT), 'Manager'), (CAST(3 AS BIGINT), 'Client')) t(role_id, role_name))")

USERS_CTE = f"""{ROLES_CTE},
users AS (
  SELECT CAST(row_number() OVER (ORDER BY login NULLS FIRST, role_id, full_name NULLS FIRST,
                                 password NULLS FIRST) AS BIGINT) AS user_id,
         role_id, full_name, login, password
  FROM (SELECT r.role_id, trim(u.full_name, ' ') AS full_name, trim(u.login, ' ') AS login,
               trim(u.password, ' ') AS password
        FROM user_rows u JOIN roles r ON trim(u.role, ' ') = r.role_name))"""

PRODUCTS_CTE = f"""cat AS ({dimension('category', 'product_rows')}),
man AS ({dimension('manufacturer', 'product_rows')}),
sup AS ({dimension('supplier', 'product_rows')}),
products AS (
  SELECT p.src_file, p.line_no, p.exported_at,
         trim(p.article, ' ') AS article, trim(p.title, ' ') AS title, trim(p.unit, ' ') AS unit,
         {price_text('p.price')} AS price,
         cat.id AS category_id, man.id AS manufacturer_id, sup.id AS supplier_id,
         {int_text('p.discount')} AS discount, {int_text('p.stock')} AS stock,
         trim(p.description, ' ') AS description, trim(p.photo, ' ') AS photo
  FROM product_rows p
  JOIN cat ON trim(p.category, ' ') = cat.n
  JOIN man ON trim(p.manufacturer, ' ') = man.n
  JOIN sup ON trim(p.supplier, ' ') = sup.n)"""

STATUSES_CTE = f"statuses AS ({dimension('status', 'order_rows')})"

ORDERS_CTE = f"""{USERS_CTE},
{STATUSES_CTE},
shop_orders AS (
  SELECT {int_text('o.order_id', 'BIGINT')} AS order_id,
         {date_text('o.order_date')} AS order_date,
         {date_text('o.delivery_date')} AS delivery_date,
         {int_text('o.pickup_point', 'BIGINT')} AS pickup_point_id,
         u.user_id,
         {int_text('o.receive_code')} AS receive_code,
         s.id AS status_id
  FROM order_rows o
  JOIN statuses s ON trim(o.status, ' ') = s.n
  LEFT JOIN users u ON trim(o.client_name, ' ') = u.full_name AND u.role_id = 3
  WHERE {int_text('o.order_id', 'BIGINT')} IS NOT NULL)"""

# Every pair of every order row with an integer order number.
PAIRS_CTE = f"""toks AS (
  SELECT src_file, line_no, exported_at, {int_text('order_id', 'BIGINT')} AS order_id,
         string_split(items, ',') AS t
  FROM order_rows
  WHERE {int_text('order_id', 'BIGINT')} IS NOT NULL AND items IS NOT NULL),
pairs AS (
  SELECT src_file, line_no, exported_at, order_id, CAST(k AS INTEGER) AS pair_no,
         trim(substr(t[2 * k - 1], 1, 100), ' ') AS article,
         trim(substr(t[2 * k], 1, 100), ' ') AS quantity_text
  FROM (SELECT *, unnest(range(1, len(t) // 2 + 1)) AS k FROM toks)),
qpairs AS (
  SELECT *, CASE WHEN quantity_text = '' THEN 0 ELSE {int_text('quantity_text')} END AS quantity
  FROM pairs)"""

ORDER_PRODUCTS_CTE = f"""{PRODUCTS_CTE},
{PAIRS_CTE},
order_products AS (
  SELECT order_id, article, quantity FROM qpairs
  WHERE quantity IS NOT NULL AND article IN (SELECT article FROM products))"""

LOAD_ROLES_SQL = f"WITH {ROLES_CTE} SELECT role_id, role_name FROM roles"

LOAD_ORDER_STATUSES_SQL = (f"SELECT id AS status_id, n AS status_name FROM "
                           f"({dimension('status', 'order_rows')})")
LOAD_CATEGORIES_SQL = (f"SELECT id AS category_id, n AS category_name FROM "
                       f"({dimension('category', 'product_rows')})")
LOAD_MANUFACTURERS_SQL = (f"SELECT id AS manufacturer_id, n AS manufacturer_name FROM "
                          f"({dimension('manufacturer', 'product_rows')})")
LOAD_SUPPLIERS_SQL = (f"SELECT id AS supplier_id, n AS supplier_name FROM "
                      f"({dimension('supplier', 'product_rows')})")

LOAD_PICKUP_POINTS_SQL = """
SELECT line_no AS pickup_point_id, trim(postal_code, ' ') AS postal_code, trim(city, ' ') AS city,
       trim(street, ' ') AS street, trim(house, ' ') AS house
FROM point_rows"""

LOAD_USERS_SQL = f"WITH {USERS_CTE} SELECT user_id, role_id, full_name, login, password FROM users"

LOAD_PRODUCTS_SQL = f"""WITH {PRODUCTS_CTE}
SELECT article, title, unit, price, category_id, manufacturer_id, supplier_id, discount, stock,
       description, photo FROM products"""

LOAD_ORDERS_SQL = f"WITH {ORDERS_CTE} SELECT * FROM shop_orders"

LOAD_ORDER_PRODUCTS_SQL = f"WITH {ORDER_PRODUCTS_CTE} SELECT * FROM order_products"

MIGRATE_SHOP_SQL = f"""WITH {ORDERS_CTE}, {ORDER_PRODUCTS_CTE}
SELECT 'roles' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM roles
UNION ALL SELECT 'order_statuses', count(*) FROM statuses
UNION ALL SELECT 'categories', count(*) FROM cat
UNION ALL SELECT 'manufacturers', count(*) FROM man
UNION ALL SELECT 'suppliers', count(*) FROM sup
UNION ALL SELECT 'pickup_points', count(*) FROM point_rows
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'order_products', count(*) FROM order_products"""

# The original shop's role names, in id order.
SEED_ROLE_VALUES_SQL = """
SELECT * FROM (VALUES (CAST(1 AS BIGINT), 'Администратор'), (CAST(2 AS BIGINT), 'Менеджер'),
                      (CAST(3 AS BIGINT), 'Авторизированный клиент')) t(id, name)"""

STREAM_ORDER_LINES_SQL = f"""WITH {PRODUCTS_CTE},
once AS (SELECT DISTINCT ON (src_file, line_no) * FROM order_rows),
toks AS (
  SELECT src_file, line_no, {int_text('order_id', 'BIGINT')} AS order_id,
         string_split(items, ',') AS t
  FROM once WHERE {int_text('order_id', 'BIGINT')} IS NOT NULL AND items IS NOT NULL),
pairs AS (
  SELECT src_file, line_no, order_id, CAST(k AS INTEGER) AS pair_no,
         trim(substr(t[2 * k - 1], 1, 100), ' ') AS article,
         trim(substr(t[2 * k], 1, 100), ' ') AS qt
  FROM (SELECT *, unnest(range(1, len(t) // 2 + 1)) AS k FROM toks)),
q AS (SELECT *, CASE WHEN qt = '' THEN 0 ELSE {int_text('qt')} END AS quantity FROM pairs)
SELECT src_file, line_no, pair_no, order_id, article, quantity FROM q
WHERE quantity IS NOT NULL AND article IN (SELECT article FROM products)"""
