"""Reference SQL (DuckDB) for the account of lost values."""

from __future__ import annotations

from relnorm.plans.shop_sql import PRODUCTS_CTE, USERS_CTE, date_text, int_text, price_text


def _columns(table: str, row_loaded: str, columns: dict[str, str]) -> str:
    """SQL for the figures of each column, given when its value is kept in a loaded row."""
    return " UNION ALL ".join(f"""
SELECT '{table}' AS source_table, '{c}' AS source_column, count({c}) AS value_count,
       count(*) FILTER ({c} IS NOT NULL AND {row_loaded} AND {kept}) AS loaded,
       count(*) FILTER ({c} IS NOT NULL AND {row_loaded} AND NOT {kept}) AS value_lost,
       count(*) FILTER ({c} IS NOT NULL AND NOT {row_loaded}) AS row_lost FROM {table}""" for c, kept in columns.items())


_TEXT = "true"
MIGRATION_VALUE_LOSSES_SQL = f"""WITH {PRODUCTS_CTE}, {USERS_CTE},
clients AS (SELECT full_name FROM users WHERE role_id = 3 AND full_name IS NOT NULL)
{_columns("point_rows", "true", dict.fromkeys(("postal_code", "city", "street", "house"), _TEXT))} UNION ALL
{_columns("user_rows", "coalesce(trim(role, ' ') IN (SELECT role_name FROM roles), false)",
          dict.fromkeys(("role", "full_name", "login", "password"), _TEXT))} UNION ALL
{_columns("product_rows", "((src_file, line_no) IN (SELECT (src_file, line_no) FROM products))",
          dict.fromkeys(("article", "title", "unit", "supplier", "manufacturer", "category", "description", "photo"), _TEXT)
          | {"price": f"({price_text('price')} IS NOT NULL)", "discount": f"({int_text('discount')} IS NOT NULL)",
             "stock": f"({int_text('stock')} IS NOT NULL)"})} UNION ALL
{_columns("order_rows", f"({int_text('order_id', 'BIGINT')} IS NOT NULL AND status IS NOT NULL)",
          {"order_id": _TEXT, "status": _TEXT, "client_name": "(trim(client_name, ' ') IN (SELECT full_name FROM clients))",
           "order_date": f"({date_text('order_date')} IS NOT NULL)", "delivery_date": f"({date_text('delivery_date')} IS NOT NULL)",
           "pickup_point": f"({int_text('pickup_point', 'BIGINT')} IS NOT NULL)", "receive_code": f"({int_text('receive_code')} IS NOT NULL)"})}"""
