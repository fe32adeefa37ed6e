"""Declared schemas of the raw exports and of the ten loaded tables.

Exports are read with these schemas and never with inference: inference would
turn a postal code ``012345`` into the number 12345.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
TS = T.TimestampType()
D = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ORIGIN = (("src_file", S), ("line_no", L), ("exported_at", TS))

POINT_ROWS = _struct(("line_no", L), ("postal_code", S), ("city", S), ("street", S), ("house", S))

PRODUCT_FIELDS = ("article", "title", "unit", "price", "supplier", "manufacturer", "category",
                  "discount", "stock", "description", "photo")
PRODUCT_ROWS = _struct(*ORIGIN, *[(c, S) for c in PRODUCT_FIELDS])

USER_FIELDS = ("role", "full_name", "login", "password")
USER_ROWS = _struct(*ORIGIN, *[(c, S) for c in USER_FIELDS])

ORDER_FIELDS = ("order_id", "items", "order_date", "delivery_date", "pickup_point", "client_name",
                "receive_code", "status")
ORDER_ROWS = _struct(*ORIGIN, *[(c, S) for c in ORDER_FIELDS])

EXPORT_LINES = _struct(("file_name", S), ("line_no", L), ("line", S))

EXPORT_SCHEMAS = {
    "point_rows": POINT_ROWS,
    "product_rows": PRODUCT_ROWS,
    "user_rows": USER_ROWS,
    "order_rows": ORDER_ROWS,
    "export_lines": EXPORT_LINES,
}

# Spreadsheet fields of each export kind, in file column order.
EXPORT_KIND_FIELDS = {
    "products": PRODUCT_FIELDS,
    "users": USER_FIELDS,
    "orders": ORDER_FIELDS,
}

ROLES = _struct(("role_id", L), ("role_name", S))
ORDER_STATUSES = _struct(("status_id", L), ("status_name", S))
CATEGORIES = _struct(("category_id", L), ("category_name", S))
MANUFACTURERS = _struct(("manufacturer_id", L), ("manufacturer_name", S))
SUPPLIERS = _struct(("supplier_id", L), ("supplier_name", S))
PICKUP_POINTS = _struct(("pickup_point_id", L), ("postal_code", S), ("city", S), ("street", S),
                        ("house", S))
USERS = _struct(("user_id", L), ("role_id", L), ("full_name", S), ("login", S), ("password", S))
PRODUCTS = _struct(("article", S), ("title", S), ("unit", S), ("price", T.DecimalType(18, 2)),
                   ("category_id", L), ("manufacturer_id", L), ("supplier_id", L),
                   ("discount", I), ("stock", I), ("description", S), ("photo", S))
SHOP_ORDERS = _struct(("order_id", L), ("order_date", D), ("delivery_date", D),
                      ("pickup_point_id", L), ("user_id", L), ("receive_code", I),
                      ("status_id", L))
ORDER_PRODUCTS = _struct(("order_id", L), ("article", S), ("quantity", I))

TARGET_SCHEMAS = {
    "roles": ROLES,
    "order_statuses": ORDER_STATUSES,
    "categories": CATEGORIES,
    "manufacturers": MANUFACTURERS,
    "suppliers": SUPPLIERS,
    "pickup_points": PICKUP_POINTS,
    "users": USERS,
    "products": PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "order_products": ORDER_PRODUCTS,
}
