"""Publish the shop as a database with constraints would accept it.

The migration loads every exported row, so orders, products and users that were exported again
occur twice, and a client name that several clients share multiplies its orders. Here only the
current row of each counts, every key is unique and every reference exists or is NULL. What that
leaves out is listed with the reason. The ten tables and the list become visible together, after
the keys and references have been checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relnorm.functions import explode_pairs, parse_bigint, trim_spaces
from relnorm.operators import keep_known, latest_per_key
from relnorm.plans.shop import (
    CLIENT_ROLE_ID,
    DEFAULT_ROLES,
    PRODUCT_DIMENSIONS,
    TABLE_ORDER,
    build_order_statuses,
    build_pickup_points,
    build_product_dimensions,
    build_products,
    build_roles,
    build_shop_orders,
    build_users,
)
from relnorm.schemas import ORDER_FIELDS, PRODUCT_FIELDS, TARGET_SCHEMAS, USER_FIELDS
from relnorm.sinks import Snapshot, TableStore
from relnorm.sources import Exports

PUBLISHED = "published"

KEYS = {
    "roles": ["role_id"], "order_statuses": ["status_id"], "categories": ["category_id"], "manufacturers": ["manufacturer_id"],
    "suppliers": ["supplier_id"], "pickup_points": ["pickup_point_id"], "users": ["login"], "products": ["article"],
    "shop_orders": ["order_id"], "order_products": ["order_id", "article"],
}
# Table and column of each reference, and the table whose column of that name it must be in.
REFERENCES = [
    ("users", "role_id", "roles"), ("products", "category_id", "categories"), ("products", "manufacturer_id", "manufacturers"),
    ("products", "supplier_id", "suppliers"), ("shop_orders", "status_id", "order_statuses"), ("shop_orders", "user_id", "users"),
    ("shop_orders", "pickup_point_id", "pickup_points"), ("order_products", "order_id", "shop_orders"), ("order_products", "article", "products"),
]


def current_rows(rows: DataFrame, key: str, fields: tuple[str, ...], number: bool = False) -> DataFrame:
    """The row exported last for each value of ``key``, as it was exported.

    Keys are equal if their trimmed texts are, or with ``number`` the whole numbers they hold; rows without one are left out.
    """
    keyed = rows.withColumn("_key", parse_bigint(key) if number else trim_spaces(key)).where("_key IS NOT NULL")
    return latest_per_key(keyed, ["_key"], list(fields)).drop("_key")


class UniqueShop:
    """Builds the ten tables of a snapshot from the current rows of the exports."""

    def __init__(self, exports: Exports, snapshot: Snapshot):
        self.exports, self.snapshot = exports, snapshot

    def _write(self, name: str, rows: DataFrame) -> DataFrame:
        return self.snapshot.write(name, rows.select(*TARGET_SCHEMAS[name].fieldNames()))

    def build(self) -> dict[str, DataFrame]:
        """Write all tables; returns them with ``left_out``: table_name, record_key and reason."""
        keep = self.snapshot.write
        users = keep("current_user_rows", current_rows(self.exports.users, "login", USER_FIELDS))
        products = keep("current_product_rows", current_rows(self.exports.products, "article", PRODUCT_FIELDS))
        orders = keep("current_order_rows", current_rows(self.exports.orders, "order_id", ORDER_FIELDS, number=True))

        t = {"roles": self._write("roles", build_roles(self.exports.spark, DEFAULT_ROLES))}
        t["order_statuses"] = self._write("order_statuses", build_order_statuses(orders))
        t |= {name: self._write(name, rows) for name, rows in build_product_dimensions(products).items()}
        t["pickup_points"] = self._write("pickup_points", build_pickup_points(self.exports.points))
        t["users"] = self._write("users", build_users(users, t["roles"]))
        t["products"] = self._write("products", build_products(products, *(t[name] for name in PRODUCT_DIMENSIONS)))
        clients = t["users"].where(F.col("role_id") == CLIENT_ROLE_ID).groupBy("full_name").agg(F.count("*").alias("clients"), F.min("user_id").alias("user_id"))
        t["shop_orders"] = self._write("shop_orders", self._orders(orders, clients, t))
        t["order_products"] = self._write("order_products", self._lines(orders, t))
        t["left_out"] = keep("left_out", self._left_out(users, products, orders, clients, t))
        return t

    def _orders(self, orders: DataFrame, clients: DataFrame, t: dict[str, DataFrame]) -> DataFrame:
        """One row per order: a client only if the name is one client's, a pickup point only if it exists."""
        named = clients.where("clients = 1").select("full_name", "user_id", F.lit(CLIENT_ROLE_ID).alias("role_id"))
        rows = build_shop_orders(orders, named, t["order_statuses"])
        points = t["pickup_points"].select("pickup_point_id", F.lit(True).alias("_exists"))
        point = F.when(F.col("_exists"), F.col("pickup_point_id")).alias("pickup_point_id")
        # The list of points is one short file, which the planner sees from its size.
        return rows.join(points, "pickup_point_id", "left").select(*(point if c == "pickup_point_id" else c for c in rows.columns))

    def _lines(self, orders: DataFrame, t: dict[str, DataFrame]) -> DataFrame:
        """One line per article of each published order, with the summed quantity."""
        # An order without a status isn't published; its lines are left out before they are unpacked.
        rows = orders.where("status IS NOT NULL").select(parse_bigint("order_id").alias("order_id"), "items")
        lines = explode_pairs(rows, "items", ["order_id"]).where("quantity IS NOT NULL")
        # Joined by article alone, all orders of a best-seller would be summed in one task.
        return keep_known(lines, t["products"], "article", spread=True).groupBy("order_id", "article").agg(F.sum("quantity").alias("quantity"))

    def _left_out(self, users: DataFrame, products: DataFrame, orders: DataFrame, clients: DataFrame, t: dict[str, DataFrame]) -> DataFrame:
        """Current rows that aren't in their table, and references of orders that became NULL."""
        unknown = users.select(trim_spaces("login").alias("key"), trim_spaces("role").alias("role_name"))
        # Three roles: a proven tiny broadcast.
        unknown = unknown.join(F.broadcast(t["roles"]), "role_name", "left_anti").select(F.lit("users"), "key", F.lit("unknown_role"))
        gaps = F.array_compact(F.array(*(F.when(F.col(text).isNull(), F.lit(f"no_{text}")) for text, _, _ in PRODUCT_DIMENSIONS.values())))
        gaps = products.select(F.lit("products"), trim_spaces("article"), F.explode(gaps))

        number = parse_bigint("order_id")
        dropped = orders.where("status IS NULL").select(F.lit("shop_orders"), number.cast("string"), F.lit("no_status"))
        asked = orders.where("status IS NOT NULL").select(number.alias("order_id"), trim_spaces("client_name").alias("full_name"), F.col("pickup_point").isNotNull().alias("at_point"))
        empty = t["shop_orders"].where("user_id IS NULL OR pickup_point_id IS NULL").select("order_id", "user_id", "pickup_point_id")
        asked = empty.join(asked, "order_id").join(clients.select("full_name", "clients"), "full_name", "left")
        client = F.when(F.col("user_id").isNull() & F.col("full_name").isNotNull(), F.when(F.col("clients") > 1, "ambiguous_client").otherwise("unknown_client"))
        point = F.when(F.col("pickup_point_id").isNull() & F.col("at_point"), "unknown_pickup_point")
        nulled = asked.select(F.lit("shop_orders"), F.col("order_id").cast("string"), F.explode(F.array_compact(F.array(client, point))))
        found = unknown.union(gaps).union(dropped).union(nulled)
        return found.toDF("table_name", "record_key", "reason")


def check_constraints(tables: dict[str, DataFrame]) -> list[str]:
    """What a database would refuse: keys that repeat or are NULL, and references that lead nowhere."""
    wrong = []
    for name, key in KEYS.items():
        repeated = tables[name].groupBy(*key).count().where(" OR ".join(["count > 1", *(f"{c} IS NULL" for c in key)]))
        if not repeated.isEmpty():
            wrong.append(f"{name} has a NULL or repeated key ({', '.join(key)})")
    for name, column, target in REFERENCES:
        given = tables[name].select(column).where(F.col(column).isNotNull()).distinct()
        if not given.join(tables[target], column, "left_anti").isEmpty():
            wrong.append(f"{name}.{column} names rows that {target} lacks")
    return wrong


def publish_shop(exports: Exports, store: TableStore) -> dict[str, DataFrame]:
    """Build, check and publish the shop in ``store``; returns the tables and what was left out.

    Fails, and leaves what was published before, if a key or reference is wrong.
    """
    snapshot = Snapshot(store, PUBLISHED)
    tables = UniqueShop(exports, snapshot).build()
    if wrong := check_constraints(tables):
        raise ValueError("not published: " + "; ".join(wrong))
    snapshot.commit(list(tables))
    return tables


def publish_current_shop(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Publish the shop from current exports; rows of each table, and orders with a NULL client or pickup point."""
    tables = publish_shop(Exports(spark, source_dir), TableStore.for_new_run(spark, store_root))
    without = F.count_if(F.col("user_id").isNull() | F.col("pickup_point_id").isNull())
    counts = [tables[name].agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"),
                               (without if name == "shop_orders" else F.lit(0).cast("long")).alias("null_reference_rows")) for name in TABLE_ORDER]
    found = counts[0]
    for more in counts[1:]:
        found = found.union(more)
    return found
