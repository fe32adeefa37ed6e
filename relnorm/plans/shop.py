"""The shop migration: four raw exports into ten normalised tables.

Each ``build_*`` function is a pure DataFrame transformation; ``ShopRun``
writes every table once per run into a :class:`TableStore` and hands later
loads the written tables, so dimensions are loaded before the tables that
look them up and joins see real file sizes. ``migrate`` runs all ten loads,
each as soon as what it needs is there, and reports row counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relnorm.functions import (
    explode_pairs,
    parse_bigint,
    parse_day_first_date,
    parse_grouped_decimal,
    parse_int,
    trim_spaces,
)
from relnorm.operators import (
    assign_dense_keys_apart,
    extract_dimension,
    extract_dimensions,
    keep_known,
    resolve_key,
)
from relnorm.operators.dimensions import Fold
from relnorm.schemas import TARGET_SCHEMAS
from relnorm.sinks import TableStore
from relnorm.sources import Exports

# The shop's three roles, in id order: 1 administrator, 2 manager, 3 client.
DEFAULT_ROLES = ("Administrator", "Manager", "Client")
# The role id of clients, the only users orders are resolved to.
CLIENT_ROLE_ID = 3
# The original shop's role names, in id order: administrator, manager, authorised client.
HOST_ROLES = ("Администратор", "Менеджер", "Авторизированный клиент")


def host_fold(c: Column) -> Column:
    """Text comparison of the original host database: case-insensitive.

    Trailing spaces are ignored there too, which trimming already covers;
    accents and other characters still count.
    """
    return F.lower(c)


TABLE_ORDER = ("roles", "order_statuses", "categories", "manufacturers", "suppliers",
               "pickup_points", "users", "products", "shop_orders", "order_products")


# -- literal tables ----------------------------------------------------------
def seed_values(spark: SparkSession, names: Sequence[str], id_col: str = "id",
                name_col: str = "name") -> DataFrame:
    """A literal table of ``names`` numbered 1..n in list order, texts unchanged."""
    rows = [(i + 1, n) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, f"{id_col} bigint, {name_col} string")


def build_roles(spark: SparkSession, names: Sequence[str] = DEFAULT_ROLES) -> DataFrame:
    """The role dimension: ``names`` numbered in list order."""
    return seed_values(spark, names, "role_id", "role_name")


def name_coverage(rows: DataFrame, text: str, names: DataFrame, name_col: str) -> DataFrame:
    """How many rows carry each name (trimmed, exact), plus NULL for the rest."""
    counted = rows.groupBy(trim_spaces(text).alias(name_col)).count()
    known = names.select(name_col).withColumn("_known", F.lit(True))
    return (counted.join(known, name_col, "left")
            .select(F.when(F.col("_known"), F.col(name_col)).alias(name_col), "count")
            .groupBy(name_col).agg(F.sum("count").alias("row_count")))


# -- dimensions --------------------------------------------------------------
def build_order_statuses(order_rows: DataFrame, fold: Fold | None = None) -> DataFrame:
    """Distinct trimmed statuses, numbered in code point order."""
    return extract_dimension(order_rows, "status", "status_id", "status_name", fold)


def build_categories(product_rows: DataFrame, fold: Fold | None = None) -> DataFrame:
    """Distinct trimmed categories, numbered in code point order."""
    return extract_dimension(product_rows, "category", "category_id", "category_name", fold)


def build_manufacturers(product_rows: DataFrame, fold: Fold | None = None) -> DataFrame:
    """Distinct trimmed manufacturers, numbered in code point order."""
    return extract_dimension(product_rows, "manufacturer", "manufacturer_id", "manufacturer_name",
                             fold)


def build_suppliers(product_rows: DataFrame, fold: Fold | None = None) -> DataFrame:
    """Distinct trimmed suppliers, numbered in code point order."""
    return extract_dimension(product_rows, "supplier", "supplier_id", "supplier_name", fold)


PRODUCT_DIMENSIONS = {
    "categories": ("category", "category_id", "category_name"),
    "manufacturers": ("manufacturer", "manufacturer_id", "manufacturer_name"),
    "suppliers": ("supplier", "supplier_id", "supplier_name"),
}


def build_product_dimensions(product_rows: DataFrame,
                             fold: Fold | None = None) -> dict[str, DataFrame]:
    """Categories, manufacturers and suppliers from one scan of the product rows."""
    return extract_dimensions(product_rows, PRODUCT_DIMENSIONS, fold)


# -- entities ----------------------------------------------------------------
def build_pickup_points(point_rows: DataFrame) -> DataFrame:
    """Every point row, keyed by its data row number; address parts trimmed."""
    return point_rows.select(
        F.col("line_no").cast("long").alias("pickup_point_id"),
        *[trim_spaces(c).alias(c) for c in ("postal_code", "city", "street", "house")])


def users_with_role(user_rows: DataFrame, roles: DataFrame, fold: Fold | None = None) -> DataFrame:
    """Users whose trimmed role names a role exactly, without numbers."""
    trimmed = user_rows.select(*[trim_spaces(c).alias(c)
                                 for c in ("role", "full_name", "login", "password")])
    # The roles are a short literal list, so the users never move to meet them.
    matched = resolve_key(trimmed, F.broadcast(roles), "role", "role_name", "role_id", "inner", fold)
    return matched.select("role_id", "full_name", "login", "password")


def build_users(user_rows: DataFrame, roles: DataFrame, fold: Fold | None = None) -> DataFrame:
    """Users whose trimmed role names a role exactly, numbered by login; no password is checkpointed."""
    keyed = assign_dense_keys_apart(users_with_role(user_rows, roles, fold),
                                    ["login", "role_id", "full_name"], "password", "user_id")
    return keyed.select("user_id", "role_id", "full_name", "login", "password")


PRODUCT_TEXT = ("article", "title", "unit", "description", "photo")


def typed_product_columns() -> dict[str, object]:
    """Typed price, discount and stock of a product row, NULL when unparsable."""
    return {
        "price": parse_grouped_decimal("price"),
        "discount": parse_int("discount"),
        "stock": parse_int("stock"),
    }


def build_products(product_rows: DataFrame, categories: DataFrame, manufacturers: DataFrame,
                   suppliers: DataFrame, keep_origin: bool = False,
                   fold: Fold | None = None) -> DataFrame:
    """Products whose category, manufacturer and supplier all resolve.

    Texts are trimmed, the price loses digit grouping and is rounded half up
    to two places, discount and stock are ints; unparsable values are NULL.
    """
    rows = resolve_key(product_rows, categories, "category", "category_name", "category_id",
                       fold=fold)
    rows = resolve_key(rows, manufacturers, "manufacturer", "manufacturer_name", "manufacturer_id",
                       fold=fold)
    rows = resolve_key(rows, suppliers, "supplier", "supplier_name", "supplier_id", fold=fold)
    typed = typed_product_columns()
    cols = [
        trim_spaces("article").alias("article"), trim_spaces("title").alias("title"),
        trim_spaces("unit").alias("unit"), typed["price"].alias("price"),
        "category_id", "manufacturer_id", "supplier_id",
        typed["discount"].alias("discount"), typed["stock"].alias("stock"),
        trim_spaces("description").alias("description"), trim_spaces("photo").alias("photo"),
    ]
    if keep_origin:
        cols = ["src_file", "line_no", "exported_at", *cols]
    return rows.select(*cols)


def product_rejects(product_rows: DataFrame) -> DataFrame:
    """Rows whose price, discount or stock text is present but unparsable."""
    typed = typed_product_columns()
    reasons = F.array_compact(F.array(
        F.when(F.col("price").isNotNull() & typed["price"].isNull(), F.lit("bad_price")),
        F.when(F.col("discount").isNotNull() & typed["discount"].isNull(), F.lit("bad_discount")),
        F.when(F.col("stock").isNotNull() & typed["stock"].isNull(), F.lit("bad_stock")),
    ))
    return (product_rows.select("src_file", "line_no", "article", "price", "discount", "stock",
                                reasons.alias("reasons"))
            .where(F.size("reasons") > 0))


def order_rows_with_id(order_rows: DataFrame) -> DataFrame:
    """Order rows whose trimmed order number is integer text, with ``order_key``."""
    return (order_rows.withColumn("order_key", parse_bigint("order_id"))
            .where(F.col("order_key").isNotNull()))


def build_shop_orders(order_rows: DataFrame, users: DataFrame, statuses: DataFrame,
                      client_role_id: int = CLIENT_ROLE_ID, keep_origin: bool = False,
                      fold: Fold | None = None) -> DataFrame:
    """Orders with their own numbers, a required status and an optional client.

    The client is matched by exact trimmed name among users of the client
    role only: no match keeps the order with a NULL user, k matches give k rows.
    """
    rows = order_rows_with_id(order_rows)
    rows = resolve_key(rows, statuses, "status", "status_name", "status_id", "inner", fold)
    clients = users.where(F.col("role_id") == F.lit(client_role_id)).select("full_name", "user_id")
    rows = resolve_key(rows, clients, "client_name", "full_name", "user_id", "left", fold, spread=True)
    cols = [
        F.col("order_key").alias("order_id"),
        parse_day_first_date("order_date").alias("order_date"),
        parse_day_first_date("delivery_date").alias("delivery_date"),
        parse_bigint("pickup_point").alias("pickup_point_id"),
        F.col("user_id"),
        parse_int("receive_code").alias("receive_code"),
        F.col("status_id"),
    ]
    if keep_origin:
        cols = ["src_file", "line_no", "exported_at", *cols]
    return rows.select(*cols)


def order_rejects(order_rows: DataFrame) -> DataFrame:
    """Order rows with a present but unparsable date, pickup point or receive code."""
    checks = {
        "bad_order_date": ("order_date", parse_day_first_date("order_date")),
        "bad_delivery_date": ("delivery_date", parse_day_first_date("delivery_date")),
        "bad_pickup_point": ("pickup_point", parse_bigint("pickup_point")),
        "bad_receive_code": ("receive_code", parse_int("receive_code")),
    }
    reasons = F.array_compact(F.array(*[
        F.when(F.col(src).isNotNull() & parsed.isNull(), F.lit(reason))
        for reason, (src, parsed) in checks.items()]))
    return (order_rows_with_id(order_rows)
            .select("src_file", "line_no", "order_id", reasons.alias("reasons"))
            .where(F.size("reasons") > 0))


def order_pairs(order_rows: DataFrame) -> DataFrame:
    """Every pair of every order row with an integer order number.

    Columns: src_file, line_no, order_id (bigint), pair_no, article,
    quantity_text, quantity (NULL when not a valid quantity).
    """
    rows = order_rows_with_id(order_rows).select(
        "src_file", "line_no", F.col("order_key").alias("order_id"), "items")
    return explode_pairs(rows, "items", ["src_file", "line_no", "order_id"])


def build_order_products(order_rows: DataFrame, products: DataFrame,
                         fold: Fold | None = None) -> DataFrame:
    """Order lines: valid pairs whose article is a loaded product article.

    Pairs are unpacked from staging rows, so lines of orders the order load
    dropped are kept. Repeated articles are not merged.
    """
    pairs = order_pairs(order_rows).where(F.col("quantity").isNotNull())
    known = keep_known(pairs, products, "article", fold=fold)
    return known.select("order_id", "article", "quantity")


# -- the run -----------------------------------------------------------------
class ShopRun:
    """One migration run: builds each table once, writes it, reads it back."""

    def __init__(self, exports: Exports, store: TableStore,
                 roles: Sequence[str] = DEFAULT_ROLES, client_role_id: int = CLIENT_ROLE_ID,
                 fold: Fold | None = None):
        self.exports = exports
        self.fold = fold
        self._product_dims: dict[str, DataFrame] | None = None
        self.store = store
        self.roles = tuple(roles)
        self.client_role_id = client_role_id
        self._loads: dict[str, Future] = {}
        self._lock, self._dims_lock = Lock(), Lock()

    @classmethod
    def for_dir(cls, spark: SparkSession, source_dir: str, store_root: str | None = None,
                **kw) -> "ShopRun":
        return cls(Exports(spark, source_dir), TableStore.for_new_run(spark, store_root), **kw)

    def _build(self, name: str) -> DataFrame:
        ex, t, fold = self.exports, self.table, self.fold
        if name == "roles":
            return build_roles(ex.spark, self.roles)
        if name == "order_statuses":
            return build_order_statuses(ex.orders, fold)
        if name in PRODUCT_DIMENSIONS:
            with self._dims_lock:
                if self._product_dims is None:
                    self._product_dims = build_product_dimensions(ex.products, fold)
            return self._product_dims[name]
        if name == "pickup_points":
            return build_pickup_points(ex.points)
        if name == "users":
            return build_users(ex.users, t("roles"), fold)
        if name == "products":
            self.store.replace("products_rejects", product_rejects(ex.products))
            return build_products(ex.products, t("categories"), t("manufacturers"),
                                  t("suppliers"), fold=fold)
        if name == "shop_orders":
            self.store.replace("shop_orders_rejects", order_rejects(ex.orders))
            return build_shop_orders(ex.orders, t("users"), t("order_statuses"),
                                     self.client_role_id, fold=fold)
        if name == "order_products":
            return build_order_products(ex.orders, t("products"), fold)
        raise KeyError(name)

    def table(self, name: str) -> DataFrame:
        """The table as written in this run, loading it (and what it needs) first.

        May be called by several threads: the first one loads the table, the others wait for it.
        """
        with self._lock:
            first = name not in self._loads
            load = self._loads.setdefault(name, Future())
        if first:
            try:
                self.store.replace(name, self._build(name).select(*TARGET_SCHEMAS[name].fieldNames()))
            except BaseException as error:
                load.set_exception(error)
                raise
            load.set_result(None)
        load.result()
        return self.store.read(name)

    def stored(self, name: str) -> DataFrame:
        """The table as the store holds it, whichever run wrote it; loads it if there is none."""
        return self.store.read(name) if self.store.exists(name) else self.table(name)

    def migrate(self) -> DataFrame:
        """Load all ten tables; one row of counts per table.

        Each load starts as soon as the tables it looks up are there, so Spark runs those that
        don't need each other side by side. Counts are the rows each write reported, observed
        during the write.
        """
        with ThreadPoolExecutor(len(TABLE_ORDER)) as loads:
            list(loads.map(self.table, TABLE_ORDER))
        rows = [(name, self.store.row_counts[name]) for name in TABLE_ORDER]
        return self.exports.spark.createDataFrame(rows, "table_name string, row_count bigint")


# -- jobs over a folder of exports -------------------------------------------
def _load(name: str):
    def job(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
        return ShopRun.for_dir(spark, source_dir, store_root).table(name)
    job.__name__ = f"load_{name}"
    job.__doc__ = f"Run the migration up to table ``{name}`` in a fresh run; return its rows."
    return job


def load_roles(spark: SparkSession, source_dir: str, store_root: str | None = None,
               names: Sequence[str] = DEFAULT_ROLES) -> DataFrame:
    """Seed the role dimension; also record how many user rows name each role."""
    run = ShopRun.for_dir(spark, source_dir, store_root, roles=names)
    roles = run.table("roles")
    run.store.replace("role_coverage", name_coverage(run.exports.users, "role", roles, "role_name"))
    return roles


load_order_statuses = _load("order_statuses")
load_categories = _load("categories")
load_manufacturers = _load("manufacturers")
load_suppliers = _load("suppliers")
load_pickup_points = _load("pickup_points")
load_users = _load("users")
load_products = _load("products")
load_orders = _load("shop_orders")
load_order_products = _load("order_products")


def migrate_shop(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Run the whole migration in a fresh run folder; return the row counts."""
    return ShopRun.for_dir(spark, source_dir, store_root).migrate()


def migrate_shop_host_collation(spark: SparkSession, source_dir: str,
                                store_root: str | None = None) -> DataFrame:
    """The whole migration with the host database's case-insensitive text matching.

    Dimension members differing only in case are one member (named by the
    smallest spelling), and every lookup and the known-article check ignore
    case, as the original host compared text. Returns the row counts.
    """
    return ShopRun.for_dir(spark, source_dir, store_root, fold=host_fold).migrate()


def seed_role_values(spark: SparkSession, source_dir: str, store_root: str | None = None,
                     names: Sequence[str] = HOST_ROLES) -> DataFrame:
    """A literal table of ``names`` numbered in list order (default: the host's roles).

    The user rows the names serve are counted per name into ``seed_coverage``.
    """
    run = ShopRun.for_dir(spark, source_dir, store_root)
    seeded = seed_values(spark, names)
    run.store.replace("seed_coverage", name_coverage(run.exports.users, "role", seeded, "name"))
    return seeded
