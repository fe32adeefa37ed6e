"""Current state from repeated exports, keys, and parsing reports.

Exports repeat: files are loaded twice, and orders, products and users are
exported again later with new values. The current row of a key is the one
exported last (ties to the greater file name, then line). Current tables are
kept in the store and merged batch by batch: merging keeps, per key, the
greater of the stored row and the batch's row, so merging the same rows again,
in any order or split, gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relnorm.functions import (
    explode_pairs,
    parse_day_first_date,
    parse_grouped_decimal,
    parse_int,
    trim_spaces,
    utc_date,
)
from relnorm.operators import assign_dense_keys, broadcast_if_small, distinct_lines, latest_per_key
from relnorm.plans.shop import order_rows_with_id
from relnorm.schemas import ORDER_FIELDS
from relnorm.session import materialize
from relnorm.sinks import BucketedTable, LatestTable, TableStore
from relnorm.sources import Exports


# -- current rows --------------------------------------------------------------
def current_order_rows(order_rows: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """The current export row of every integer order number, with ``fields`` (default: all).

    ``order_id`` becomes the bigint order number. The fields travel packed in one struct,
    which Spark can't prune, so name only those needed.
    """
    rows = order_rows_with_id(order_rows)
    fields = [c for c in ORDER_FIELDS if c != "order_id"] if fields is None else list(fields)
    cur = latest_per_key(rows, ["order_key"], fields)
    return cur.withColumnRenamed("order_key", "order_id")


CURRENT_ORDER_COLUMNS = ("order_id", "src_file", "line_no", "exported_at", "status")


def current_orders(order_rows: DataFrame) -> DataFrame:
    """One row per order: the current row's origin and its trimmed status."""
    rows = order_rows_with_id(order_rows)
    cur = latest_per_key(rows, ["order_key"], {"status": trim_spaces("status")})
    return cur.withColumnRenamed("order_key", "order_id").select(*CURRENT_ORDER_COLUMNS)


def current_products(product_rows: DataFrame) -> DataFrame:
    """One row per trimmed article: export origin, typed price and stock."""
    rows = (product_rows.where(F.col("article").isNotNull())
            .withColumn("_article", trim_spaces("article")))
    cur = latest_per_key(rows, ["_article"], {"price": parse_grouped_decimal("price"),
                                              "stock": parse_int("stock")})
    return cur.withColumnRenamed("_article", "article")


def current_users(user_rows: DataFrame) -> DataFrame:
    """One row per trimmed login: export origin, trimmed role and name (no password)."""
    rows = (user_rows.where(F.col("login").isNotNull())
            .withColumn("_login", trim_spaces("login")))
    cur = latest_per_key(rows, ["_login"], {"role": trim_spaces("role"),
                                            "full_name": trim_spaces("full_name")})
    return cur.withColumnRenamed("_login", "login")


# -- merging into stored current tables ------------------------------------------
CURRENT_ORDER_SCHEMA = "order_id bigint, src_file string, line_no bigint, exported_at timestamp, status string"


def _orders_table(store: TableStore) -> LatestTable:
    return LatestTable(store, "current_orders", ["order_id"], ["status"],
                       "order_id bigint, exported_at timestamp, src_file string, line_no bigint, status string")


def stored_current_orders(store: TableStore) -> DataFrame:
    """The current-orders table as merged so far."""
    return _orders_table(store).read().select(*CURRENT_ORDER_COLUMNS)


def merge_current_orders(store: TableStore, order_rows: DataFrame) -> DataFrame:
    """Merge order export rows into the stored current-orders table, writing about as much as they hold."""
    _orders_table(store).merge(current_orders(order_rows))
    return stored_current_orders(store)


def current_orders_by_bucket_merge(spark: SparkSession, source_dir: str, store_root: str | None = None,
                                   batches: int = 4) -> DataFrame:
    """Merge order exports, batch by batch, into current orders divided by order number.

    Only the buckets that hold orders of a batch are rewritten, so the files of others can be
    cached or copied elsewhere. Files are dealt into ``batches`` by their names. Returns the table
    with each row's bucket.
    """
    table = BucketedTable(TableStore.for_new_run(spark, store_root), "current_orders_by_bucket", "order_id")
    orders = Exports(spark, source_dir).orders
    for batch in range(batches):
        rows = orders.where(F.pmod(F.hash("src_file"), F.lit(batches)) == batch)
        table.merge(current_orders(rows), lambda merged: latest_per_key(merged, ["order_id"], ["status"]))
    return table.read(CURRENT_ORDER_SCHEMA).select(table.bucket().alias("bucket"), *CURRENT_ORDER_COLUMNS)


def current_orders_upsert(spark: SparkSession, source_dir: str,
                          store_root: str | None = None) -> DataFrame:
    """Merge the order exports into a current-orders table keyed by order number."""
    store = TableStore.for_new_run(spark, store_root)
    return merge_current_orders(store, Exports(spark, source_dir).orders)


def current_products_upsert(spark: SparkSession, source_dir: str,
                            store_root: str | None = None) -> DataFrame:
    """Merge the product exports into a current-products table keyed by article."""
    store = TableStore.for_new_run(spark, store_root)
    table = LatestTable(store, "current_products", ["article"], ["price", "stock"])
    table.merge(current_products(Exports(spark, source_dir).products))
    return table.read().select("article", "exported_at", "price", "stock")


def current_users_upsert(spark: SparkSession, source_dir: str,
                         store_root: str | None = None) -> DataFrame:
    """Merge the user exports into a current-users table keyed by login."""
    store = TableStore.for_new_run(spark, store_root)
    table = LatestTable(store, "current_users", ["login"], ["role", "full_name"])
    table.merge(current_users(Exports(spark, source_dir).users))
    return table.read().select("login", "exported_at", "role", "full_name")


# -- resumable file-by-file load -------------------------------------------------
LEDGER = "current_orders_files"


LEDGER_SCHEMA = "src_file string"
STAGED = "current_orders_staged"


def load_order_files(store: TableStore, order_rows: DataFrame, files_per_batch: int = 128,
                     stop_after_batches: int | None = None) -> DataFrame:
    """Merge order files into the current orders in export order, recording each batch's files.

    Files already in the ledger are skipped, so a stopped run resumes with the next file. The
    remaining files are numbered by earliest export time, then name, and their rows staged once,
    partitioned by batch, so each merge reads only its own. A batch's files are recorded after
    its merge; if a run stops in between, the batch is merged again, which changes nothing.
    """
    files = order_rows.groupBy("src_file").agg(F.min("exported_at").alias("first_export"))
    todo = files.join(store.read(LEDGER, LEDGER_SCHEMA), "src_file", "left_anti")
    numbered = assign_dense_keys(todo, ["first_export", "src_file"], "file_no")
    batches = materialize(numbered.select(
        "src_file", F.floor((F.col("file_no") - 1) / files_per_batch).cast("int").alias("load_batch")))
    last = batches.agg(F.max("load_batch")).first()[0]
    if last is None:
        return stored_current_orders(store)
    staged = store.replace(STAGED, order_rows.join(broadcast_if_small(batches), "src_file"),
                           partition_by=["load_batch"])
    for b in range(last + 1):
        if stop_after_batches is not None and b >= stop_after_batches:
            break
        merge_current_orders(store, staged.where(F.col("load_batch") == F.lit(b)))
        store.append(LEDGER, batches.where(F.col("load_batch") == F.lit(b)).select("src_file"))
    return stored_current_orders(store)


def resumable_order_load(spark: SparkSession, source_dir: str, store_root: str | None = None,
                         files_per_batch: int = 128) -> DataFrame:
    """Load the order files that the store hasn't recorded yet, in export order."""
    store = TableStore.for_new_run(spark, store_root)
    return load_order_files(store, Exports(spark, source_dir).orders, files_per_batch)


# -- copies, keys and parsing reports ---------------------------------------------
def dedupe_export_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows with copies of a file line (same file and line number) removed."""
    return distinct_lines(Exports(spark, source_dir).orders)


def dense_order_row_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number distinct order file lines 1..n by file name, then line number."""
    lines = Exports(spark, source_dir).orders.select("src_file", "line_no").distinct()
    return assign_dense_keys(lines, ["src_file", "line_no"], "row_key")


def list_pairs(rows: DataFrame, keys: Sequence[str] = ("src_file", "line_no")) -> DataFrame:
    """Every pair of every packed list, numbered, bad quantities kept as NULL."""
    return explode_pairs(rows, "items", list(keys))


def unpack_order_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """All pairs of all order lists (copies counted once), for inspection."""
    rows = (Exports(spark, source_dir).orders.select("src_file", "line_no", "items")
            .dropDuplicates(["src_file", "line_no"]))
    return list_pairs(rows).select("src_file", "line_no", "pair_no", "article",
                                   "quantity_text", "quantity")


def parse_grouped_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct price text and its two-place decimal value (NULL if unparsable)."""
    texts = (Exports(spark, source_dir).products.select(F.col("price").alias("price_text"))
             .where(F.col("price_text").isNotNull()).distinct())
    return texts.withColumn("price", parse_grouped_decimal("price_text"))


def parse_day_first_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct order or delivery date text and its date (NULL if no real date)."""
    orders = Exports(spark, source_dir).orders
    texts = (orders.select(F.explode(F.array("order_date", "delivery_date")).alias("date_text"))
             .where(F.col("date_text").isNotNull()).distinct())
    return texts.withColumn("value", parse_day_first_date("date_text"))


def extract_category_ignore_case(spark: SparkSession, source_dir: str) -> DataFrame:
    """Categories where spellings differing only in case are one member."""
    names = (Exports(spark, source_dir).products
             .select(trim_spaces("category").alias("name")).where(F.col("name").isNotNull()))
    members = (names.groupBy(F.lower("name").alias("_folded"))
               .agg(F.min("name").alias("category_name"),
                    F.count_distinct("name").cast("int").alias("spellings")))
    keyed = assign_dense_keys(members.select("category_name", "spellings"),
                              ["category_name"], "category_id")
    return keyed.select("category_id", "category_name", "spellings")


# -- stable category keys across runs ----------------------------------------------
CATEGORY_KEYS = "category_keys"


def category_first_seen(product_rows: DataFrame) -> DataFrame:
    """Each trimmed category name with the UTC day it was first exported."""
    return (product_rows.select(trim_spaces("category").alias("category_name"),
                                utc_date("exported_at").alias("day"))
            .where(F.col("category_name").isNotNull())
            .groupBy("category_name").agg(F.min("day").alias("first_seen")))


def extend_category_keys(store: TableStore, product_rows: DataFrame) -> DataFrame:
    """Give names not yet in the key table the next ids, by first day then name.

    Existing ids never change; new ids continue from the highest id given.
    """
    seen = category_first_seen(product_rows)
    start = 1
    if store.exists(CATEGORY_KEYS):
        known = store.read(CATEGORY_KEYS)
        seen = seen.join(known.select("category_name"), "category_name", "left_anti")
        start = (known.agg(F.max("category_id")).first()[0] or 0) + 1
    new = assign_dense_keys(seen, ["first_seen", "category_name"], "category_id", start=start)
    store.append(CATEGORY_KEYS, new.select("category_name", "category_id", "first_seen"))
    return store.read(CATEGORY_KEYS)


def incremental_category_keys(spark: SparkSession, source_dir: str,
                              store_root: str | None = None) -> DataFrame:
    """Category ids fixed at first appearance, kept in the store's key table."""
    store = TableStore.for_new_run(spark, store_root)
    return extend_category_keys(store, Exports(spark, source_dir).products)

