"""What became of every exported value: loaded, lost from a loaded row, or lost with its row.

Each export table is read once. The row filters and conversions of the loads are column
conditions; only the clients' names must be looked up, and for that the order rows are first
summed by name, so a name that very many orders carry is one row of the lookup.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relnorm.functions import parse_bigint, parse_day_first_date, parse_int, trim_spaces
from relnorm.plans.shop import CLIENT_ROLE_ID, DEFAULT_ROLES, PRODUCT_DIMENSIONS, build_roles, typed_product_columns, users_with_role
from relnorm.schemas import ORDER_FIELDS, PRODUCT_FIELDS, USER_FIELDS
from relnorm.sources import Exports

POINT_FIELDS = ("postal_code", "city", "street", "house")
FIGURES = ("value_count", "loaded", "row_lost")


def _sums(fields: tuple[str, ...], row_loaded: Column, converted: dict[str, Column]) -> list[Column]:
    """For each field how many values there are, how many reach their column, and how many go with their row."""
    found = []
    for field in fields:
        value = F.col(field).isNotNull()
        kept = value & row_loaded & (converted[field].isNotNull() if field in converted else F.lit(True))
        counts = (F.count_if(condition).alias(name) for condition, name in zip((value, kept, value & ~row_loaded), FIGURES))
        found.append(F.struct(*counts).alias(field))
    return found


def _account(table: str, fields: tuple[str, ...], summed: DataFrame) -> DataFrame:
    """One row per source column from rows of its figures."""
    total = summed.agg(*(F.struct(*(F.coalesce(F.sum(f"{c}.{name}"), F.lit(0)).alias(name) for name in FIGURES)).alias(c) for c in fields))
    column = lambda c: F.struct(F.lit(c).alias("source_column"), *(F.col(f"{c}.{name}").alias(name) for name in FIGURES))
    columns = total.select(F.inline(F.array(*map(column, fields))))
    lost = F.col("value_count") - F.col("loaded") - F.col("row_lost")
    return columns.select(F.lit(table).alias("source_table"), "source_column", "value_count", "loaded", lost.alias("value_lost"), "row_lost")


def account_for_values(exports: Exports) -> DataFrame:
    """One row per source column of the four exports: value_count, loaded, value_lost, row_lost."""
    roles = build_roles(exports.spark, DEFAULT_ROLES)
    points = exports.points.agg(*_sums(POINT_FIELDS, F.lit(True), {}))
    users = exports.users.agg(*_sums(USER_FIELDS, F.coalesce(trim_spaces("role").isin(*DEFAULT_ROLES), F.lit(False)), {}))
    # Every name that isn't NULL is in its dimension.
    complete = reduce(Column.__and__, (F.col(text).isNotNull() for text, _, _ in PRODUCT_DIMENSIONS.values()))
    products = exports.products.agg(*_sums(PRODUCT_FIELDS, complete, typed_product_columns()))

    fields = tuple(c for c in ORDER_FIELDS if c != "items")
    converted = {"order_date": parse_day_first_date("order_date"), "delivery_date": parse_day_first_date("delivery_date"),
                 "pickup_point": parse_bigint("pickup_point"), "receive_code": parse_int("receive_code")}
    row_loaded = parse_bigint("order_id").isNotNull() & F.col("status").isNotNull()
    by_name = exports.orders.groupBy(trim_spaces("client_name").alias("full_name")).agg(*_sums(fields, row_loaded, converted))
    clients = users_with_role(exports.users, roles).where(F.col("role_id") == CLIENT_ROLE_ID)
    clients = clients.select("full_name").distinct().withColumn("known", F.lit(True))
    orders = by_name.join(clients, "full_name", "left").withColumn(
        "client_name", F.col("client_name").withField("loaded", F.when(F.col("known"), F.col("client_name.loaded")).otherwise(0)))

    tables = {"point_rows": (POINT_FIELDS, points), "product_rows": (PRODUCT_FIELDS, products), "user_rows": (USER_FIELDS, users), "order_rows": (fields, orders)}
    return reduce(DataFrame.union, (_account(name, *parts) for name, parts in tables.items()))


def migration_value_losses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account for every exported value, column by column, to sign off the migration."""
    return account_for_values(Exports(spark, source_dir))
