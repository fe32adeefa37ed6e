"""Histories of values across repeated exports: prices and order statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relnorm.functions import parse_grouped_decimal, trim_spaces
from relnorm.operators import change_points
from relnorm.operators.latest import EXPORT_ORDER
from relnorm.plans.shop import order_rows_with_id
from relnorm.sources import Exports


def price_versions(product_rows: DataFrame) -> DataFrame:
    """Per trimmed article, one row per run of unchanged price, in export order."""
    rows = (product_rows.where(F.col("article").isNotNull())
            .dropDuplicates(["src_file", "line_no"])
            .select(trim_spaces("article").alias("article"), *EXPORT_ORDER,
                    parse_grouped_decimal("price").alias("price")))
    starts = change_points(rows, ["article"], list(EXPORT_ORDER), "price", "exported_at")
    return starts.select("article", F.col("exported_at").alias("valid_from"),
                         F.col("_next_start").alias("valid_to"), "price")


def price_change_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product's price history: one row per period with an unchanged price."""
    return price_versions(Exports(spark, source_dir).products)


def status_entries(order_rows: DataFrame) -> DataFrame:
    """Per order, one row per status change in export order, numbered from 1."""
    rows = (order_rows_with_id(order_rows).dropDuplicates(["src_file", "line_no"])
            .select(F.col("order_key").alias("order_id"), *EXPORT_ORDER,
                    trim_spaces("status").alias("status")))
    starts = change_points(rows, ["order_id"], list(EXPORT_ORDER), "status", "exported_at")
    return starts.select("order_id", F.col("_seq").alias("seq"), "status",
                         F.col("exported_at").alias("since"))


def order_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's status changes across exports, in time order."""
    return status_entries(Exports(spark, source_dir).orders)
