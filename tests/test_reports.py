"""Report helpers: packing order lines is undone exactly by unpacking."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from relnorm.plans import reports
from relnorm.plans.shop import build_order_products
from relnorm.sources import Exports
from tests.conftest import data_dir


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_pack_then_unpack_gives_back_the_lines(spark):
    facts = reports.ShopFacts(Exports(spark, data_dir("sf0.01")))
    merged = reports.merged_lines(build_order_products(facts.exports.orders,
                                                      facts.loaded_product_rows))
    packed = reports.pack_lines(merged)
    as_rows = packed.select(F.col("order_id").cast("string").alias("order_id"), "items",
                            F.lit("f").alias("src_file"), F.col("order_id").alias("line_no"),
                            F.current_timestamp().alias("exported_at"))
    again = reports.merged_lines(build_order_products(as_rows, facts.loaded_product_rows))
    assert _rows(again) == _rows(merged.withColumn("line_count", F.lit(1).cast("long")))
    assert packed.where(F.col("pair_count") < 1).count() == 0


def test_line_amounts_round_half_up(spark):
    df = spark.createDataFrame([(1, "0.05", 10), (3, "1.25", None), (-1, "0.05", 10)],
                               "q int, p string, d int")
    gross, net = reports.line_amounts(F.col("q"), F.col("p").cast("decimal(18,2)"), F.col("d"))
    got = [(str(r.g), str(r.n)) for r in df.select(gross.alias("g"), net.alias("n")).collect()]
    assert got == [("0.05", "0.05"), ("3.75", "3.75"), ("-0.05", "-0.05")]


def test_discounts_at_both_ends_of_int_are_priced(spark):
    rows = spark.createDataFrame([(2, Decimal("1.50"), -2147483648), (2, Decimal("1.50"), 2147483647), (2, Decimal("1.50"), None)],
                                 "quantity int, price decimal(18,2), discount int")
    nets = rows.select(reports.line_amounts(rows["quantity"], rows["price"], rows["discount"])[1].alias("net")).collect()
    assert [r.net for r in nets] == [Decimal("64424512.44"), Decimal("-64424506.41"), Decimal("3.00")]
