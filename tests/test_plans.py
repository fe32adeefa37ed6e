"""Physical plan checks: no Python in the loads, no shuffle in unpacking, pushdown."""

from __future__ import annotations

from relnorm.functions import explode_pairs
from relnorm.plans import shop
from relnorm.sources import Exports
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_unpacking_needs_no_shuffle_and_no_python(spark):
    orders = Exports(spark, data_dir("sf0.01")).orders
    plan = _plan(explode_pairs(orders, "items", ["src_file", "line_no"]))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan
    assert "ReadSchema: struct<src_file:string,line_no:bigint,items:string>" in \
        explode_pairs(orders, "items", ["src_file", "line_no"])._jdf.queryExecution() \
        .simpleString()


def test_order_load_broadcasts_dimensions_and_pushes_filters(spark, store_root):
    run = shop.ShopRun.for_dir(spark, data_dir("sf0.01"), store_root)
    df = shop.build_shop_orders(run.exports.orders, run.table("users"), run.table("order_statuses"))
    plan = _plan(df)
    assert "EvalPython" not in plan
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "BroadcastHashJoin" in text
    assert "EqualTo(role_id,3)" in text


def test_order_line_load_has_no_python(spark, store_root):
    run = shop.ShopRun.for_dir(spark, data_dir("sf0.01"), store_root)
    df = shop.build_order_products(run.exports.orders, run.table("products"))
    assert "EvalPython" not in _plan(df)


def test_report_lines_broadcast_the_size_checked_side(spark):
    from relnorm.plans.reports import ShopFacts

    lines = ShopFacts(Exports(spark, data_dir("sf0.01"))).lines
    text = lines._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_current_rows_aggregate_partially_before_the_shuffle(spark):
    from relnorm.plans.current import current_orders

    text = current_orders(Exports(spark, data_dir("sf0.01")).orders)._jdf.queryExecution() \
        .explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "partial_max" in text
