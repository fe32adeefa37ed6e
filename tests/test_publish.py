"""The published shop: constraints, reasons for what is left out, and all tables changing at once."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from relnorm.plans import publish
from relnorm.plans.shop import migrate_shop
from relnorm.sinks import Snapshot, TableStore, read_snapshot
from relnorm.sources import Exports
from tests.conftest import data_dir


def test_readers_see_all_tables_of_one_state(spark, store_root):
    store = TableStore(spark, store_root)
    first, second = Snapshot(store, "shop"), Snapshot(store, "shop")
    first.write("a", spark.range(1)), first.write("b", spark.range(1)), first.write("step", spark.range(9))
    first.commit(["a", "b"])
    second.write("a", spark.range(2))  # and stopped here
    assert {name: rows.count() for name, rows in read_snapshot(store, "shop").items()} == {"a": 1, "b": 1}
    second.write("b", spark.range(2))
    second.commit(["a", "b"])
    assert {name: rows.count() for name, rows in read_snapshot(store, "shop").items()} == {"a": 2, "b": 2}


def test_reasons_cover_what_is_left_out(spark, store_root):
    store = TableStore(spark, store_root)
    tables = publish.publish_shop(Exports(spark, data_dir("odd")), store)
    seen = read_snapshot(store, publish.PUBLISHED)
    assert {name: rows.count() for name, rows in seen.items()} == {name: rows.count() for name, rows in tables.items()}
    left_out = {(r.table_name, r.record_key, r.reason) for r in seen["left_out"].collect()}
    orders = {str(r.order_id): r for r in seen["shop_orders"].collect()}
    for table, key, reason in left_out:
        if reason in ("unknown_client", "ambiguous_client"):
            assert orders[key].user_id is None
        elif reason == "unknown_pickup_point":
            assert orders[key].pickup_point_id is None
        else:
            assert table != "shop_orders" or key not in orders
    logins = {r.login for r in seen["users"].collect()}
    assert not logins & {key for table, key, _ in left_out if table == "users"}


def test_broken_constraints_are_refused(spark, store_root, monkeypatch):
    exports, store = Exports(spark, data_dir("odd")), TableStore(spark, store_root)
    build = publish.UniqueShop.build

    def with_faults(self):
        tables = build(self)
        return tables | {"users": tables["users"].union(tables["users"]), "pickup_points": tables["pickup_points"].limit(0)}

    monkeypatch.setattr(publish.UniqueShop, "build", with_faults)
    with pytest.raises(ValueError, match="users has a NULL or repeated key.*pickup_point_id names rows that pickup_points lacks"):
        publish.publish_shop(exports, store)
    assert not store.exists(publish.PUBLISHED)


def test_lines_of_a_best_seller_are_summed_in_several_tasks(spark):
    orders = spark.createDataFrame([(str(i), "New", "hot, 1, hot, 2, unknown, 5") for i in range(2000)], "order_id string, status string, items string")
    products = spark.createDataFrame([("hot",), ("cold",)], "article string")
    held = {key: spark.conf.get(key) for key in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        for key, value in zip(held, ("false", "-1")):
            spark.conf.set(key, value)
        lines = publish.UniqueShop(None, None)._lines(orders, {"products": products})
        tasks = lines.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.min("quantity"), F.max("quantity")).collect()
    finally:
        for key, value in held.items():
            spark.conf.set(key, value)
    assert sum(r.n for r in tasks) == 2000 and {r[2] for r in tasks} | {r[3] for r in tasks} == {3}
    assert max(r.n for r in tasks) < 1000
