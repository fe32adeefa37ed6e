"""Migration behaviour on small made-up exports, and reruns on the test tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from relnorm.plans import shop
from relnorm.plans.shop import ShopRun
from relnorm.schemas import ORDER_ROWS, USER_ROWS
from relnorm.sinks import TableStore
from relnorm.sources import Exports
from tests.conftest import data_dir

T0 = dt.datetime(2024, 1, 1)


def _users(spark):
    # Made-up users: a name held by an administrator and a client, one held by two
    # clients, one held only by a manager. Passwords are dummies.
    rows = [("Administrator", "Same Name", "a1@example.com", "x"),
            ("Client", "Same Name ", "c1@example.com", "x"),
            ("Client", "Twin", "c2@example.com", "x"),
            ("Client", "Twin", "c3@example.com", "x"),
            ("Manager", "Staff Only", "m1@example.com", "x"),
            ("client", "Lower Role", "c4@example.com", "x")]
    data = [("u.csv", i + 1, T0, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, USER_ROWS)


def _orders(spark, names):
    data = [("o.csv", i + 1, T0, str(100 + i), "A, 1", "01.02.2024", "03.02.2024", "1", n, "123",
             "New") for i, n in enumerate(names)]
    return spark.createDataFrame(data, ORDER_ROWS)


def test_client_lookup_is_filtered_to_clients(spark):
    users = shop.build_users(_users(spark), shop.build_roles(spark))
    assert users.count() == 5
    statuses = spark.createDataFrame([(1, "New")], "status_id long, status_name string")
    orders = _orders(spark, ["Same Name", "Nobody", "Staff Only", "Twin", None])
    got = shop.build_shop_orders(orders, users, statuses).collect()
    by_order = {}
    for r in got:
        by_order.setdefault(r.order_id, []).append(r.user_id)
    client = {r.full_name: r.user_id for r in users.where("role_id = 3").collect()}
    assert by_order[100] == [client["Same Name"]]
    assert by_order[101] == [None] and by_order[102] == [None] and by_order[104] == [None]
    assert len(by_order[103]) == 2 and None not in by_order[103]


def test_order_with_null_status_is_dropped_but_its_lines_stay(spark):
    data = [("o.csv", 1, T0, "7", "A, 2", "01.02.2024", None, "1", "X", "1", None)]
    orders = spark.createDataFrame(data, ORDER_ROWS)
    statuses = shop.build_order_statuses(orders)
    users = shop.build_users(_users(spark), shop.build_roles(spark))
    assert shop.build_shop_orders(orders, users, statuses).count() == 0
    products = spark.createDataFrame([("A",)], "article string")
    assert [tuple(r) for r in shop.build_order_products(orders, products).collect()] == [(7, "A", 2)]


def test_migration_twice_gives_the_same_tables(spark, store_root):
    exports = Exports(spark, data_dir("sf0.001"))
    store = TableStore(spark, store_root)
    first = {r.table_name: r.row_count for r in ShopRun(exports, store).migrate().collect()}
    snap = {t: sorted(map(tuple, store.read(t).collect()), key=repr) for t in shop.TABLE_ORDER}
    second = {r.table_name: r.row_count for r in ShopRun(exports, store).migrate().collect()}
    assert first == second
    for t in shop.TABLE_ORDER:
        assert sorted(map(tuple, store.read(t).collect()), key=repr) == snap[t]
        assert store.read(t).count() == first[t]


def test_host_collation_ignores_case(spark, store_root):
    run = ShopRun(Exports(spark, data_dir("sf0.01")), TableStore(spark, store_root),
                  fold=shop.host_fold)
    statuses = [r.status_name for r in run.table("order_statuses").collect()]
    assert len({s.lower() for s in statuses}) == len(statuses)
    exact = ShopRun.for_dir(spark, data_dir("sf0.01"), store_root)
    assert run.table("users").count() >= exact.table("users").count()


def test_literal_table_keeps_texts_unchanged(spark):
    names = ["Администратор", " padded ", "Администратор"]
    got = shop.seed_values(spark, names).orderBy("id").collect()
    assert [(r.id, r.name) for r in got] == [(1, names[0]), (2, names[1]), (3, names[2])]
    assert shop.seed_values(spark, []).count() == 0


def test_loaded_products_are_typed(spark, store_root):
    products = shop.load_products(spark, data_dir("sf0.01"), store_root)
    assert dict(products.dtypes)["price"] == "decimal(18,2)"
    assert products.where(F.col("category_id").isNull()).count() == 0
