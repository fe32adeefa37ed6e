"""Streams restart from their checkpoints without loss or double counting."""

from __future__ import annotations

import os
from datetime import datetime

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from relnorm.operators import distinct_lines
from relnorm.plans import current, quality
from relnorm.plans.reports import ShopFacts
from relnorm.plans.shop import build_order_products
from relnorm.sinks import TableStore
from relnorm.sources import Exports
from relnorm.streaming import orders as so
from tests.conftest import data_dir


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture()
def landing(store_root):
    """Order export files arriving in three parts, the first part delivered twice."""
    table = pq.read_table(os.path.join(data_dir("sf0.01"), "order_rows.parquet"))
    files = sorted(set(table.column("src_file").to_pylist()))
    cuts = [files[: len(files) // 3], files[len(files) // 3: 2 * len(files) // 3],
            files[2 * len(files) // 3:]]
    folder = os.path.join(store_root, "landing")
    os.makedirs(folder)

    def deliver(i: int, name: str) -> None:
        part = table.filter(pc.is_in(table.column("src_file"), value_set=pa.array(cuts[i])))
        pq.write_table(part, os.path.join(folder, name))

    return folder, deliver


def _stream(spark, folder):
    return so.order_stream(spark, folder, max_files_per_trigger=1)


def test_current_orders_stream_restarts(spark, store_root, landing):
    folder, deliver = landing
    store = TableStore(spark, os.path.join(store_root, "s"))
    deliver(1, "order_rows_b.parquet")
    deliver(0, "order_rows_a.parquet")
    so.run_current_orders(store, _stream(spark, folder))
    deliver(2, "order_rows_c.parquet")
    deliver(0, "order_rows_a_again.parquet")
    got = so.run_current_orders(store, _stream(spark, folder))
    want = current.current_orders(Exports(spark, data_dir("sf0.01")).orders)
    assert _rows(got) == _rows(want)


def test_order_lines_stream_adds_no_line_twice(spark, store_root, landing):
    folder, deliver = landing
    store = TableStore(spark, os.path.join(store_root, "s"))
    ex = Exports(spark, data_dir("sf0.01"))
    known = store.replace("known", ShopFacts(ex).products.select("article").distinct())
    deliver(0, "order_rows_a.parquet")
    so.run_order_lines(store, _stream(spark, folder), known)
    deliver(1, "order_rows_b.parquet")
    deliver(2, "order_rows_c.parquet")
    deliver(0, "order_rows_a_again.parquet")
    got = so.run_order_lines(store, _stream(spark, folder), known)
    want = build_order_products(distinct_lines(ex.orders), known)
    assert _rows(got.select("order_id", "article", "quantity")) == _rows(want)
    assert got.groupBy("src_file", "line_no", "pair_no").count().where("count > 1").count() == 0


def test_daily_counts_stream_counts_each_line_once(spark, store_root, landing):
    folder, deliver = landing
    store = TableStore(spark, os.path.join(store_root, "s"))
    deliver(0, "order_rows_a.parquet")
    deliver(1, "order_rows_b.parquet")
    so.run_daily_status_counts(store, _stream(spark, folder))
    deliver(2, "order_rows_c.parquet")
    got = so.run_daily_status_counts(store, _stream(spark, folder))
    orders = Exports(spark, data_dir("sf0.01")).orders
    total = orders.select("src_file", "line_no").distinct().count()
    assert got.agg(F.sum("row_count")).first()[0] == total
    assert got.groupBy("day", "status").count().where("count > 1").count() == 0


def test_validation_stream_quarantines_failing_rows(spark, store_root, landing):
    folder, deliver = landing
    store = TableStore(spark, os.path.join(store_root, "s"))
    ex = Exports(spark, data_dir("sf0.01"))
    deliver(0, "order_rows_a.parquet")
    so.run_order_validation(store, _stream(spark, folder), ex.points)
    deliver(1, "order_rows_b.parquet")
    deliver(2, "order_rows_c.parquet")
    deliver(0, "order_rows_a_again.parquet")
    got = so.run_order_validation(store, _stream(spark, folder), ex.points)
    want = quality.order_row_reasons(ex.orders, ex.points)
    assert _rows(got) == _rows(want)
    staged = store.read("order_rows_staged")
    assert staged.count() + got.count() == ex.orders.select("src_file", "line_no").distinct().count()


def test_copies_in_one_batch_and_late_days_are_counted_right(spark, store_root):
    """Days arrive as 20, 10, 21, then a copy of 10 and one more row for it, with a restart before each."""
    folder = os.path.join(store_root, "landing")
    os.makedirs(folder)
    store = TableStore(spark, os.path.join(store_root, "s"))
    schema = spark.read.parquet(os.path.join(data_dir("sf0.001"), "order_rows.parquet")).schema

    def deliver(name: str, day: int, lines: range) -> None:
        rows = [{"src_file": f"orders_{day}", "line_no": i, "exported_at": datetime(2025, 1, day, 12), "status": "New"} for i in lines]
        frame = spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows * 2], schema)
        pq.write_table(frame.toArrow(), os.path.join(folder, name))

    for number, (day, lines, total) in enumerate([(20, range(5), 5), (10, range(5), 10), (21, range(5), 15), (23, range(1), 16), (10, range(6), 17)]):
        deliver(f"order_rows_{number}.parquet", day, lines)
        got = so.run_daily_status_counts(TableStore(spark, store.root), _stream(spark, folder))
        assert got.agg(F.sum("row_count")).first()[0] == total
    closed = {r.day.day: r.row_count for r in store.read("daily_status_closed").collect()}
    assert closed == {10: 5, 20: 5, 21: 5}
    assert [(r.day.day, r.row_count) for r in store.read("daily_status_corrections").collect()] == [(10, 1)]


def test_export_folder_of_part_files_streams(spark, store_root):
    folder = os.path.join(store_root, "big")
    orders = Exports(spark, data_dir("sf0.01")).orders
    orders.repartition(4).write.parquet(os.path.join(folder, "order_rows.parquet"))
    rows = so.export_stream(spark, folder)
    got = so.run_current_orders(TableStore(spark, os.path.join(store_root, "s")), rows)
    assert _rows(got) == _rows(current.current_orders(orders))


def test_seen_lines_are_kept_as_ranges(spark, store_root, monkeypatch):
    """Made-up file lines in several batches: late, repeated and overlapping ones."""
    monkeypatch.setattr(so, "BLOCK_LINES", 10)
    store, seen = TableStore(spark, store_root), set()
    batches = [[("a", i) for i in range(1, 31)], [("a", 5), ("a", 31), ("b", 7), ("b", 9), ("b", 9)], [("b", 8), ("a", 40), ("b", 7)], []]
    for number, lines in enumerate(batches):
        batch = spark.createDataFrame([(*line, "x") for line in lines], "src_file string, line_no long, status string")
        for _ in range(2):  # a batch that is tried again finds the same
            new = so.first_arrivals(store, "t", batch, number)
            assert {(r.src_file, r.line_no) for r in new.collect()} == set(lines) - seen
            so.remember(store, "t", new, number)
        seen |= set(lines)
    ranges = {(r.src_file, r.first_line, r.last_line) for r in store.read("t_seen").collect()}
    assert {("a", 1, 9), ("a", 10, 19), ("a", 20, 29), ("b", 7, 7), ("b", 9, 9), ("b", 8, 8)} <= ranges
    assert len(ranges) == 9
