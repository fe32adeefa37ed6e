"""Resumable, incremental and re-runnable loads."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from relnorm.functions import utc_date
from relnorm.operators import latest_per_key
from relnorm.plans import current
from relnorm.plans.shop import ShopRun
from relnorm.sinks import BucketedTable, LatestTable, TableStore
from relnorm.sources import Exports
from tests.conftest import data_dir


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_stopped_order_load_resumes_to_the_same_table(spark, store_root):
    orders = Exports(spark, data_dir("sf0.01")).orders
    full = _rows(current.current_orders(orders))
    store = TableStore(spark, store_root)
    current.load_order_files(store, orders, files_per_batch=100, stop_after_batches=1)
    done = store.read(current.LEDGER).count()
    assert 0 < done < orders.select("src_file").distinct().count()
    current.load_order_files(store, orders, files_per_batch=150, stop_after_batches=1)
    assert store.read(current.LEDGER).count() > done
    assert _rows(current.load_order_files(store, orders, files_per_batch=150)) == full
    # Merging everything again changes nothing.
    current.merge_current_orders(store, orders)
    assert _rows(current.stored_current_orders(store)) == full


def test_category_keys_stay_fixed_when_extended(spark, store_root):
    products = Exports(spark, data_dir("sf0.01")).products
    once = _rows(current.extend_category_keys(TableStore(spark, store_root + "/a"), products))
    store = TableStore(spark, store_root + "/b")
    day = utc_date("exported_at")
    cut = products.select(F.percentile_approx(F.unix_date(day), 0.5)).first()[0]
    early = products.where(F.unix_date(day) <= cut)
    first = {r.category_name: r.category_id for r in current.extend_category_keys(store, early).collect()}
    both = current.extend_category_keys(store, products)
    assert _rows(both) == once
    assert all(first[n] == i for n, i in ((r.category_name, r.category_id) for r in both.collect())
               if n in first)


def _stopped_at(monkeypatch, store, writes):
    """Let the store fail at its write number ``writes``."""
    real, left = store._write_part, [writes]

    def write(*args, **kwargs):
        left[0] -= 1
        if left[0] < 0:
            raise InterruptedError
        return real(*args, **kwargs)

    monkeypatch.setattr(store, "_write_part", write)


def test_merge_leaves_other_buckets_alone(spark, store_root):
    orders = Exports(spark, data_dir("sf0.01")).orders
    table = BucketedTable(TableStore(spark, store_root), "orders", "order_id")
    latest = lambda rows: latest_per_key(rows, ["order_id"], ["status"])
    table.merge(current.current_orders(orders), latest)
    before = table.places()
    table.merge(current.current_orders(orders.where("order_id rlike '^[0-9]+$'").limit(3)), latest)
    changed = {b for b, path in table.places().items() if before[b] != path}
    assert 1 <= len(changed) <= 3 < len(before)
    assert _rows(table.read(current.CURRENT_ORDER_SCHEMA)) == _rows(current.current_orders(orders))


def test_a_merge_writes_its_own_rows_until_the_table_doubles(spark, store_root):
    """Made-up exports of orders: each batch holds new orders and later or earlier rows of old ones."""
    store = TableStore(spark, store_root)
    table = LatestTable(store, "t", ["id"], ["status"])
    held, parts = {}, []
    for day in range(12):
        batch = [(i, f"f{day % 5}", i, datetime(2024, 1, 1 + day % 5), f"s{day}") for i in range(day * 100, day * 100 + 3000 // (day + 1))]
        for row in batch:
            held[row[0]] = max(held.get(row[0], (datetime.min,)), (row[3], row[1], row[2], row[4]))
        table.merge(spark.createDataFrame(batch, "id long, src_file string, line_no long, exported_at timestamp, status string").coalesce(1))
        parts.append(len(store.part_sizes("t")))
        assert {r.id: (r.exported_at, r.src_file, r.line_no, r.status) for r in table.read().collect()} == held
    assert parts[0] == 1 and max(parts) > 2 and any(after < before for before, after in zip(parts, parts[1:]))
