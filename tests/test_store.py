"""The versioned table store: replace, append, micro-batch parts, vacuum."""

from __future__ import annotations

import os

from relnorm.sinks import TableStore


def test_replace_append_and_batches(spark, store_root):
    store = TableStore(spark, store_root)
    a = spark.createDataFrame([(1,), (2,)], "x int")
    assert not store.exists("t")
    assert sorted(r.x for r in store.replace("t", a).collect()) == [1, 2]
    assert store.row_counts["t"] == 2
    store.append("t", spark.createDataFrame([(3,)], "x int"))
    assert sorted(r.x for r in store.read("t").collect()) == [1, 2, 3]
    # Replacing reads the old rows and writes a new generation: no path is overwritten.
    store.replace("t", store.read("t").where("x > 1"))
    assert sorted(r.x for r in store.read("t").collect()) == [2, 3]
    store.write_batch("t", spark.createDataFrame([(9,)], "x int"), 5)
    store.write_batch("t", spark.createDataFrame([(9,)], "x int"), 5)
    assert sorted(r.x for r in store.read("t").collect()) == [2, 3, 9]


def test_failed_batch_attempt_is_retried_beside_it(spark, store_root):
    store = TableStore(spark, store_root)
    store.replace("t", spark.createDataFrame([(1,)], "x int"))
    # A crashed attempt: the folder exists but was never committed.
    os.makedirs(os.path.join(store_root, "t", "g000001", "b000000000007"))
    store.write_batch("t", spark.createDataFrame([(7,)], "x int"), 7)
    store.write_batch("t", spark.createDataFrame([(7,)], "x int"), 7)
    assert sorted(r.x for r in store.read("t").collect()) == [1, 7]


def test_uncommitted_generation_is_ignored(spark, store_root):
    store = TableStore(spark, store_root)
    store.replace("t", spark.createDataFrame([(1,)], "x int"))
    os.makedirs(os.path.join(store_root, "t", "g000009", "p000000"))
    assert [r.x for r in store.read("t").collect()] == [1]


def test_vacuum_removes_only_own_old_generations(spark, store_root):
    store = TableStore(spark, store_root)
    for i in range(3):
        store.replace("t", spark.createDataFrame([(i,)], "x int"))
    store.vacuum("t", keep=1)
    assert sorted(os.listdir(os.path.join(store_root, "t"))) == ["g000003"]
    other = TableStore(spark, store_root)
    other.vacuum("t", keep=0)
    assert sorted(os.listdir(os.path.join(store_root, "t"))) == ["g000003"]
