"""Operators against brute-force Python versions on small built rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from relnorm.operators import (
    assign_dense_keys,
    assign_dense_keys_apart,
    change_points,
    distinct_lines,
    extract_dimension,
    frequent_values,
    join_spread,
    keep_known,
    latest_per_key,
    resolve_key,
)


def _rows(n: int, seed: int = 7):
    rnd = random.Random(seed)
    names = ["a", "b", "B", "ä", "", None, "zz", "a "]
    return [(rnd.choice(names), rnd.randint(0, 20), f"s{rnd.randint(0, 3)}") for _ in range(n)]


def test_dense_keys_match_a_sort_on_both_paths(spark):
    rows = _rows(300)
    df = spark.createDataFrame(rows, "name string, n int, s string")
    order = ["name", "n", "s"]
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1], r[2]))
    for kw in ({}, {"single_task_rows": 0, "rows_per_partition": 17}):
        for parts in (1, 5):
            keyed = assign_dense_keys(df.repartition(parts), order, "id", **kw)
            got = sorted(keyed.collect(), key=lambda r: r.id)
            assert [r.id for r in got] == list(range(1, len(rows) + 1))
            assert [(r.name, r.n, r.s) for r in got] == want


def test_keys_ranked_apart_are_the_same(spark):
    rows = [(*row, f"note {i % 7}") for i, row in enumerate(_rows(300))]
    df = spark.createDataFrame(rows, "name string, n int, s string, note string")
    numbered = lambda keyed: sorted((r.id, r.name or "", r.n, r.note) for r in keyed.collect())
    want = numbered(assign_dense_keys(df, ["name", "n", "note"], "id"))
    for kw in ({}, {"single_task_rows": 0, "rows_per_partition": 17}):
        assert numbered(assign_dense_keys_apart(df.repartition(3), ["name", "n"], "note", "id", **kw)) == want


def test_dense_keys_start_offset(spark):
    df = spark.createDataFrame([("x",), ("y",)], "k string")
    got = sorted((r.k, r.id) for r in assign_dense_keys(df, ["k"], "id", start=10).collect())
    assert got == [("x", 10), ("y", 11)]


def test_latest_per_key_picks_greatest_export(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [("k1", t, "f1", 1, "old"), ("k1", t, "f2", 1, "new"), ("k1", t, "f1", 9, "mid"),
            ("k2", t, "f1", 1, "only"), ("k3", t + dt.timedelta(days=1), "a", 1, "late"),
            ("k3", t, "z", 99, "early"), ("k3", t, "z", 99, "early")]
    df = spark.createDataFrame(rows, "k string, exported_at timestamp, src_file string, "
                                     "line_no long, v string")
    got = {r.k: r.v for r in latest_per_key(df, ["k"], ["v"]).collect()}
    assert got == {"k1": "new", "k2": "only", "k3": "late"}


def test_distinct_lines_keeps_one_copy(spark):
    rows = [("f", 1, "x"), ("f", 1, "x"), ("f", 2, "y"), ("g", 1, "x")]
    df = spark.createDataFrame(rows, "src_file string, line_no long, v string")
    assert sorted(distinct_lines(df).collect()) == sorted(set(rows))


def _brute_changes(rows):
    out = []
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for k, rs in by_key.items():
        rs.sort(key=lambda r: (r[1], r[2], r[3]))
        starts = [r for i, r in enumerate(rs) if i == 0 or rs[i - 1][4] != r[4]]
        for i, r in enumerate(starts):
            nxt = starts[i + 1][1] if i + 1 < len(starts) else None
            out.append((k, r[1], nxt, r[4], i + 1))
    return sorted(out, key=repr)


def test_change_points_match_brute_force_with_a_hot_key(spark):
    rnd = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(600):
        key = "hot" if i % 3 else f"k{i % 11}"
        ts = base + dt.timedelta(hours=rnd.randint(0, 24 * 40))
        rows.append((key, ts, f"f{rnd.randint(0, 2)}", i, rnd.choice(["New", "Done", None])))
    df = spark.createDataFrame(rows, "k string, exported_at timestamp, src_file string, "
                                     "line_no long, v string")
    got = change_points(df, ["k"], ["exported_at", "src_file", "line_no"], "v", "exported_at")
    got = sorted(((r.k, r.exported_at, r._next_start, r.v, r._seq) for r in got.collect()),
                 key=repr)
    assert got == _brute_changes(rows)


def test_dimension_extraction_exact_and_folded(spark):
    df = spark.createDataFrame([("a",), ("  a ",), ("A",), (" ",), (None,), ("b",)], "c string")
    exact = sorted((r.id, r.name) for r in extract_dimension(df, "c", "id", "name").collect())
    assert exact == [(1, ""), (2, "A"), (3, "a"), (4, "b")]
    folded = extract_dimension(df, "c", "id", "name", fold=F.lower).collect()
    assert sorted((r.id, r.name) for r in folded) == [(1, ""), (2, "A"), (3, "b")]


def test_lookups_inner_left_and_semi(spark):
    dim = spark.createDataFrame([(1, "x"), (2, "y"), (3, "y")], "id long, name string")
    facts = spark.createDataFrame([(" x ",), ("y",), ("q",), (None,)], "t string")
    inner = sorted((r.t, r.id) for r in resolve_key(facts, dim, "t", "name", "id").collect())
    assert inner == [(" x ", 1), ("y", 2), ("y", 3)]
    left = resolve_key(facts, dim, "t", "name", "id", how="left").collect()
    assert len(left) == 5 and sum(r.id is None for r in left) == 2
    known = spark.createDataFrame([("y",), ("y",), (None,)], "t string")
    assert [r.t for r in keep_known(facts, known, "t").collect()] == ["y"]


def test_several_dimensions_from_one_scan_equal_single_ones(spark):
    from relnorm.operators import extract_dimensions

    rows = [("a", "X"), (" b", "x"), ("A", None), (None, "y"), ("b ", "X ")]
    df = spark.createDataFrame(rows, "c string, m string")
    many = extract_dimensions(df, {"c": ("c", "id", "name"), "m": ("m", "id", "name")})
    for word in ("c", "m"):
        one = extract_dimension(df, word, "id", "name")
        assert sorted(map(tuple, many[word].collect())) == sorted(map(tuple, one.collect()))
    folded = extract_dimensions(df, {"m": ("m", "id", "name")}, fold=F.lower)["m"]
    assert sorted(map(tuple, folded.collect())) == [(1, "X"), (2, "y")]


def test_join_with_frequent_keys_equals_a_plain_join(spark):
    """Half of the rows have one name; without adaptive help no task holds all of them."""
    names = ["hot"] * 500 + ["warm"] * 40 + [f"n{i % 300}" for i in range(460)] + [None] * 20
    left = spark.createDataFrame(list(enumerate(names)), "id long, name string").repartition(4)
    right = spark.createDataFrame([("hot", 1), ("hot", 2), ("n1", 3), ("unused", 4), (None, 5)], "name string, user_id long")
    assert {r.name for r in frequent_values(left, "name", 0.03).collect()} == {"hot", "warm"}
    held = {key: spark.conf.get(key) for key in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        for how in ("left_semi", "inner", "left"):
            joined = join_spread(left, right, "name", how)
            assert sorted(joined.collect(), key=repr) == sorted(left.join(right, "name", how).collect(), key=repr)
        tasks = joined.where("name = 'hot'").groupBy(F.spark_partition_id()).count().collect()
        assert len(tasks) >= 6 and max(r["count"] for r in tasks) < 500
    finally:
        for key, value in held.items():
            spark.conf.set(key, value)
