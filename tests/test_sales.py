"""The as-of join and articles bought together, against brute force on hand-built rows."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

from pyspark.sql import functions as F

from relnorm.operators import join_as_of
from relnorm.plans.sales import count_together, top_partners

START = datetime(2024, 1, 1)


def test_as_of_join_equals_brute_force(spark):
    draw = random.Random(1)
    at = lambda: START + timedelta(hours=draw.randint(0, 3000))
    key = lambda: draw.choice(["hot"] * 5 + ["a", "b", None, "never"])
    rows = [(i, key(), draw.choice([at(), at(), None])) for i in range(400)]
    versions = [(k, at(), draw.randint(1, 3), draw.choice([1, 2, None])) for k in ["hot", "a", "b", None] for _ in range(60)]
    left = spark.createDataFrame(rows, "id int, article string, time timestamp").withColumn("_is", F.lit("own column"))
    right = spark.createDataFrame(versions, "article string, time timestamp, line_no int, price int")
    found = join_as_of(left, right, ["article"], "time", ["line_no", "price"], order=["line_no", "price"], stretch_seconds=86_400)
    assert found.columns == ["id", "article", "time", "_is", "version"]
    got = {r.id: r.version and tuple(r.version) for r in found.collect()}
    for i, article, time in rows:
        earlier = [(t, n, price or 0, price) for a, t, n, price in versions if article and time and a == article and t <= time]
        best = max(earlier, key=lambda v: v[:3], default=None)
        assert got[i] == (best and (best[1], best[3])), (i, article, time)
    assert len(got) == len(rows)


def test_long_orders_are_counted_in_blocks(spark):
    names = [f"A{i:02}" for i in range(23)]
    draw = random.Random(2)
    orders = [sorted(draw.sample(names, draw.choice([0, 1, 2, 5]))) for _ in range(60)] + [names]
    counts = Counter(pair for order in orders for pair in combinations(order, 2))
    pairs = count_together(spark.createDataFrame([(o,) for o in orders], "articles array<string>"), block=4)
    assert {(r.article, r.other_article): r.order_count for r in pairs.collect()} == counts
    both = counts | {(b, a): n for (a, b), n in counts.items()}
    want = {(a, rank, b, n) for a in names for rank, (n, b) in enumerate(sorted((-n, b) for (x, b), n in both.items() if x == a)[:3], 1)}
    assert {(a, rank, b, -n) for a, rank, b, n in map(tuple, top_partners(pairs, 3).collect())} == want


def test_partners_are_limited_before_they_are_moved(spark):
    pairs = spark.createDataFrame([("a", "b", 1)], "article string, other_article string, order_count long")
    plan = top_partners(pairs)._jdf.queryExecution().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
