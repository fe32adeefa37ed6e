"""Approximate reports stay within their stated error; samples are reproducible."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from relnorm.functions import trim_spaces, utc_date
from relnorm.plans import approx, current
from relnorm.plans.reports import ShopFacts
from relnorm.plans.shop import build_order_products
from relnorm.sources import Exports
from tests.conftest import data_dir


def test_distinct_clients_within_five_percent(spark):
    sf = data_dir("sf0.01")
    got = {r.month: r.approx_clients for r in approx.approx_distinct_clients_monthly(spark, sf).collect()}
    rows = Exports(spark, sf).orders.select(F.trunc(utc_date("exported_at"), "month").alias("m"),
                                            trim_spaces("client_name").alias("n"))
    exact = {r.m: r.c for r in rows.where("n IS NOT NULL").groupBy("m")
             .agg(F.count_distinct("n").alias("c")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_quantiles_within_one_percent_of_rank(spark):
    sf = data_dir("sf0.01")
    got = approx.approx_quantity_quantiles(spark, sf).collect()
    facts = ShopFacts(Exports(spark, sf))
    values = sorted(r.quantity for r in build_order_products(facts.exports.orders, facts.products)
                    .select("quantity").collect())
    n = len(values)
    assert sorted(r.p for r in got) == [0.5, 0.9, 0.99, 0.999]
    for r in got:
        target = math.ceil(r.p * n)
        positions = [i + 1 for i, v in enumerate(values) if v == r.quantity]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_heavy_articles_reported_by_share(spark):
    sf = data_dir("sf0.01")
    got = {r.article: r.approx_pairs for r in approx.approx_heavy_articles(spark, sf).collect()}
    rows = (Exports(spark, sf).orders.select("src_file", "line_no", "items")
            .dropDuplicates(["src_file", "line_no"]))
    pairs = current.list_pairs(rows)
    total = pairs.count()
    exact = {r.article: r["count"] for r in pairs.groupBy("article").count().collect()}
    for a, c in exact.items():
        if c >= 0.01 * total:
            assert a in got
        if c < 0.005 * total:
            assert a not in got
    assert all(abs(got[a] - exact[a]) <= 0.001 * total for a in got)


def test_sample_size_and_reproducibility(spark):
    sf = data_dir("sf0.01")
    n = current.current_orders(Exports(spark, sf).orders).count()
    a = approx.sample_current_orders(spark, sf)
    b = approx.sample_current_orders(spark, sf)
    c = approx.sample_current_orders(spark, sf, seed=99)
    ids = sorted(r.order_id for r in a.collect())
    assert ids == sorted(r.order_id for r in b.collect())
    assert ids != sorted(r.order_id for r in c.collect())
    assert len(set(ids)) == len(ids)
    assert abs(len(ids) - 0.01 * n) <= max(4 * math.sqrt(n * 0.0099), 3)
