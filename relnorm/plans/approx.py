"""Approximate statistics and reproducible samples.

Sketches merge partial results before any shuffle, so a month or article
holding a large share of the rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relnorm.functions import trim_spaces, utc_date
from relnorm.operators import broadcast_if_small
from relnorm.session import materialize
from relnorm.plans.current import current_orders, list_pairs
from relnorm.plans.reports import ShopFacts
from relnorm.plans.shop import build_order_products
from relnorm.sources import Exports

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Probabilities reported by the quantile report.
QUANTILE_PROBABILITIES = (0.5, 0.9, 0.99, 0.999)
# Quantile sketch accuracy: rank error is at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000
# Share of all pairs from which an article counts as heavy.
HEAVY_SHARE = 0.01
# Default audit sample: fraction of orders and seed.
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240101


def approx_distinct_clients_monthly(spark: SparkSession, source_dir: str,
                                    rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct client names per UTC month of export."""
    rows = Exports(spark, source_dir).orders.select(
        F.trunc(utc_date("exported_at"), "month").alias("month"),
        trim_spaces("client_name").alias("name"))
    return (rows.where(F.col("name").isNotNull()).groupBy("month")
            .agg(F.approx_count_distinct("name", rsd).cast("long").alias("approx_clients")))


def quantiles(df: DataFrame, col: str, probabilities: Sequence[float] = QUANTILE_PROBABILITIES,
              accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row per probability ``p`` with an approximate quantile of ``col``."""
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    est = df.agg(F.percentile_approx(col, probs, accuracy).alias("_q"))
    return est.select(F.inline(F.arrays_zip(probs.alias("p"), F.col("_q").alias("quantity"))))


def approx_quantity_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quantiles of order line quantities."""
    facts = ShopFacts(Exports(spark, source_dir))
    known = broadcast_if_small(facts.loaded_product_rows.select("article").distinct())
    lines = build_order_products(facts.exports.orders, known)
    return quantiles(lines, "quantity").select(F.col("p").cast("double"),
                                               F.col("quantity").cast("int"))


def approx_heavy_articles(spark: SparkSession, source_dir: str,
                          share: float = HEAVY_SHARE) -> DataFrame:
    """Articles in at least ``share`` of all packed pairs, with their pair counts.

    Counts come from one partial-then-final aggregation, so they are exact.
    The per-article counts are checkpointed, and the total is summed from
    them, so the order lists are read and unpacked once.
    """
    rows = (Exports(spark, source_dir).orders.select("src_file", "line_no", "items")
            .dropDuplicates(["src_file", "line_no"]))
    pairs = list_pairs(rows).select("article")
    counts = materialize(pairs.groupBy("article").agg(F.count(F.lit(1)).alias("approx_pairs")))
    total = counts.agg(F.sum("approx_pairs")).first()[0] or 0
    return counts.where(F.col("approx_pairs") >= F.lit(share * total))


def hash_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a seeded hash of ``key``.

    The same seed and keys give the same sample however the data is split.
    """
    buckets = 1 << 30
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(buckets))
    return df.where(u < F.lit(int(fraction * buckets)))


def sample_current_orders(spark: SparkSession, source_dir: str,
                          fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """A reproducible random sample of current orders for manual audit."""
    cur = current_orders(Exports(spark, source_dir).orders)
    return hash_sample(cur, "order_id", fraction, seed)
