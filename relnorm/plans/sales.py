"""Sales questions that the loaded tables alone can't answer.

Prices change after an order is placed, so past sales are valued at the price of their day; and
what clients buy together only shows across whole orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relnorm.functions import explode_pairs, parse_day_first_date, trim_spaces, utc_date
from relnorm.operators import broadcast_if_small, join_as_of, keep_known
from relnorm.plans.current import current_order_rows
from relnorm.plans.reports import ShopFacts, line_amounts
from relnorm.plans.shop import typed_product_columns
from relnorm.sources import Exports

# Suggestions per article.
SUGGESTIONS = 5
# Articles of one order whose pairs are formed together.
BLOCK_ARTICLES = 200


def current_lines(exports: Exports, **columns) -> DataFrame:
    """Lines of current orders (known articles, valid quantities).

    ``columns`` names columns of the order rows to add, with what to make of them.
    """
    known = ShopFacts(exports).loaded_product_rows.select("article").distinct()
    orders = current_order_rows(exports.orders, ["items", *columns]).select("order_id", "items", *(c.alias(n) for n, c in columns.items()))
    pairs = explode_pairs(orders, "items", ["order_id", *columns]).where(F.col("quantity").isNotNull())
    return keep_known(pairs, broadcast_if_small(known), "article")


def sales_at_order_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every current order line at the price and discount exported last by its order date."""
    exports = Exports(spark, source_dir)
    lines = current_lines(exports, order_date=parse_day_first_date("order_date"), status=trim_spaces("status"))
    typed = typed_product_columns()
    versions = exports.products.select(
        "src_file", "line_no", "exported_at", utc_date("exported_at").alias("order_date"), trim_spaces("article").alias("article"),
        typed["price"].alias("price"), typed["discount"].alias("discount"))
    priced = join_as_of(lines, versions, ["article"], "order_date", ["price", "discount"], as_name="product")
    _, net = line_amounts(F.col("quantity"), F.col("product.price"), F.col("product.discount"))
    return priced.select("order_id", "pair_no", "order_date", "status", "article", "quantity", "product.price", "product.discount",
                         net.cast("decimal(38,2)").alias("net_amount"))


def count_together(baskets: DataFrame, block: int = BLOCK_ARTICLES) -> DataFrame:
    """(article, other_article, order_count) for articles that stand in one of the arrays ``articles``.

    Each pair is given once, the smaller article first. The arrays hold different articles in
    order. A long one is cut into blocks, and each two blocks are a row of their own, so the pairs
    of one huge order are formed and counted by many tasks.
    """
    last = F.floor((F.size("articles") - 1) / block).cast("int")
    pieces = baskets.where(F.size("articles") > 1).select("articles", F.explode(F.sequence(F.lit(0), last)).alias("one"), last.alias("last"))
    pieces = pieces.select("articles", "one", F.explode(F.sequence("one", "last")).alias("two"))
    part = lambda number: F.slice("articles", F.col(number) * block + 1, F.lit(block))
    spread = pieces.select(part("one").alias("these"), part("two").alias("those")).repartition("these", "those")
    pairs = spread.select(F.explode("these").alias("article"), "those").select("article", F.explode("those").alias("other_article"))
    return pairs.where("article < other_article").groupBy("article", "other_article").agg(F.count("*").alias("order_count"))


def top_partners(counts: DataFrame, k: int = SUGGESTIONS) -> DataFrame:
    """The ``k`` most frequent partners of each article, ties to the smaller one.

    Spark keeps ``k`` rows per article and task before it moves them, however many partners one has.
    """
    both = F.explode(F.array(*(F.struct(F.col(a).alias("article"), F.col(b).alias("other_article"))
                               for a, b in (("article", "other_article"), ("other_article", "article")))))
    pairs = counts.select(both.alias("pair"), "order_count").select("pair.*", "order_count")
    rank = F.row_number().over(Window.partitionBy("article").orderBy(F.desc("order_count"), "other_article"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("article", "rank", "other_article", "order_count")


def also_bought_articles(spark: SparkSession, source_dir: str, k: int = SUGGESTIONS) -> DataFrame:
    """For each article the ``k`` others that most current orders hold together with it."""
    # An order's list was one cell, so its articles fit into one again.
    baskets = current_lines(Exports(spark, source_dir)).groupBy("order_id").agg(F.sort_array(F.collect_set("article")).alias("articles"))
    return top_partners(count_together(baskets), k)
