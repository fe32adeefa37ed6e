"""Sales and operations reports over current orders and loaded products.

A current order is the latest export row of its order number; its lines are
its packed list unpacked as the order line load does (valid quantities, known
articles). A line is priced with its article's current loaded product: the
latest export among rows the product load keeps. Line gross is quantity x
price; line net applies the discount and is rounded half up to cents.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relnorm.functions import explode_pairs, parse_bigint, parse_day_first_date, trim_spaces
from relnorm.operators import broadcast_if_small, latest_per_key
from relnorm.plans.current import current_order_rows, current_products
from relnorm.plans.shop import (
    CLIENT_ROLE_ID,
    DEFAULT_ROLES,
    build_order_products,
    build_pickup_points,
    build_product_dimensions,
    build_products,
    build_roles,
    build_users,
    typed_product_columns,
    users_with_role,
)
from relnorm.sources import Exports

# Statuses of orders that still wait for stock or delivery.
OPEN_STATUSES = ("New", "In delivery")
# Length of the best-seller list.
TOP_PRODUCTS = 100


def line_amounts(quantity, price, discount):
    """(gross, net) of an order line; net rounded half up to cents, NULL price gives NULL."""
    gross = quantity.cast("decimal(10,0)") * price
    # A decimal discount: 100 less a large negative int would not fit an int.
    share = F.lit(100) - F.coalesce(discount, F.lit(0)).cast("decimal(10,0)")
    net = F.round(gross * share / F.lit(100), 2)
    return gross, net


def _money(c):
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)")


class ShopFacts:
    """Loaded dimensions and products, current orders and their priced lines."""

    def __init__(self, exports: Exports):
        self.exports = exports

    @cached_property
    def dimensions(self) -> dict[str, DataFrame]:
        return build_product_dimensions(self.exports.products)

    @cached_property
    def categories(self) -> DataFrame:
        return self.dimensions["categories"]

    @cached_property
    def products(self) -> DataFrame:
        """Loaded product rows with their origin and dimension ids."""
        d = self.dimensions
        return build_products(self.exports.products, d["categories"], d["manufacturers"],
                              d["suppliers"], keep_origin=True)

    @cached_property
    def loaded_product_rows(self) -> DataFrame:
        """The product rows the product load keeps, without looking ids up.

        The dimensions hold every trimmed non-NULL text of their column, so a
        row resolves all three exactly when none of the three is NULL.
        """
        p = self.exports.products
        kept = p.where(trim_spaces("category").isNotNull()
                       & trim_spaces("manufacturer").isNotNull()
                       & trim_spaces("supplier").isNotNull())
        typed = typed_product_columns()
        return kept.select("src_file", "line_no", "exported_at",
                           trim_spaces("article").alias("article"),
                           typed["price"].alias("price"), typed["discount"].alias("discount"),
                           typed["stock"].alias("stock"))

    @cached_property
    def priced_articles(self) -> DataFrame:
        """Current loaded product of every loaded article."""
        return latest_per_key(self.loaded_product_rows, ["article"], ["price", "discount"])

    def current(self, *fields: str) -> DataFrame:
        """Current orders with these fields only, so nothing else is read or shuffled."""
        return current_order_rows(self.exports.orders, fields)

    @cached_property
    def lines(self) -> DataFrame:
        """Priced lines of current orders (known articles, valid quantities)."""
        pairs = (explode_pairs(self.current("items"), "items", ["order_id"])
                 .where(F.col("quantity").isNotNull()))
        priced = pairs.join(broadcast_if_small(self.priced_articles), "article", "inner")
        gross, net = line_amounts(F.col("quantity"), F.col("price"), F.col("discount"))
        return priced.select("order_id", "article", "quantity", "price",
                             gross.alias("gross"), net.alias("net"))

    @cached_property
    def order_totals(self) -> DataFrame:
        return self.lines.groupBy("order_id").agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum("quantity").cast("long").alias("total_quantity"),
            _money("gross").alias("gross_amount"),
            _money("net").alias("net_amount"))

    @cached_property
    def users(self) -> DataFrame:
        return build_users(self.exports.users, build_roles(self.exports.spark, DEFAULT_ROLES))


def _facts(spark: SparkSession, source_dir: str) -> ShopFacts:
    return ShopFacts(Exports(spark, source_dir))


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, quantity, gross and net amount of every current order with lines."""
    return _facts(spark, source_dir).order_totals


def top_products_by_quantity(spark: SparkSession, source_dir: str,
                             top: int = TOP_PRODUCTS) -> DataFrame:
    """The best-selling articles by quantity on current orders, ranked."""
    lines = _facts(spark, source_dir).lines
    per_order = lines.groupBy("article", "order_id").agg(F.sum("quantity").alias("q"))
    per_article = per_order.groupBy("article").agg(
        F.sum("q").cast("long").alias("total_quantity"),
        F.count(F.lit(1)).alias("order_count"))
    best = per_article.orderBy(F.desc("total_quantity"), F.asc("article")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("total_quantity"), F.asc("article")))
    return best.select(rank.cast("int").alias("rank"), "article", "total_quantity", "order_count")


def category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, quantity and net amount of current orders per product category."""
    facts = _facts(spark, source_dir)
    categories = latest_per_key(facts.products, ["article"], ["category_id"])
    lines = facts.lines.join(broadcast_if_small(categories.select("article", "category_id")),
                             "article")
    per_cat = lines.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        _money("net").alias("net_amount"))
    return (per_cat.join(facts.categories, "category_id")
            .select("category_name", "line_count", "total_quantity", "net_amount"))


def daily_orders_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current orders per order date and trimmed status (NULLs are groups too)."""
    cur = _facts(spark, source_dir).current("order_date", "status")
    return (cur.groupBy(parse_day_first_date("order_date").alias("order_date"),
                        trim_spaces("status").alias("status"))
            .agg(F.count(F.lit(1)).alias("order_count")))


def pickup_point_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current orders per pickup point, points without orders included."""
    ex = Exports(spark, source_dir)
    points = build_pickup_points(ex.points)
    counts = (current_order_rows(ex.orders, ["pickup_point"])
              .groupBy(parse_bigint("pickup_point").alias("pickup_point_id"))
              .agg(F.count(F.lit(1)).alias("order_count")))
    return (points.join(counts, "pickup_point_id", "left")
            .select("pickup_point_id", "city",
                    F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count")))


def client_order_history(spark: SparkSession, source_dir: str,
                         client_role_id: int = CLIENT_ROLE_ID) -> DataFrame:
    """Per client user: orders, first and last order date, quantity bought."""
    facts = _facts(spark, source_dir)
    clients = (facts.users.where(F.col("role_id") == F.lit(client_role_id))
               .select(F.col("full_name").alias("_name"), "user_id"))
    orders = facts.current("client_name", "order_date").select("order_id", trim_spaces("client_name").alias("_name"),
                                  parse_day_first_date("order_date").alias("order_date"))
    matched = orders.join(broadcast_if_small(clients), "_name", "inner")
    qty = facts.lines.groupBy("order_id").agg(F.sum("quantity").alias("q"))
    return (matched.join(qty, "order_id", "left").groupBy("user_id").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.coalesce(F.sum("q"), F.lit(0)).cast("long").alias("total_quantity")))


def delivery_lead_time_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from order to delivery per existing pickup point over current orders."""
    ex = Exports(spark, source_dir)
    cur = current_order_rows(ex.orders, ["pickup_point", "order_date", "delivery_date"]).select(
        parse_bigint("pickup_point").alias("pickup_point_id"),
        parse_day_first_date("order_date").alias("od"),
        parse_day_first_date("delivery_date").alias("dd"))
    valid = cur.where(F.col("od").isNotNull() & F.col("dd").isNotNull()
                      & (F.col("dd") >= F.col("od")))
    points = ex.points.select(F.col("line_no").alias("pickup_point_id"))
    valid = valid.join(points, "pickup_point_id", "left_semi")
    lead = F.datediff("dd", "od")
    return valid.groupBy("pickup_point_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.avg(lead).cast("double").alias("avg_days"),
        F.min(lead).cast("int").alias("min_days"),
        F.max(lead).cast("int").alias("max_days"))


def dimension_usage_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded products per category, manufacturer and supplier, unused members too."""
    p = Exports(spark, source_dir).products
    built = build_product_dimensions(p)
    dims = {"category": built["categories"], "manufacturer": built["manufacturers"],
            "supplier": built["suppliers"]}
    products = build_products(p, dims["category"], dims["manufacturer"], dims["supplier"])
    out = None
    for word, dim in dims.items():
        used = products.groupBy(F.col(f"{word}_id").alias("id")).agg(F.count(F.lit(1)).alias("n"))
        part = (dim.select(F.col(f"{word}_id").alias("id"), F.col(f"{word}_name").alias("name"))
                .join(used, "id", "left")
                .select(F.lit(word).alias("dimension"), "id", "name",
                        F.coalesce("n", F.lit(0)).cast("long").alias("product_count")))
        out = part if out is None else out.unionByName(part)
    return out


def users_per_role(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded users per role, roles without users included."""
    ex = Exports(spark, source_dir)
    roles = build_roles(spark, DEFAULT_ROLES)
    users = users_with_role(ex.users, roles)
    counts = users.groupBy("role_id").agg(F.count(F.lit(1)).alias("n"))
    return (roles.join(counts, "role_id", "left")
            .select("role_id", "role_name", F.coalesce("n", F.lit(0)).cast("long").alias("user_count")))


def open_orders_vs_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Articles whose quantity on open orders exceeds the current stock (or stock unknown)."""
    facts = _facts(spark, source_dir)
    open_ids = (facts.current("status").where(trim_spaces("status").isin(*OPEN_STATUSES))
                .select("order_id"))
    demand = (facts.lines.join(open_ids, "order_id", "left_semi")
              .groupBy("article").agg(F.sum("quantity").cast("long").alias("open_quantity")))
    stock = current_products(facts.exports.products).select("article", "stock")
    joined = demand.join(stock, "article", "left")
    return (joined.where(F.col("stock").isNull() | (F.col("open_quantity") > F.col("stock")))
            .select("article", "open_quantity", "stock",
                    (F.col("open_quantity") - F.col("stock")).cast("long").alias("shortfall")))


def monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, quantity and net amount per calendar month of the order date."""
    facts = _facts(spark, source_dir)
    months = (facts.current("order_date")
              .select("order_id", F.trunc(parse_day_first_date("order_date"), "month").alias("month"))
              .where(F.col("month").isNotNull()))
    totals = facts.order_totals.select("order_id", "total_quantity", "net_amount")
    return (months.join(totals, "order_id", "left").groupBy("month").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum("total_quantity"), F.lit(0)).cast("long").alias("total_quantity"),
        _money("net_amount").alias("net_amount")))


def merged_lines(order_lines: DataFrame) -> DataFrame:
    """One line per (order, article) with summed quantity and the number merged."""
    return order_lines.groupBy("order_id", "article").agg(
        F.sum("quantity").cast("long").alias("quantity"),
        F.count(F.lit(1)).alias("line_count"))


def _order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    facts = _facts(spark, source_dir)
    known = broadcast_if_small(facts.loaded_product_rows.select("article").distinct())
    return build_order_products(facts.exports.orders, known)


def merged_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with repeated articles of an order merged."""
    return merged_lines(_order_lines(spark, source_dir))


def pack_lines(merged: DataFrame) -> DataFrame:
    """Pack merged lines into one ``article, quantity, ...`` text per order, by article."""
    pairs = F.array_sort(F.collect_list(F.struct("article", "quantity")))
    packed = merged.groupBy("order_id").agg(pairs.alias("_pairs"))
    tokens = F.flatten(F.transform("_pairs", lambda p: F.array(
        p["article"], p["quantity"].cast("string"))))
    return packed.select("order_id", F.array_join(tokens, ", ").alias("items"),
                         F.size("_pairs").cast("int").alias("pair_count"))


def pack_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spreadsheet-style packed lists of the merged order lines, one per order."""
    return pack_lines(merged_lines(_order_lines(spark, source_dir)))
