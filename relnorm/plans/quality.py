"""Data-quality checks: what the loads would drop, and why.

Each check returns one row per failing input with every reason, sorted and
without repeats, or counts rows per reason. Copies of a file line (equal
source file and line number) are counted once unless a check says otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relnorm.functions import (
    blank_or_null,
    explode_pairs,
    fold_case,
    is_integer_text,
    is_plain_decimal_text,
    normalize_name,
    parse_bigint,
    parse_day_first_date,
    parse_int,
    split_tokens,
    trim_spaces,
    utc_date,
)
from relnorm.operators import broadcast_if_small, distinct_lines
from relnorm.plans.current import current_order_rows
from relnorm.plans.shop import (
    CLIENT_ROLE_ID,
    DEFAULT_ROLES,
    build_order_products,
    build_order_statuses,
    build_product_dimensions,
    build_pickup_points,
    build_roles,
    build_users,
    order_rows_with_id,
    users_with_role,
)
from relnorm.plans.reports import OPEN_STATUSES, ShopFacts
from relnorm.sinks import TableStore
from relnorm.sources import Exports

POSTAL_CODE = r"^[0-9]{6}\z"
ADDRESS = ("postal_code", "city", "street", "house")
# Default lateness, in days, beyond which an order export counts as late.
MAX_DAYS_LATE = 7


def reasons(checks: dict[str, Column]) -> Column:
    """Sorted array of the names whose check is true (NULL checks count as false)."""
    flagged = [F.when(cond, F.lit(name)) for name, cond in sorted(checks.items())]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*flagged))))


def _failing(df: DataFrame, keep: Sequence[str], checks: dict[str, Column]) -> DataFrame:
    return (df.select(*keep, reasons(checks).alias("reasons"))
            .where(F.size("reasons") > 0))


# -- row validations -------------------------------------------------------------
def point_row_reasons(point_rows: DataFrame) -> DataFrame:
    """Point rows with their failing checks (copies are impossible: line_no is unique)."""
    points = point_rows.select("line_no", *[trim_spaces(c).alias(c) for c in ADDRESS])
    firsts = (points.groupBy(*ADDRESS).agg(F.min("line_no").alias("_first"))
              .select("_first", *[F.col(c).alias(f"_k_{c}") for c in ADDRESS]))
    on = None
    for c in ADDRESS:
        e = F.col(c).eqNullSafe(F.col(f"_k_{c}"))
        on = e if on is None else on & e
    joined = points.join(firsts, on, "left")
    checks = {
        "bad_postal_code": F.coalesce(~F.col("postal_code").rlike(POSTAL_CODE), F.lit(True)),
        "no_city": blank_or_null("city"),
        "no_street": blank_or_null("street"),
        "no_house": blank_or_null("house"),
        "duplicate_address": F.col("line_no") > F.col("_first"),
    }
    return _failing(joined, ["line_no"], checks)


def validate_point_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickup point rows with a bad postal code, missing parts or a repeated address."""
    return point_row_reasons(Exports(spark, source_dir).points)


def order_row_reasons(order_rows: DataFrame, point_rows: DataFrame) -> DataFrame:
    """Order rows (copies counted once) with every failing check."""
    return order_reasons(distinct_lines(order_rows), point_rows)


def order_reasons(rows: DataFrame, point_rows: DataFrame, keep: Sequence[str] | None = None,
                  failing_only: bool = True) -> DataFrame:
    """Reasons of each order row (rows taken as they are; works on streams too)."""
    points = point_rows.select(F.col("line_no").alias("_point"))
    rows = rows.withColumn("_pp", parse_bigint("pickup_point"))
    rows = rows.join(points, rows["_pp"] == points["_point"], "left")
    od, dd = parse_day_first_date("order_date"), parse_day_first_date("delivery_date")
    whole_point = F.coalesce(is_integer_text("pickup_point"), F.lit(False))
    checks = {
        "bad_order_id": ~F.coalesce(is_integer_text("order_id"), F.lit(False)),
        "no_status": blank_or_null("status"),
        "bad_order_date": od.isNull(),
        "bad_delivery_date": dd.isNull(),
        "delivery_before_order": dd < od,
        "bad_pickup_point": ~whole_point,
        "unknown_pickup_point": whole_point & F.col("_point").isNull(),
        "no_client": blank_or_null("client_name"),
        "no_items": F.col("items").isNull(),
    }
    keep = list(keep or ["src_file", "line_no", "order_id"])
    if failing_only:
        return _failing(rows, keep, checks)
    return rows.select(*keep, reasons(checks).alias("reasons"))


def validate_order_rows(spark: SparkSession, source_dir: str,
                        store_root: str | None = None) -> DataFrame:
    """Order rows failing the order load's checks; written to a quarantine table."""
    ex = Exports(spark, source_dir)
    store = TableStore.for_new_run(spark, store_root)
    return store.replace("order_rows_quarantine", order_row_reasons(ex.orders, ex.points))


def product_row_reasons(product_rows: DataFrame) -> DataFrame:
    """Product rows (copies counted once) with every failing check."""
    rows = distinct_lines(product_rows)
    checks = {
        "no_article": blank_or_null("article"),
        "bad_price": F.coalesce(~is_plain_decimal_text("price"), F.lit(True)),
        "bad_discount": F.col("discount").isNotNull() & parse_int("discount").isNull(),
        "bad_stock": F.col("stock").isNotNull() & parse_int("stock").isNull(),
        "no_category": F.col("category").isNull(),
        "no_manufacturer": F.col("manufacturer").isNull(),
        "no_supplier": F.col("supplier").isNull(),
    }
    return _failing(rows, ["src_file", "line_no", "article"], checks)


def validate_product_rows(spark: SparkSession, source_dir: str,
                          store_root: str | None = None) -> DataFrame:
    """Product rows the product load would drop or lose values of; quarantined."""
    store = TableStore.for_new_run(spark, store_root)
    rows = product_row_reasons(Exports(spark, source_dir).products)
    return store.replace("product_rows_quarantine", rows)


def user_row_reasons(user_rows: DataFrame, roles: Sequence[str] = DEFAULT_ROLES) -> DataFrame:
    """User rows (copies counted once) with every failing check; no passwords."""
    rows = distinct_lines(user_rows)
    checks = {
        "unknown_role": F.coalesce(~trim_spaces("role").isin(*roles), F.lit(True)),
        "no_login": blank_or_null("login"),
        "no_name": blank_or_null("full_name"),
    }
    return _failing(rows, ["src_file", "line_no", "login"], checks)


def validate_user_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """User rows with an unknown role or without login or name (no passwords)."""
    return user_row_reasons(Exports(spark, source_dir).users)


# -- load outcomes ---------------------------------------------------------------
def _misses(rows: DataFrame, text: str, names: DataFrame, name_col: str, word: str) -> DataFrame:
    counted = (rows.groupBy(trim_spaces(text).alias("value"))
               .agg(F.count(F.lit(1)).alias("row_count")))
    known = names.select(F.col(name_col).alias("value"))
    return (counted.join(known, "value", "left_anti")
            .select(F.lit(word).alias("dimension"), "value", "row_count"))


def dimension_lookup_misses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text values (NULL included) that match no member of their dimension, counted."""
    ex = Exports(spark, source_dir)
    dims = build_product_dimensions(ex.products)
    parts = [
        _misses(ex.users, "role", build_roles(spark, DEFAULT_ROLES), "role_name", "role"),
        _misses(ex.orders, "status", build_order_statuses(ex.orders), "status_name", "status"),
        _misses(ex.products, "category", dims["categories"], "category_name", "category"),
        _misses(ex.products, "manufacturer", dims["manufacturers"], "manufacturer_name",
                "manufacturer"),
        _misses(ex.products, "supplier", dims["suppliers"], "supplier_name", "supplier"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def order_load_reconciliation(spark: SparkSession, source_dir: str,
                              client_role_id: int = CLIENT_ROLE_ID) -> DataFrame:
    """How many staging order rows were dropped, unmatched, or matched once or more."""
    ex = Exports(spark, source_dir)
    statuses = build_order_statuses(ex.orders).select(F.col("status_name").alias("_status"),
                                                      F.lit(True).alias("_known"))
    users = users_with_role(ex.users, build_roles(spark, DEFAULT_ROLES))
    clients = (users.where(F.col("role_id") == F.lit(client_role_id))
               .groupBy(F.col("full_name").alias("_name")).agg(F.count(F.lit(1)).alias("_k")))
    rows = ex.orders.select(parse_bigint("order_id").alias("_id"),
                            trim_spaces("status").alias("_status"),
                            trim_spaces("client_name").alias("_name"))
    rows = (rows.join(broadcast_if_small(statuses), "_status", "left")
            .join(broadcast_if_small(clients), "_name", "left"))
    k = F.coalesce(F.col("_k"), F.lit(0))
    outcome = (F.when(F.col("_id").isNull(), "dropped_bad_order_id")
               .when(F.col("_known").isNull(), "dropped_no_status")
               .when(k == 0, "no_client").when(k == 1, "one_client")
               .otherwise("several_clients"))
    out_rows = (F.when(F.col("_id").isNull() | F.col("_known").isNull(), 0)
                .when(k == 0, 1).otherwise(k))
    return (rows.select(outcome.alias("outcome"), out_rows.alias("_out"))
            .groupBy("outcome").agg(F.count(F.lit(1)).alias("input_rows"),
                                    F.sum("_out").cast("long").alias("output_rows")))


def order_line_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Packed list entries the order line load drops, counted by reason."""
    ex = Exports(spark, source_dir)
    rows = order_rows_with_id(ex.orders).where(F.col("items").isNotNull())
    unpaired = (rows.where(F.size(split_tokens("items")) % 2 == 1)
                .select(F.lit("unpaired_token").alias("reason")))
    pairs = explode_pairs(rows, "items", [])
    known = ShopFacts(ex).loaded_product_rows.select("article").distinct().withColumn("_known", F.lit(True))
    pairs = pairs.join(broadcast_if_small(known), "article", "left")
    reason = (F.when(F.col("quantity").isNull(), "bad_quantity")
              .when(F.col("_known").isNull(), "unknown_article"))
    bad = pairs.select(reason.alias("reason")).where(F.col("reason").isNotNull())
    return (unpaired.unionByName(bad).groupBy("reason")
            .agg(F.count(F.lit(1)).alias("entry_count")))


def orphan_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines whose order number is absent from the loaded orders."""
    ex = Exports(spark, source_dir)
    lines = build_order_products(ex.orders, ShopFacts(ex).loaded_product_rows)
    # Every status text is a member of its dimension, so an order loads if it has one.
    loaded = order_rows_with_id(ex.orders).where(trim_spaces("status").isNotNull())
    orphans = lines.join(loaded.select(F.col("order_key").alias("order_id")), "order_id", "left_anti")
    return orphans.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("long").alias("total_quantity"))


def invalid_pickup_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct pickup point texts of order rows that name no pickup point."""
    ex = Exports(spark, source_dir)
    points = ex.points.select(F.col("line_no").alias("_point"))
    rows = ex.orders.select(trim_spaces("pickup_point").alias("pickup_point"),
                            parse_bigint("pickup_point").alias("_pp"))
    bad = rows.join(points, rows["_pp"] == points["_point"], "left_anti")
    return bad.groupBy("pickup_point").agg(F.count(F.lit(1)).alias("row_count"))


def ambiguous_client_names(spark: SparkSession, source_dir: str,
                           client_role_id: int = CLIENT_ROLE_ID) -> DataFrame:
    """Client names held by several client users, with the order rows naming them."""
    ex = Exports(spark, source_dir)
    users = users_with_role(ex.users, build_roles(spark, DEFAULT_ROLES))
    shared = (users.where(F.col("role_id") == F.lit(client_role_id))
              .groupBy("full_name").agg(F.count(F.lit(1)).alias("client_count"))
              .where(F.col("client_count") >= 2))
    named = (ex.orders.select(trim_spaces("client_name").alias("full_name"))
             .join(broadcast_if_small(shared.select("full_name")), "full_name", "left_semi")
             .groupBy("full_name").agg(F.count(F.lit(1)).alias("order_rows_count")))
    return (shared.join(named, "full_name", "left")
            .select("full_name", "client_count",
                    F.coalesce("order_rows_count", F.lit(0)).cast("long").alias("order_rows_count")))


def dimension_case_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension texts that differ only in case or edge spaces, per folded value."""
    ex = Exports(spark, source_dir)
    sources = [(ex.products, "category"), (ex.products, "manufacturer"),
               (ex.products, "supplier"), (ex.orders, "status")]
    out = None
    for df, col in sources:
        part = (df.where(F.col(col).isNotNull())
                .select(F.lit(col).alias("dimension"), fold_case(col).alias("folded"),
                        F.col(col).alias("_raw")))
        out = part if out is None else out.unionByName(part)
    spellings = out.groupBy("dimension", "folded", "_raw").agg(F.count(F.lit(1)).alias("_n"))
    return (spellings.groupBy("dimension", "folded")
            .agg(F.array_sort(F.collect_list("_raw")).alias("variants"),
                 F.sum("_n").cast("long").alias("row_count"))
            .where(F.size("variants") >= 2))


def duplicate_export_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per export table: rows, file lines held more than once, and the extra rows."""
    ex = Exports(spark, source_dir)
    out = None
    for name, df in (("product_rows", ex.products), ("user_rows", ex.users),
                     ("order_rows", ex.orders)):
        groups = df.groupBy("src_file", "line_no").agg(F.count(F.lit(1)).alias("n"))
        part = groups.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
            F.count(F.when(F.col("n") >= 2, 1)).cast("long").alias("copy_groups"),
            F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("extra_rows"),
        ).select(F.lit(name).alias("table_name"), "total_rows", "copy_groups", "extra_rows")
        out = part if out is None else out.unionByName(part)
    return out


def late_order_exports(spark: SparkSession, source_dir: str,
                       max_days: int = MAX_DAYS_LATE) -> DataFrame:
    """Order rows exported more than ``max_days`` after their order date."""
    rows = distinct_lines(Exports(spark, source_dir).orders)
    late = rows.select("src_file", "line_no", "order_id",
                       parse_day_first_date("order_date").alias("order_date"),
                       utc_date("exported_at").alias("_day"))
    late = late.withColumn("days_late", F.datediff("_day", "order_date").cast("int"))
    return (late.where(F.col("days_late") > F.lit(max_days))
            .select("src_file", "line_no", "order_id", "order_date", "days_late"))


def _distinct_with_null(c: Column) -> Column:
    return F.count_distinct(c) + F.max(F.when(c.isNull(), 1).otherwise(0))


def login_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logins exported with two or more names or roles (passwords never read out)."""
    users = Exports(spark, source_dir).users.where(F.col("login").isNotNull())
    rows = users.select(trim_spaces("login").alias("login"), trim_spaces("full_name").alias("n"),
                        trim_spaces("role").alias("r"))
    per = rows.groupBy("login").agg(
        _distinct_with_null(F.col("n")).cast("long").alias("name_count"),
        _distinct_with_null(F.col("r")).cast("long").alias("role_count"),
        F.count(F.lit(1)).alias("row_count"))
    return per.where((F.col("name_count") >= 2) | (F.col("role_count") >= 2))


def duplicate_pickup_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickup points sharing one address (NULL equal to NULL), grouped."""
    points = build_pickup_points(Exports(spark, source_dir).points)
    groups = points.groupBy(*ADDRESS).agg(
        F.min("pickup_point_id").alias("first_point_id"),
        F.array_sort(F.collect_list("pickup_point_id")).alias("point_ids"))
    return (groups.where(F.size("point_ids") >= 2)
            .select("first_point_id", "point_ids", *ADDRESS))


def receive_code_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open orders at one pickup point sharing a receive code."""
    cur = current_order_rows(Exports(spark, source_dir).orders, ["status", "pickup_point", "receive_code"])
    open_ = cur.where(trim_spaces("status").isin(*OPEN_STATUSES)).select(
        "order_id", parse_bigint("pickup_point").alias("pickup_point_id"),
        trim_spaces("receive_code").alias("receive_code"))
    open_ = open_.where(F.col("pickup_point_id").isNotNull() & ~blank_or_null("receive_code"))
    groups = open_.groupBy("pickup_point_id", "receive_code").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.array_sort(F.collect_list("order_id")).alias("order_ids"))
    return groups.where(F.col("order_count") >= 2)


def resolve_clients_normalized(spark: SparkSession, source_dir: str,
                               client_role_id: int = CLIENT_ROLE_ID) -> DataFrame:
    """Order rows matched to client users after Unicode and white space normalisation."""
    ex = Exports(spark, source_dir)
    users = build_users(ex.users, build_roles(spark, DEFAULT_ROLES))
    clients = (users.where(F.col("role_id") == F.lit(client_role_id))
               .select(normalize_name("full_name").alias("_name"), "user_id")
               .where(F.col("_name").isNotNull()))
    rows = (ex.orders.select("src_file", "line_no", "client_name")
            .dropDuplicates(["src_file", "line_no"]))
    # Normalising runs in Python, so it runs once per distinct name, not per order row.
    names = rows.select("client_name").where(F.col("client_name").isNotNull()).distinct()
    normed = names.select("client_name", normalize_name("client_name").alias("_name"))
    rows = rows.join(broadcast_if_small(normed), "client_name", "left")
    return (rows.join(broadcast_if_small(clients), "_name", "left")
            .select("src_file", "line_no", "user_id"))




def client_name_collisions(spark: SparkSession, source_dir: str,
                           client_role_id: int = CLIENT_ROLE_ID) -> DataFrame:
    """Client names that differ as typed but are equal once normalised.

    The exact client lookup treats such spellings as different people while
    the normalised lookup merges them; one row per normalised name with its
    distinct spellings (sorted) and the client users holding them.
    """
    users = users_with_role(Exports(spark, source_dir).users, build_roles(spark, DEFAULT_ROLES))
    clients = (users.where(F.col("role_id") == F.lit(client_role_id))
               .select(normalize_name("full_name").alias("normalized_name"), "full_name")
               .where(F.col("normalized_name").isNotNull()))
    spellings = clients.groupBy("normalized_name", "full_name").agg(
        F.count(F.lit(1)).alias("_n"))
    return (spellings.groupBy("normalized_name")
            .agg(F.array_sort(F.collect_list("full_name")).alias("spellings"),
                 F.sum("_n").cast("long").alias("client_count"))
            .where(F.size("spellings") >= 2))
