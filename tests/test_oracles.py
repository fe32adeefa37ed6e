"""Every query with reference SQL returns exactly what the SQL states."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from relnorm.plans.quality import order_row_reasons
from relnorm.plans.quality_sql import VALIDATE_ORDER_ROWS_SQL
from tests.conftest import data_dir
from tests.oracle import assert_same, duck
from tests.registry import with_sql

QUERIES = with_sql()
SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def connections():
    return {s: duck(data_dir(s)) for s in SCALES if os.path.isdir(data_dir(s))}


def test_registry_is_complete():
    assert len(QUERIES) >= 60


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, connections, store_root, name, scale):
    if scale not in connections:
        pytest.skip(f"no {scale} data")
    job, sql = QUERIES[name]
    kwargs = {"store_root": store_root} if "store_root" in job.__code__.co_varnames else {}
    assert_same(job(spark, data_dir(scale), **kwargs), connections[scale], sql)


def test_integers_beyond_bigint_are_whole_numbers(spark):
    """An order number may have any length; a pickup point of that length is unknown, not malformed."""
    orders = spark.read.parquet(f"{data_dir('sf0.001')}/order_rows.parquet").limit(1)
    points = spark.read.parquet(f"{data_dir('sf0.001')}/point_rows.parquet")
    values = [("9" * 30, "1"), ("5", "9" * 30), ("5x", None)]
    rows = None
    for line, (order_id, point) in enumerate(values, 1):
        row = orders.withColumns({
            "line_no": F.lit(line).cast(orders.schema["line_no"].dataType), "order_id": F.lit(order_id),
            "pickup_point": F.lit(point).cast("string"),
        })
        rows = row if rows is None else rows.union(row)
    con = duckdb.connect()
    con.register("order_rows", rows.toArrow())
    con.register("point_rows", points.toArrow())
    found = order_row_reasons(rows, points)
    assert_same(found, con, VALIDATE_ORDER_ROWS_SQL)
    reasons = {r.line_no: set(r.reasons) for r in found.collect()}
    assert "bad_order_id" not in reasons.get(1, ()) and "unknown_pickup_point" in reasons[2] and "bad_pickup_point" in reasons[3]
