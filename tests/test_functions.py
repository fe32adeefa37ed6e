"""Column expressions on small hand-built rows, odd cases included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from relnorm.functions import (
    column_name_from_caption,
    explode_pairs,
    normalize_name,
    parse_bigint,
    parse_day_first_date,
    parse_grouped_decimal,
    parse_int,
    trim_spaces,
    unpack_pairs,
)

# Packed lists and the (article, quantity) pairs they hold when A and B are known.
PACKED = [
    ("A, 2, B, 3", [("A", 2), ("B", 3)]),
    ("A, 2, B", [("A", 2)]),
    ("A, 2,", [("A", 2)]),
    ("A, x, B, 3", [("A", None), ("B", 3)]),
    ("A, 2.5", [("A", None)]),
    ("A, 2147483648", [("A", None)]),
    ("A,,B,3", [("A", 0), ("B", 3)]),
    ("A, B, 3", [("A", None)]),
    ("A, 0, B, -2", [("A", 0), ("B", -2)]),
    ("A, 1, A, 1", [("A", 1), ("A", 1)]),
    ("Z, 1, A, 2", [("Z", 1), ("A", 2)]),
    ("", []),
    (None, []),
    ("A&B, 1, A, 2", [("A&B", 1), ("A", 2)]),
    (" A , +7 , B,  ", [("A", 7), ("B", 0)]),
    (",", [("", 0)]),
]


def test_pairs_follow_the_packing_rules(spark):
    rows = [(i, items) for i, (items, _) in enumerate(PACKED)]
    df = spark.createDataFrame(rows, "k int, items string")
    got = {}
    for r in explode_pairs(df, "items", ["k"]).collect():
        got.setdefault(r.k, []).append((r.pair_no, r.article, r.quantity))
    for i, (_, want) in enumerate(PACKED):
        pairs = sorted(got.get(i, []))
        assert [(a, q) for _, a, q in pairs] == want, PACKED[i][0]
        assert [n for n, _, _ in pairs] == list(range(1, len(want) + 1))


def test_array_and_exploded_unpacking_agree(spark):
    rows = [(i, items) for i, (items, _) in enumerate(PACKED)]
    df = spark.createDataFrame(rows, "k int, items string")
    a = df.select("k", F.inline(unpack_pairs("items")))
    b = explode_pairs(df, "items", ["k"])
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_long_tokens_are_cut_before_trimming(spark):
    token = "X" * 99 + " Y" + "Z" * 20
    df = spark.createDataFrame([(f"{token}, 1",)], "items string")
    r = explode_pairs(df, "items", []).first()
    assert r.article == "X" * 99


def test_integer_parsing_is_strict(spark):
    texts = ["12", " 12 ", "+5", "-0005", "12.0", "many", "", None, "2147483648", "1e3", "12\r"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_int("t").alias("v")).collect()]
    assert got == [12, 12, 5, -5, None, None, None, None, None, None, None]
    big = df.select(parse_bigint("t").alias("v")).collect()
    assert big[8].v == 2147483648


def test_grouped_prices(spark):
    texts = ["1 250", "1\u00a0250", "1.005", "314.871", "-1.005", "abc", "1,5", "12345678901234567.99",
             "+7", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_grouped_decimal("t").alias("v")).collect()]
    assert got == [Decimal("1250.00"), Decimal("1250.00"), Decimal("1.01"), Decimal("314.87"),
                   Decimal("-1.01"), None, None, None, Decimal("7.00"), None]


def test_day_first_dates(spark):
    texts = ["05.06.2024", " 05.06.2024 ", "30.02.2025", "29.02.2024", "29.02.2025",
             "2024-06-05", "5.6.2024", "00.00.0000", "01.01.0000", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_day_first_date("t").alias("v")).collect()]
    assert got == [dt.date(2024, 6, 5), dt.date(2024, 6, 5), None, dt.date(2024, 2, 29), None,
                   None, None, None, None, None]


def test_trim_removes_ascii_spaces_only(spark):
    df = spark.createDataFrame([("\u00a0ul. Long ",), ("\tx ",), ("   ",)], "t string")
    got = [r.v for r in df.select(trim_spaces("t").alias("v")).collect()]
    assert got == ["\u00a0ul. Long", "\tx", ""]


def test_header_captions_become_column_names(spark):
    df = spark.createDataFrame([(" Qty in-stock ",), ("Unit price",), ("Артикул",)], "c string")
    got = [r.v for r in df.select(column_name_from_caption("c").alias("v")).collect()]
    assert got == ["Qty_in_stock", "Unit_price", "Артикул"]


def test_names_normalise_unicode_and_spaces(spark):
    # Made-up names: one in decomposed form (e + combining acute), one with a
    # no-break space, one with a tab and edge spaces.
    rows = [("Jose\u0301 Ramos",), ("Jos\u00e9\u00a0 Ramos",), (" Jos\u00e9\tRamos ",), (None,)]
    df = spark.createDataFrame(rows, "n string")
    got = [r.v for r in df.select(normalize_name("n").alias("v")).collect()]
    assert got == ["Jos\u00e9 Ramos"] * 3 + [None]
