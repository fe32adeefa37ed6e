"""The index of exact copies against a dictionary of normalised texts."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from relnorm.llm import exact_copies
from relnorm.llm.exact_copies import find_copies, index_texts, split_buckets

TEXTS = [None, "", " ", "\t\n", "a b", "a  b", "a\r\n\x0b\x0cb", "a b", "A b", " a b", "x " * 300_000, "x\n" * 300_000, "ä"] + ["often"] * 40


def expected(rows: list[tuple]) -> set[tuple]:
    normal = {i: re.sub(r"[ \t-\r]+", " ", text or "") for i, text in rows}
    groups: dict[str, list[int]] = {}
    for i, text in normal.items():
        groups.setdefault(text, []).append(i)
    return {(i, min(groups[t]), len(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in normal.items()}


def indexed(spark, store_root, rows, name="index", **options):
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("code", F.lit("own column"))
    index_texts(documents, f"{store_root}/{name}", **options)
    return documents, f"{store_root}/{name}"


def test_copies_of_normalised_texts(spark, store_root):
    rows = [(100 - i, text) for i, text in enumerate(TEXTS)]
    documents, path = indexed(spark, store_root, rows, bucket_rows=2)
    found = find_copies(documents, path)
    assert {tuple(row) for row in found.select("doc_id", "keep_id", "group_size", "text_sha256").collect()} == expected(rows)
    new = spark.createDataFrame([(1, "a\tb"), (2, "new"), (None, None)], "doc_id long, text string")
    assert {(r.doc_id, r.keep_id, r.group_size) for r in find_copies(new, path).collect()} == {(1, 94, 3), (2, None, None), (None, 99, 2)}


def test_texts_with_one_hash_form_a_chain(spark, store_root, monkeypatch):
    monkeypatch.setattr(exact_copies.F, "xxhash64", lambda text: F.length(text).cast("long"))
    rows = [(i, text) for i, text in enumerate(["ab", "cd", "ab", "ef", "g"])]
    documents, path = indexed(spark, store_root, rows)
    entries = spark.read.parquet(f"{path}/entries")
    assert sorted((r.code, r.place) for r in entries.collect()) == [(1, 1), (2, 1), (2, 2), (2, 3)]
    assert {(r.doc_id, r.keep_id) for r in find_copies(documents, path).collect()} == {(0, 0), (1, 1), (2, 0), (3, 3), (4, 4)}


def test_full_buckets_are_split(spark):
    codes = spark.createDataFrame([(c << 48,) for c in (0, 1, 2, 3, 1 << 14, -1, -2)] + [(c,) for c in range(1, 9)], "code long")
    found = {r.slot: (r.bits, r.bucket) for r in split_buckets(codes, bucket_rows=3).collect()}
    # Nine hashes share slot 0, which has no further bits to split by.
    assert found == {0: (16, 0), 1: (16, 1), 2: (15, 1), 3: (15, 1), 1 << 14: (2, 1), 65535: (1, 1), 65534: (1, 1)}
    assert {(r.bits, r.bucket) for r in split_buckets(codes).collect()} == {(0, 0)}


def test_empty_table(spark, store_root):
    documents, path = indexed(spark, store_root, [])
    assert find_copies(documents, path).isEmpty()
