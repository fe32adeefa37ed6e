"""Exact copies of texts, found through an extendible-hash index on shared files.

Two texts are equal if they are identical after each run of white space becomes one space. The
index deals texts into buckets by the leading bits of a 64-bit hash. A directory has a slot for
each value of so many leading bits; a bucket that holds too many hashes is split by one bit more,
for which the directory doubles. Each bucket thus owns a range of hashes, and one task writes it.
Texts with the same hash are compared byte by byte; those that differ form a chain.

The index holds one small entry per different text, never the texts, so later deliveries can be
looked up in it without reading the indexed documents again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relnorm.session import shared_dir

#: Hashes in a bucket before it is split.
BUCKET_ROWS = 1_000_000
#: Most leading bits that the directory tells apart; it has 65,536 slots at most.
MOST_BITS = 16
#: A text with more than this share of all rows is looked up in every task; fewer than 1,000 can have it.
FREQUENT_SHARE = 0.001


def normalised(text: Column | str) -> Column:
    """The text with every run of space and U+0009 to U+000D as one space; NULL is empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")  # single spaces stay


def _slot(code: str) -> Column:
    """The leading bits of a hash, as a number."""
    return F.shiftrightunsigned(code, 64 - MOST_BITS)


def split_buckets(codes: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """The directory for different hashes `code`: slot, and the bits and number of its bucket.

    A bucket is split until it holds at most `bucket_rows` hashes or has `MOST_BITS` bits. Slots
    are given at `MOST_BITS` bits; those without a hash have no row.
    """
    slots = codes.groupBy(_slot("code").alias("slot")).count()
    tried = slots.select("slot", "count", F.explode(F.sequence(F.lit(0), F.lit(MOST_BITS))).alias("bits"))
    tried = tried.withColumn("bucket", F.expr(f"shiftright(slot, {MOST_BITS} - bits)"))
    fits = F.sum("count") <= bucket_rows
    buckets = tried.groupBy("bits", "bucket").agg((fits | (F.col("bits") == MOST_BITS)).alias("fits")).where("fits")
    least = F.min(F.struct("bits", "bucket")).alias("least")
    return tried.join(buckets, ["bits", "bucket"]).groupBy("slot").agg(least).select("slot", "least.bits", "least.bucket")


def index_texts(documents: DataFrame, path: str, bucket_rows: int = BUCKET_ROWS) -> None:
    """Write the index of (doc_id, text) rows to the new folder `path`.

    `entries` has a row for each different text: its bucket, its hash, its place in the chain of
    texts with this hash (from 1), the SHA-256 digest, the smallest doc_id and the number of rows.
    """
    spark = documents.sparkSession
    rows = documents.select("doc_id", normalised("text").alias("text")).withColumn("code", F.xxhash64("text"))
    split_buckets(rows.select("code").distinct(), bucket_rows).write.parquet(f"{path}/directory")
    directory = spark.read.parquet(f"{path}/directory")

    # Equal texts are counted where they are read, so a text with many copies moves only a few times.
    texts = rows.groupBy("code", "text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    entries = texts.select("code", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    # The directory has a bounded number of slots.
    placed = entries.withColumn("slot", _slot("code")).join(F.broadcast(directory), "slot")
    owned = placed.repartition("bits", "bucket")
    same = F.row_number().over(Window.partitionBy("bits", "bucket", "code").orderBy("text_sha256"))
    owned.select("bits", "bucket", "code", same.alias("place"), "text_sha256", "keep_id", "group_size").write.parquet(f"{path}/entries")


def find_copies(documents: DataFrame, path: str) -> DataFrame:
    """doc_id and text_sha256 of every row, with keep_id and group_size of its text in the index.

    Both are NULL for a text that isn't in the index. NULL texts count as empty. A text that very
    many of the indexed rows share is looked up apart from the others.
    """
    entries = documents.sparkSession.read.parquet(f"{path}/entries")
    total = entries.agg(F.sum("group_size")).first()[0] or 0
    text = normalised("text")
    keys = documents.select("doc_id", F.xxhash64(text).alias("code"), F.sha2(text, 256).alias("text_sha256"))
    found = entries.select("code", "text_sha256", "keep_id", "group_size")
    often = F.col("group_size") > FREQUENT_SHARE * total
    frequent = found.where(often).select("code", "text_sha256", F.struct("keep_id", "group_size").alias("frequent"))
    keys = keys.join(F.broadcast(frequent), ["code", "text_sha256"], "left")
    # Rows that are done look for a hash of their own, so that they don't meet in one task.
    keys = keys.withColumn("code", F.when(F.col("frequent").isNull(), F.col("code")).otherwise(F.xxhash64("doc_id")))
    keys = keys.join(found.where(~often), ["code", "text_sha256"], "left")
    return keys.select("doc_id", *(F.coalesce(f"frequent.{c}", c).alias(c) for c in ("keep_id", "group_size")), "text_sha256")


def dedup_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document, with the one that stays of all with its text."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    path = f"{shared_dir(spark)}/exact-copies-{uuid.uuid4().hex}"
    index_texts(documents, path)
    found = find_copies(documents, path)
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
