"""Change points in ordered histories, without one task per key.

A row starts a new version when its value differs from the value of the row
before it for the same key (NULL equals NULL). A plain window partitioned by
key would put a key's whole history in one task. Here rows are first grouped
by key and a time bucket: within a bucket the previous row comes from a
window; the first row of a bucket takes the last value of the key's previous
non-empty bucket, found from one summary row per (key, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of a time bucket in seconds (one day).
BUCKET_SECONDS = 86_400


def change_points(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    time_col: str,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Rows of ``df`` that start a version, with ``_seq`` (1, 2, ... per key in
    order) and ``_next_start`` (the first order column of the key's next
    version, NULL for the last).

    Every window is partitioned by (key, bucket) or runs over one summary row
    per (key, bucket), so no task holds a key's whole history.
    """
    bucket = F.floor(F.unix_seconds(F.col(time_col)) / F.lit(bucket_seconds))
    rows = df.withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    rows = (rows.withColumn("_prev", F.lag(F.struct(F.col(value).alias("v")), 1).over(in_bucket))
                .withColumn("_rn", F.row_number().over(in_bucket)))

    # One summary row per (key, bucket): its last value, in order.
    last = F.max(F.struct(*[F.col(c) for c in order], F.col(value).alias("v")))
    summary = rows.groupBy(*keys, "_bucket").agg(last.alias("_last"))
    per_key = Window.partitionBy(*keys).orderBy("_bucket")
    summary = summary.select(
        *keys, "_bucket",
        F.lag(F.struct(F.col("_last.v").alias("v")), 1).over(per_key).alias("_prev_bucket"))

    rows = rows.join(summary, on=[*keys, "_bucket"], how="left")
    prev = F.when(F.col("_rn") == 1, F.col("_prev_bucket")).otherwise(F.col("_prev"))
    starts = (rows.where(prev.isNull() | ~prev["v"].eqNullSafe(F.col(value)))
              .drop("_prev", "_rn", "_prev_bucket"))

    # Number the starts and link each to the next: inside a bucket by window,
    # across buckets from one row per (key, bucket) with its count and first start.
    starts = (starts.withColumn("_k", F.row_number().over(in_bucket))
                    .withColumn("_next_in", F.lead(F.col(order[0]), 1).over(in_bucket)))
    counts = starts.groupBy(*keys, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.struct(*[F.col(c) for c in order])).alias("_first"))
    before = per_key.rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        *keys, "_bucket",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.lead(F.col(f"_first.{order[0]}"), 1).over(per_key).alias("_next_bucket"))
    starts = starts.join(counts, on=[*keys, "_bucket"], how="inner")
    return (starts.withColumn("_seq", (F.col("_offset") + F.col("_k")).cast("int"))
                  .withColumn("_next_start", F.coalesce("_next_in", "_next_bucket"))
                  .drop("_bucket", "_k", "_next_in", "_offset", "_next_bucket"))
