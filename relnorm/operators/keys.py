"""Dense surrogate keys: 1..n in a sort order, with no gaps, at any size.

Small inputs (a counted, proven bound) are numbered by one window in one
task. Large inputs are range-partitioned on the sort key, sorted within each
partition and checkpointed, so partition contents are fixed; each partition's
row count then gives its offset, and a row's key is its offset plus its place
in the partition.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relnorm.session import materialize

# Inputs up to this many rows are numbered in a single task.
SINGLE_TASK_ROWS = 1_000_000
# Target rows per range partition for larger inputs.
ROWS_PER_PARTITION = 2_000_000


def _sort_cols(order_by: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]


def assign_dense_keys(
    df: DataFrame,
    order_by: Sequence[Column | str],
    id_col: str,
    start: int = 1,
    single_task_rows: int = SINGLE_TASK_ROWS,
    rows_per_partition: int = ROWS_PER_PARTITION,
    width: str | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering rows ``start..start+n-1`` in ``order_by`` order.

    With ``width``, a column of whole numbers, each row takes that many ids and gets the first.

    Strings sort by code point and NULLs first. Rows equal in every sort
    column take consecutive ids in either order. The result does not depend
    on how the input is split.
    """
    order = _sort_cols(order_by)
    base = materialize(df)
    n = base.count()
    taken = F.lit(1) if width is None else F.col(width)
    if n <= single_task_rows:
        earlier = F.sum(taken).over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)) - taken
        return base.withColumn(id_col, (earlier + F.lit(start)).cast("long"))

    parts = max(1, math.ceil(n / rows_per_partition))
    ranged = base.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    ranged = materialize(ranged)
    pid = F.spark_partition_id()
    # One row per partition, joined to the rows: the plan has the same size for any number of them.
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(pid.alias("_pid")).agg(F.sum(taken).alias("_taken")).select(
        "_pid", F.coalesce(F.sum("_taken").over(earlier), F.lit(0)).alias("_offset"))
    local = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    numbered = ranged.withColumns({"_pid": pid, "_local": local})
    if width is not None:
        so_far = Window.partitionBy("_pid").orderBy("_local").rowsBetween(Window.unboundedPreceding, 0)
        numbered = numbered.withColumn("_local", F.sum(taken).over(so_far) - taken)
    numbered = numbered.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(id_col, F.col("_offset") + F.col("_local") + F.lit(start).cast("long")).select(*df.columns, id_col)


def assign_dense_keys_apart(df: DataFrame, order_by: Sequence[str], last: str, id_col: str, **options) -> DataFrame:
    """Number rows by ``order_by``, then ``last``, as ``assign_dense_keys`` does, but keep the rest of ``df`` where it is.

    Only the values of ``order_by`` are ranked and checkpointed, with how many rows have them. Rows
    find their first id there and are told apart by ``last``, which may be secret or long.
    """
    groups = df.groupBy(*order_by).agg(F.count("*").alias("_rows"))
    firsts = assign_dense_keys(groups, order_by, "_first", width="_rows", **options)
    firsts = firsts.select("_first", *(F.col(c).alias(f"_at_{c}") for c in order_by))
    place = F.row_number().over(Window.partitionBy(*order_by).orderBy(F.col(last).asc_nulls_first()))
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_at_{c}")) for c in order_by))
    found = df.withColumn("_place", place).join(firsts, same)
    return found.select(*df.columns, (F.col("_first") + F.col("_place") - 1).alias(id_col))
