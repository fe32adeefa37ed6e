"""Joins on a key that few values dominate.

All rows of one value meet in one task of a shuffle join. Here the values that many rows carry are
found first, by one pass that keeps a small sketch. Their rows are dealt to several tasks, and
the rows they match are copied to each of these. Every other row joins as usual, and the result
is that of a plain join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most values that are treated as frequent; they are known to every task.
FREQUENT_VALUES = 100
#: Rows with one value, as a share of all, from which on it counts as frequent.
FREQUENT_SHARE = 0.005
#: Tasks that share the rows of a frequent value.
SPREAD = 64


def frequent_values(df: DataFrame, column: str, share: float = FREQUENT_SHARE) -> DataFrame:
    """The texts that more than ``share`` of the rows have in ``column``, as a table of 100 rows at most.

    The sketch counts none too low by more than one in a thousand rows; missing a value near the bound costs speed only.
    """
    top = df.agg(F.expr(f"approx_top_k(`{column}`, {FREQUENT_VALUES}, 10000)").alias("top"), F.count("*").alias("n"))
    found = top.select("n", F.explode("top").alias("value")).where(F.col("value.count") > share * F.col("n"))
    return found.select(F.col("value.item").alias(column)).where(F.col(column).isNotNull())


def join_spread(left: DataFrame, right: DataFrame, key: str, how: str = "inner", spread: int = SPREAD, share: float = FREQUENT_SHARE) -> DataFrame:
    """``left.join(right, key, how)`` for text keys, inner, left or left_semi, with frequent keys of ``left`` dealt to ``spread`` tasks."""
    # A table of bounded size.
    frequent = F.broadcast(frequent_values(left, key, share).withColumn("_often", F.lit(True)))
    # A hash of the row: a task that runs again deals its rows as before.
    part = F.when(F.col("_often"), F.pmod(F.xxhash64(*left.columns), F.lit(spread))).otherwise(0).cast("int")
    parts = F.sequence(F.lit(0), F.when(F.col("_often"), F.lit(spread - 1)).otherwise(0))
    dealt = left.join(frequent, key, "left").withColumn("_part", part).drop("_often")
    copied = right.join(frequent, key, "left").withColumn("_part", F.explode(parts)).drop("_often")
    return dealt.join(copied, [key, "_part"], how).drop("_part")
