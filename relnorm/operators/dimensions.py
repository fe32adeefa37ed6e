"""Dimension extraction and text-to-key lookups."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relnorm.functions.text import trim_spaces
from relnorm.operators.keys import assign_dense_keys
from relnorm.operators.skew import join_spread


Fold = Callable[[Column], Column]


def extract_dimension(df: DataFrame, text: Column | str, id_col: str, name_col: str,
                      fold: Fold | None = None) -> DataFrame:
    """Distinct trimmed, non-NULL texts numbered 1..n in code point order.

    Comparison is exact by default: case matters and a blank text becomes the
    empty member. With ``fold``, texts with equal folded forms are one member
    named by its smallest spelling. Both aggregate partially before the shuffle.
    """
    names = df.select(trim_spaces(text).alias(name_col)).where(F.col(name_col).isNotNull())
    if fold is None:
        names = names.distinct()
    else:
        names = names.groupBy(fold(F.col(name_col)).alias("_k")).agg(
            F.min(name_col).alias(name_col)).select(name_col)
    return assign_dense_keys(names, [name_col], id_col).select(id_col, name_col)


def extract_dimensions(df: DataFrame, columns: dict[str, tuple[str, str, str]],
                       fold: Fold | None = None) -> dict[str, DataFrame]:
    """Several dimensions from one scan of ``df``.

    ``columns`` maps a dimension word to (text column, id column, name column).
    Each result equals ``extract_dimension`` on that column: names are stacked
    as (dimension, name), de-duplicated once, numbered once over (dimension,
    name), and each dimension's ids are rebased to start at 1.
    """
    parts = [F.struct(F.lit(word).alias("_dim"), trim_spaces(text).alias("_name"))
             for word, (text, _, _) in columns.items()]
    stacked = (df.select(F.explode(F.array(*parts)).alias("_d"))
               .select("_d._dim", "_d._name").where(F.col("_name").isNotNull()))
    if fold is None:
        names = stacked.distinct()
    else:
        names = (stacked.groupBy("_dim", fold(F.col("_name")).alias("_k"))
                 .agg(F.min("_name").alias("_name")).select("_dim", "_name"))
    keyed = assign_dense_keys(names, ["_dim", "_name"], "_global")
    # One row per dimension word: a proven tiny broadcast.
    firsts = keyed.groupBy("_dim").agg(F.min("_global").alias("_first"))
    keyed = keyed.join(F.broadcast(firsts), "_dim")
    return {
        word: keyed.where(F.col("_dim") == F.lit(word)).select(
            (F.col("_global") - F.col("_first") + 1).alias(id_col), F.col("_name").alias(name_col))
        for word, (_, id_col, name_col) in columns.items()
    }


def resolve_key(
    df: DataFrame,
    dim: DataFrame,
    text: Column | str,
    name_col: str,
    id_col: str,
    how: str = "inner",
    fold: Fold | None = None,
    spread: bool = False,
) -> DataFrame:
    """Add ``id_col`` by matching trimmed ``text`` to ``dim.name_col`` exactly.

    ``inner`` drops NULL and unknown texts; ``left`` keeps them with a NULL
    id, spread over the tasks of the join. Several matches give several rows. Join strategy is the planner's:
    a dimension read from a written table is broadcast when its measured
    size is under the broadcast threshold. With ``spread``, texts that many
    rows carry are dealt to several tasks, whatever the strategy.
    """
    key = f"_lookup_{name_col}"
    fold = fold or (lambda c: c)
    value = fold(trim_spaces(text))
    if how == "left":
        # U+0000 starts no name, so this matches nothing, as NULL wouldn't, and isn't one hot key.
        value = F.coalesce(value, F.concat(F.lit("\0"), F.xxhash64(*df.columns).cast("string")))
    left = df.withColumn(key, value)
    right = dim.select(fold(F.col(name_col)).alias(key), F.col(id_col))
    return (join_spread(left, right, key, how) if spread else left.join(right, on=key, how=how)).drop(key)


def keep_known(df: DataFrame, ref: DataFrame, col: str, ref_col: str | None = None,
               fold: Fold | None = None, spread: bool = False) -> DataFrame:
    """Left semi join: rows whose ``col`` is a value of ``ref``; never multiplies rows.

    With ``spread``, values that many rows carry are dealt to several tasks.
    """
    ref_col = ref_col or col
    if fold is None:
        right = ref.select(F.col(ref_col).alias(col)).where(F.col(col).isNotNull())
        if spread:
            return join_spread(df, right, col, "left_semi").select(*df.columns)
        return df.join(right, on=col, how="left_semi")
    right = ref.select(fold(F.col(ref_col)).alias("_known")).where(F.col("_known").isNotNull())
    return df.join(right, fold(df[col]) == right["_known"], "left_semi")
