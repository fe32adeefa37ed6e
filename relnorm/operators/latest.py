"""Latest row per key and removal of repeated file lines.

Both are aggregations with a map-side partial step, so a key holding a large
share of the rows is reduced before the shuffle instead of landing whole in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Export order: later export time wins, then the greater file name, then line.
EXPORT_ORDER = ("exported_at", "src_file", "line_no")


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    values: dict[str, Column | str] | Sequence[str],
    order: Sequence[str] = EXPORT_ORDER,
) -> DataFrame:
    """One row per key: the ``values`` of the row greatest in ``order``.

    ``values`` maps output names to expressions (or lists column names). The
    ``order`` columns are returned too. Exact copies are equal in every field,
    so either serves.
    """
    if not isinstance(values, dict):
        values = {v: v for v in values}
    fields = [F.col(c).alias(c) for c in order if c not in values]
    fields += [(F.col(e) if isinstance(e, str) else e).alias(n) for n, e in values.items()]
    packed = F.max(F.struct(*fields)).alias("_latest")
    out = [*keys] + [c for c in order if c not in values] + list(values)
    return df.groupBy(*keys).agg(packed).select(*keys, "_latest.*").select(*out)


def distinct_lines(df: DataFrame, keys: Sequence[str] = ("src_file", "line_no")) -> DataFrame:
    """Keep one row per file line: rows equal in ``keys`` are copies of it."""
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.distinct()
    return (df.groupBy(*keys)
            .agg(F.first(F.struct(*others)).alias("_row"))
            .select(*keys, "_row.*")
            .select(*df.columns))
