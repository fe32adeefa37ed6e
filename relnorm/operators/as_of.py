"""As-of join: each row with the latest version of its key that is not later than the row.

Versions and the moments that rows ask for are first reduced to one row per key and moment, then
sorted within stretches of time. What held at the end of a stretch is carried into the next one
that has rows, from one summary row per key and stretch. So no task holds a key's whole history,
and rows are joined to the version found for their key and moment, never sorted themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relnorm.operators.latest import EXPORT_ORDER
from relnorm.operators.sizing import broadcast_if_small
from relnorm.session import materialize

#: Length of a stretch of time in seconds.
STRETCH_SECONDS = 30 * 86_400


def join_as_of(
    rows: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time: str,
    values: Sequence[str],
    order: Sequence[str] = EXPORT_ORDER,
    as_name: str = "version",
    stretch_seconds: int = STRETCH_SECONDS,
) -> DataFrame:
    """``rows`` with the struct ``as_name`` of ``values`` of the version that held at ``time``.

    Both sides have the columns ``keys`` and ``time`` (dates or timestamps). Among versions of one
    moment the greatest in ``order`` counts. The struct is NULL without an earlier version, and for
    rows with a NULL key or time.
    """
    at = [*keys, time]
    given = versions.groupBy(*at).agg(F.max(F.struct(*order, F.struct(*values).alias("_is"))).alias("_last"))
    given = given.select(*at, "_last._is", F.lit(False).alias("_asked"))
    asked = rows.select(*at, F.lit(None).cast(given.schema["_is"].dataType).alias("_is"), F.lit(True).alias("_asked")).distinct()
    moments = given.union(asked).where(" AND ".join(f"`{c}` IS NOT NULL" for c in at))
    moments = moments.groupBy(*at).agg(F.first("_is", ignorenulls=True).alias("_is"), F.max("_asked").alias("_asked"))
    stretch = F.floor(F.unix_seconds(F.col(time).cast("timestamp")) / stretch_seconds)
    moments = moments.withColumn("_stretch", stretch)
    so_far = Window.partitionBy(*keys, "_stretch").orderBy(time)
    moments = moments.withColumn("_is", F.last("_is", ignorenulls=True).over(so_far))

    ends = moments.groupBy(*keys, "_stretch").agg(F.max_by("_is", time).alias("_end"))
    before = Window.partitionBy(*keys).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*keys, "_stretch", F.last("_end", ignorenulls=True).over(before).alias("_carried"))
    held = moments.where("_asked").join(carried, [*keys, "_stretch"]).select(*at, F.coalesce("_is", "_carried").alias(as_name))
    held = materialize(held.where(F.col(as_name).isNotNull()))
    return rows.join(broadcast_if_small(held), at, "left").select(*(rows[c] for c in rows.columns), as_name)
