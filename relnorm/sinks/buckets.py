"""A table divided into buckets by key, of which a merge rewrites only those it touches.

Each merge writes the touched buckets to a new folder, ``bucket=<n>`` inside it, and then a new
list of where every bucket lies. The list is replaced as one committed step, so readers see the
table before or after a merge, and a merge that was stopped leaves it as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relnorm.session import materialize
from relnorm.sinks.store import TableStore


class BucketedTable:
    """Table ``name`` of a store, with rows dealt into buckets by the whole number in ``key``.

    Each ``run`` consecutive numbers share a bucket. Numbers are given in order, so a batch of new
    records touches few buckets.
    """

    def __init__(self, store: TableStore, name: str, key: str, buckets: int = 64, run: int = 1000):
        self.store, self.name, self.key, self.run = store, name, key, run
        self._list = f"{name}_buckets"
        placed = store.read(self._list).first() if store.exists(self._list) else None
        #: The number of buckets is fixed when the table is made.
        self.buckets = placed.buckets if placed else buckets

    def bucket(self) -> Column:
        return F.pmod(F.expr(f"`{self.key}` div {self.run}"), F.lit(self.buckets)).cast("int")

    def places(self) -> dict[int, str]:
        """Folder of each bucket that has rows."""
        if not self.store.exists(self._list):
            return {}
        return {r.bucket: r.folder for r in self.store.read(self._list).collect()}  # a row per bucket

    def _read(self, folders: list[str], schema: str) -> DataFrame:
        spark = self.store.spark
        return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)

    def read(self, schema: str) -> DataFrame:
        return self._read(sorted(self.places().values()), schema)

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Put ``combine(stored and new rows)`` in place of the buckets that ``rows`` fall into."""
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        rows = materialize(rows)
        touched = {r.bucket for r in rows.select(self.bucket().alias("bucket")).distinct().collect()}
        if not touched:
            return
        places = self.places()
        stored = self._read([places[b] for b in sorted(touched & places.keys())], schema)
        folder = f"{self.store.table_path(self.name)}/m-{uuid.uuid4().hex}"
        merged = combine(stored.unionByName(rows)).select(*rows.columns)
        # Small buckets are written by one task each; Spark deals the rows of a large one to several.
        merged.withColumn("bucket", self.bucket()).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(folder)
        places |= {b: f"{folder}/bucket={b}" for b in touched}
        listed = [(b, path, self.buckets) for b, path in sorted(places.items())]
        self.store.replace(self._list, self.store.spark.createDataFrame(listed, "bucket int, folder string, buckets int"))
