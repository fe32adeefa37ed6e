"""The latest row of each key, merged when the table is read.

A merge only adds its own rows as a new part, however large the table is. Readers take the latest
row per key over all parts. Once the added parts are as large as the first one, all are merged
into a new first part. So a row is rewritten about as often as the table doubles, and a read goes
over at most twice the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from relnorm.operators.latest import EXPORT_ORDER, latest_per_key
from relnorm.sinks.store import TableStore


class LatestTable:
    """Table ``name`` of a store with the row exported last for each value of ``keys``."""

    def __init__(self, store: TableStore, name: str, keys: Sequence[str], values: Sequence[str], schema: str | None = None):
        self.store, self.name, self.schema = store, name, schema
        self.keys, self.values = list(keys), list(values)

    def merge(self, rows: DataFrame) -> None:
        """Add rows, one per key, with the columns of ``EXPORT_ORDER``; older ones than those held change nothing."""
        self.store.append(self.name, rows.select(*self.keys, *EXPORT_ORDER, *self.values))
        first, *added = self.store.part_sizes(self.name)
        if added and sum(added) >= first:
            self.store.replace(self.name, self.read())

    def read(self) -> DataFrame:
        rows = self.store.read(self.name, self.schema)
        if len(self.store.part_sizes(self.name)) < 2:
            return rows
        return latest_per_key(rows, self.keys, self.values).select(*rows.columns)
