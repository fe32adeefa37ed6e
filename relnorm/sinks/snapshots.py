"""Several tables that change together.

The tables of a snapshot are written first, each to a new folder. One list then says where all of
them lie. It is replaced as one committed step, so readers see every table as it was before or
as it is after; a run that was stopped at any write leaves the last snapshot readable.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relnorm.sinks.store import TableStore


class Snapshot:
    """New tables for the set ``name`` of a store; readers see them after ``commit``."""

    def __init__(self, store: TableStore, name: str):
        self.store, self.name = store, name
        self.folder = f"{store.table_path(name)}_tables/{uuid.uuid4().hex}"
        self.row_counts: dict[str, int] = {}
        self._schemas: dict[str, T.StructType] = {}

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Write a table of the snapshot and return it as written."""
        seen = Observation(f"rows_{table}_{uuid.uuid4().hex}")
        rows.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(f"{self.folder}/{table}")
        self.row_counts[table] = int(seen.get["rows"])
        self._schemas[table] = rows.schema
        return self.read(table)

    def read(self, table: str) -> DataFrame:
        return self.store.spark.read.schema(self._schemas[table]).parquet(f"{self.folder}/{table}")

    def commit(self, tables: Iterable[str]) -> None:
        """Put these tables in place of the last snapshot's; others written here were steps on the way."""
        placed = [(table, f"{self.folder}/{table}", self._schemas[table].json()) for table in tables]
        self.store.replace(self.name, self.store.spark.createDataFrame(placed, "table_name string, folder string, columns string"))


def read_snapshot(store: TableStore, name: str) -> dict[str, DataFrame]:
    """The tables of the last committed snapshot, all of one state."""
    placed = store.read(name).collect()  # a row per table
    return {row.table_name: store.spark.read.schema(T.StructType.fromJson(json.loads(row.columns))).parquet(row.folder) for row in placed}
