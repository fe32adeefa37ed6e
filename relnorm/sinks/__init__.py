"""Sinks: a versioned Parquet table store, tables merged by bucket or when read, and tables that change together."""

from relnorm.sinks.buckets import BucketedTable
from relnorm.sinks.latest import LatestTable
from relnorm.sinks.snapshots import Snapshot, read_snapshot
from relnorm.sinks.store import TableStore

__all__ = ["BucketedTable", "LatestTable", "Snapshot", "TableStore", "read_snapshot"]
