"""A small versioned Parquet table store on any Hadoop file system.

Layout: ``<root>/<table>/g<generation>/<part>/``. Replacing a table writes a new
generation, appending adds a part to the current one, and a part counts once
Spark's committer has written its ``_SUCCESS`` marker. Readers take the newest
generation with a committed part, so a failed or running write is never seen,
and a plan may read a table and replace it in the same run without
overwriting the files it reads. Older generations are kept; ``vacuum`` removes
only generations this store object wrote itself.

A part named after a micro-batch id is written once: a replay of a committed
batch is a no-op, which makes ``foreachBatch`` sinks idempotent. Each part keeps its schema in
``_schema.json`` so reading a table needs no schema-inference job.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relnorm.session import shared_dir

_SUCCESS = "_SUCCESS"
_SCHEMA = "_schema.json"


class TableStore:
    """Tables of one store root, written and read with Spark."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: list[str] = []
        self.row_counts: dict[str, int] = {}
        self._schemas: dict[str, T.StructType] = {}

    @classmethod
    def for_new_run(cls, spark: SparkSession, root: str | None = None) -> "TableStore":
        """The store in folder ``root``, or one in a fresh shared folder if none is given.

        Jobs that get the same ``root`` again go on with its tables: they resume, extend or
        replace them.
        """
        if root:
            return cls(spark, root)
        base = shared_dir(spark) + "/relnorm_runs"
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        return cls(spark, f"{base}/run-{stamp}-{uuid.uuid4().hex[:8]}")

    # -- file system helpers -------------------------------------------------
    def _fs(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def _children(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())

    def _committed(self, path: str) -> bool:
        return self._exists(f"{path}/{_SUCCESS}")

    def _write_text(self, path: str, text: str) -> None:
        fs, p = self._fs(path)
        out = fs.create(p, True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def _read_text(self, path: str) -> str | None:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        reader = self.spark._jvm.java.io.BufferedReader(
            self.spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)

    def _write_part(self, name: str, df: DataFrame, path: str, mode: str = "errorifexists",
                    partition_by: list[str] | None = None) -> None:
        writer = df.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._write_text(f"{path}/{_SCHEMA}", df.schema.json())
        self._schemas[name] = df.schema

    def _schema_of(self, name: str, parts: list[str]) -> T.StructType | None:
        if name in self._schemas:
            return self._schemas[name]
        text = self._read_text(f"{parts[0]}/{_SCHEMA}")
        if text:
            self._schemas[name] = T.StructType.fromJson(json.loads(text))
            return self._schemas[name]
        return None

    # -- layout --------------------------------------------------------------
    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _generations(self, name: str) -> list[str]:
        return [g for g in self._children(self.table_path(name)) if g.startswith("g")]

    def _parts(self, name: str, gen: str) -> list[str]:
        base = f"{self.table_path(name)}/{gen}"
        return [f"{base}/{p}" for p in self._children(base) if self._committed(f"{base}/{p}")]

    def _current(self, name: str) -> tuple[str | None, list[str]]:
        for gen in reversed(self._generations(name)):
            parts = self._parts(name, gen)
            if parts:
                return gen, parts
        return None, []

    # -- public API ----------------------------------------------------------
    def exists(self, name: str) -> bool:
        return self._current(name)[0] is not None

    def part_sizes(self, name: str) -> list[int]:
        """Bytes of each committed part of a table, in the order they were added."""
        sizes = []
        for part in self._current(name)[1]:
            fs, path = self._fs(part)
            sizes.append(int(fs.getContentSummary(path).getLength()))
        return sizes

    def read(self, name: str, schema: T.StructType | str | None = None) -> DataFrame:
        """Read the current rows of a table."""
        _, parts = self._current(name)
        if not parts:
            if schema is None:
                raise FileNotFoundError(f"table {name!r} has no committed rows in {self.root}")
            return self.spark.createDataFrame([], schema)
        schema = schema or self._schema_of(name, parts)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*parts)

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Replace all rows of a table (truncate and reload); return the new rows.

        The number of rows written is observed during the write itself and
        kept in ``row_counts``. ``partition_by`` lays the files out in
        ``column=value`` folders, so filters on those columns read only theirs.
        """
        gens = self._generations(name)
        nxt = int(gens[-1][1:]) + 1 if gens else 1
        path = f"{self.table_path(name)}/g{nxt:06d}/p000000"
        obs = Observation(f"rows_{name}_{nxt}")
        self._write_part(name, df.observe(obs, F.count(F.lit(1)).alias("rows")), path,
                         partition_by=partition_by)
        self.row_counts[name] = int(obs.get["rows"])
        self._written.append(f"{self.table_path(name)}/g{nxt:06d}")
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add rows to a table as a new part of its current generation; return the part."""
        gen, _ = self._current(name)
        gen = gen or "g000001"
        base = f"{self.table_path(name)}/{gen}"
        parts = self._children(base)
        nxt = max([int(p[1:]) for p in parts if p.startswith("p")] + [-1]) + 1
        path = f"{base}/p{nxt:06d}"
        self._write_part(name, df, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def read_batch(self, name: str, batch_id: int) -> DataFrame:
        """Rows that ``write_batch`` wrote under this id."""
        _, parts = self._current(name)
        own = [p for p in parts if p.rsplit("/", 1)[1].startswith(f"b{batch_id:012d}")]
        return self.spark.read.schema(self._schema_of(name, own)).parquet(*own)

    def read_other_batches(self, name: str, batch_id: int, schema: str) -> DataFrame:
        """Rows of all parts but those of one batch, so a replay sees what its first try saw."""
        _, parts = self._current(name)
        stem = f"b{batch_id:012d}"
        parts = [p for p in parts if not p.rsplit("/", 1)[1].startswith(stem)]
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*parts)

    def write_batch(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's rows as the part named by its id, once.

        A replay of a batch whose part is committed does nothing; after an
        attempt that failed before committing, the rows go to a new attempt
        folder (uncommitted folders are never read), so nothing is deleted.
        """
        gen, _ = self._current(name)
        base = f"{self.table_path(name)}/{gen or 'g000001'}"
        stem = f"b{batch_id:012d}"
        attempts = [p for p in self._children(base) if p == stem or p.startswith(stem + "-")]
        if any(self._committed(f"{base}/{p}") for p in attempts):
            return
        path = f"{base}/{stem}" if not attempts else f"{base}/{stem}-{len(attempts)}"
        self._write_part(name, df, path)

    def vacuum(self, name: str, keep: int = 1) -> None:
        """Delete old generations of ``name`` that this store object wrote itself."""
        gens = self._generations(name)
        old = {f"{self.table_path(name)}/{g}" for g in gens[:-keep]} if keep else set()
        for path in [p for p in self._written if p in old]:
            fs, p = self._fs(path)
            fs.delete(p, True)
            self._written.remove(path)
