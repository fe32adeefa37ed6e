"""Order exports as a stream: current state, order lines, daily counts, validation.

Order export files land in a folder and are read as a file stream with the
declared all-text schema. Every job checkpoints its progress (and state)
under the run folder, so a restart resumes from the last committed
micro-batch: sinks are idempotent ``foreachBatch`` writes keyed by the micro-batch id. Checkpoints live inside
the store's folder, so a table and the progress of the stream feeding it
always move together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relnorm.functions import explode_pairs, trim_spaces, utc_date
from relnorm.operators import distinct_lines
from relnorm.plans.current import merge_current_orders, stored_current_orders
from relnorm.plans.quality import order_reasons
from relnorm.plans.reports import ShopFacts
from relnorm.plans.shop import order_rows_with_id
from relnorm.schemas import ORDER_ROWS, ORDER_FIELDS
from relnorm.session import materialize
from relnorm.sinks import TableStore
from relnorm.sources import Exports

# Default file name pattern of order exports in a landing folder.
ORDER_FILES = "order_rows*.parquet"
LINE_KEY = ["src_file", "line_no"]


def order_stream(spark: SparkSession, landing_dir: str, glob: str = ORDER_FILES,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Order export rows as a stream over the Parquet files of ``landing_dir``."""
    reader = spark.readStream.schema(ORDER_ROWS).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def export_stream(spark: SparkSession, source_dir: str, glob: str = ORDER_FILES) -> DataFrame:
    """Order rows of ``source_dir`` as a stream.

    A large export is a folder ``order_rows.parquet/`` of part files, which is
    streamed as a folder; otherwise the files of ``source_dir`` matching
    ``glob`` are.
    """
    folder = f"{source_dir.rstrip('/')}/order_rows.parquet"
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isDirectory():
        return order_stream(spark, folder, "*.parquet")
    return order_stream(spark, source_dir, glob)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _checkpoint(store: TableStore, name: str) -> str:
    return f"{store.root}/_streams/{name}"


LINE_BUCKETS = 256
# Lines of a file whose arrival is recorded together, so that a long file isn't one task's.
BLOCK_LINES = 100_000
SEEN_SCHEMA = "src_file string, block long, first_line long, last_line long, bucket int"


def line_ranges(lines: DataFrame) -> DataFrame:
    """Different file lines as ranges without gaps: src_file, block, first_line, last_line and bucket."""
    block = ["src_file", "block", "bucket"]
    placed = lines.select("src_file", "bucket", "line_no", F.floor(F.col("line_no") / BLOCK_LINES).alias("block"))
    # Within a range, line numbers grow as fast as places do.
    shift = F.col("line_no") - F.row_number().over(Window.partitionBy(*block).orderBy("line_no"))
    ranges = placed.withColumn("_shift", shift).groupBy(*block, "_shift").agg(F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"))
    return ranges.select("src_file", "block", "first_line", "last_line", "bucket")


def first_arrivals(store: TableStore, name: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """Rows of a micro-batch whose file line (source file, line number) has not arrived before.

    Lines seen so far are kept on disk as ranges, so a file that arrived whole is a row or a few,
    and only the parts with this batch's files are read. Call ``remember`` once the batch is written.
    """
    rows = materialize(distinct_lines(batch).withColumn("bucket", F.pmod(F.xxhash64("src_file"), F.lit(LINE_BUCKETS)).cast("int")))
    buckets = [r.bucket for r in rows.select("bucket").distinct().collect()]  # LINE_BUCKETS at most
    seen = store.read_other_batches(f"{name}_seen", batch_id, SEEN_SCHEMA).where(F.col("bucket").isin(buckets))
    within = ((rows["src_file"] == seen["src_file"]) & (F.floor(rows["line_no"] / BLOCK_LINES) == seen["block"])
              & rows["line_no"].between(seen["first_line"], seen["last_line"]))
    return rows.join(seen, within, "left_anti")


def remember(store: TableStore, name: str, new_rows: DataFrame, batch_id: int) -> None:
    """Record the lines of a micro-batch as seen."""
    ranges = line_ranges(new_rows)  # in order, so a reader skips the buckets it doesn't need
    store.write_batch(f"{name}_seen", ranges.repartition("bucket").sortWithinPartitions("bucket"), batch_id)


# -- current orders ----------------------------------------------------------------
def run_current_orders(store: TableStore, stream: DataFrame) -> DataFrame:
    """Merge every micro-batch into ``current_orders``; replays change nothing."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_current_orders(store, batch)

    _run(stream.writeStream.foreachBatch(merge), _checkpoint(store, "current_orders"))
    return stored_current_orders(store)


def stream_current_orders(spark: SparkSession, source_dir: str, store_root: str | None = None,
                          glob: str = ORDER_FILES) -> DataFrame:
    """Keep the current-orders table up to date from the order files of ``source_dir``."""
    store = TableStore.for_new_run(spark, store_root)
    return run_current_orders(store, export_stream(spark, source_dir, glob))


# -- order lines -------------------------------------------------------------------
def order_lines_of(new_rows: DataFrame, known_articles: DataFrame) -> DataFrame:
    """Unpacked, valid, known order lines of order rows."""
    rows = order_rows_with_id(new_rows).select(*LINE_KEY, F.col("order_key").alias("order_id"), "items")
    pairs = explode_pairs(rows, "items", [*LINE_KEY, "order_id"])
    valid = pairs.where(F.col("quantity").isNotNull())
    return (valid.join(known_articles, "article", "left_semi")
            .select(*LINE_KEY, "pair_no", "order_id", "article", "quantity"))


def run_order_lines(store: TableStore, stream: DataFrame, known_articles: DataFrame) -> DataFrame:
    """Append the lines of newly arrived order rows to ``order_lines``; replays change nothing."""
    def add(batch: DataFrame, batch_id: int) -> None:
        new = first_arrivals(store, "order_lines", batch, batch_id)
        store.write_batch("order_lines", order_lines_of(new, known_articles), batch_id)
        remember(store, "order_lines", new, batch_id)

    _run(stream.writeStream.foreachBatch(add), _checkpoint(store, "order_lines"))
    return store.read("order_lines")


def stream_order_lines(spark: SparkSession, source_dir: str, store_root: str | None = None,
                       glob: str = ORDER_FILES) -> DataFrame:
    """Unpack arriving order rows into order lines, against the loaded product articles."""
    store = TableStore.for_new_run(spark, store_root)
    facts = ShopFacts(Exports(spark, source_dir))
    known = store.replace("known_articles",
                          facts.loaded_product_rows.select("article").distinct())
    return run_order_lines(store, export_stream(spark, source_dir, glob), known)


# -- daily status counts ------------------------------------------------------------
COUNTS_SCHEMA = "day date, status string, row_count bigint, latest timestamp"


def run_daily_status_counts(store: TableStore, stream: DataFrame, delay_days: int = 1) -> DataFrame:
    """Count newly arrived file lines per UTC export day and trimmed status; return all counts.

    Each micro-batch adds its counts as one part, whatever its days, so no late row is lost. A
    day closes once an export ``delay_days`` after its end has arrived: its counts then go to
    ``daily_status_closed``, once. Rows that arrive for a closed day still count in the result,
    and are listed in ``daily_status_corrections``.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        new = first_arrivals(store, "daily_status", batch, batch_id)
        counts = materialize(new.groupBy(utc_date("exported_at").alias("day"), trim_spaces("status").alias("status"))
                             .agg(F.count(F.lit(1)).alias("row_count"), F.max("exported_at").alias("latest")))
        store.write_batch("daily_status_parts", counts, batch_id)
        closed = store.read_other_batches("daily_status_closed", batch_id, "day date, status string, row_count bigint")
        closed = closed.select("day").distinct()
        store.write_batch("daily_status_corrections", counts.join(closed, "day", "left_semi").drop("latest"), batch_id)
        total = daily_status_counts(store)
        latest = store.read("daily_status_parts").agg(utc_date(F.max("latest")).alias("today"))
        over = total.join(F.broadcast(latest), F.date_add("day", delay_days) < F.col("today")).drop("today")  # one row
        store.write_batch("daily_status_closed", over.join(closed, "day", "left_anti"), batch_id)
        remember(store, "daily_status", new, batch_id)

    _run(stream.writeStream.foreachBatch(add), _checkpoint(store, "daily_status_counts"))
    return daily_status_counts(store)


def daily_status_counts(store: TableStore) -> DataFrame:
    """Counts per day and status over all micro-batches so far."""
    return store.read("daily_status_parts").groupBy("day", "status").agg(F.sum("row_count").alias("row_count"))


def stream_daily_status_counts(spark: SparkSession, source_dir: str,
                               store_root: str | None = None, glob: str = ORDER_FILES,
                               delay_days: int = 1) -> DataFrame:
    """Count arriving order rows per export day and status."""
    store = TableStore.for_new_run(spark, store_root)
    return run_daily_status_counts(store, export_stream(spark, source_dir, glob), delay_days)


# -- validation --------------------------------------------------------------------
def run_order_validation(store: TableStore, stream: DataFrame, point_rows: DataFrame) -> DataFrame:
    """Pass clean rows on to ``order_rows_staged`` and failing ones to the quarantine."""
    fields = ["src_file", "line_no", "exported_at", *ORDER_FIELDS]

    def route(batch: DataFrame, batch_id: int) -> None:
        new = first_arrivals(store, "order_validation", batch, batch_id)
        checked = materialize(order_reasons(new, point_rows, keep=fields, failing_only=False))
        store.write_batch("order_rows_staged",
                          checked.where(F.size("reasons") == 0).select(*fields), batch_id)
        store.write_batch("order_rows_quarantine",
                          checked.where(F.size("reasons") > 0)
                          .select("src_file", "line_no", "order_id", "reasons"), batch_id)
        remember(store, "order_validation", new, batch_id)

    _run(stream.writeStream.foreachBatch(route), _checkpoint(store, "order_validation"))
    return store.read("order_rows_quarantine")


def stream_order_validation(spark: SparkSession, source_dir: str, store_root: str | None = None,
                            glob: str = ORDER_FILES) -> DataFrame:
    """Validate arriving order rows; divert failing rows to a quarantine table."""
    store = TableStore.for_new_run(spark, store_root)
    points = Exports(spark, source_dir).points
    return run_order_validation(store, export_stream(spark, source_dir, glob), points)
