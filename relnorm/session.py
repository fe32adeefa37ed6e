"""Session helpers: where lineage cuts and run tables live."""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and run tables.

    The cluster names it in ``spark.checkpoint.dir``; when that is unset the
    session's warehouse folder is used instead, which is shared storage on a
    cluster as well.
    """
    ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if ckpt:
        return ckpt.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable directory.

    Keeps a directory that is already configured and only sets one when none
    is, so the cluster's own setting always wins.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    target = shared_dir(spark) + "/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()



def materialize(df: DataFrame) -> DataFrame:
    """Cut ``df``'s lineage with a reliable checkpoint, computing it only once.

    Spark writes a checkpoint in a second job; persisting first lets that job
    reuse the rows instead of recomputing them. The result survives lost
    executors, since it is read back from the checkpoint folder.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    done = cached.checkpoint(eager=True)
    cached.unpersist()
    return done

# Target size of one shuffle or scan partition.
PARTITION_BYTES = 256 * 1024 * 1024
# Largest table the planner may broadcast on its own.
BROADCAST_BYTES = 64 * 1024 * 1024


def cluster_conf(input_bytes: int, total_cores: int,
                 partition_bytes: int = PARTITION_BYTES) -> dict[str, str]:
    """Session settings for jobs reading about ``input_bytes`` on ``total_cores`` cores.

    Shuffle partitions start at the input size over the partition target (at
    least two per core) and adaptive execution coalesces them and splits
    skewed ones, so partitions stay near ``partition_bytes`` and fit executor
    memory. Streaming state lives in RocksDB, off the JVM heap.
    """
    shuffle = max(2 * total_cores, math.ceil(input_bytes / partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(BROADCAST_BYTES),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
