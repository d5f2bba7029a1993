"""Spark session configuration and a helper for running independent jobs concurrently."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import stationlake

# Pickle the few Python functions that tasks run by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(stationlake)

Result = TypeVar("Result")

# Required for correct results, so these are always set.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
}

# These affect only performance and memory use, so existing session values take precedence.
PREFERRED_SETTINGS = {
    # INT96 timestamps have no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Raw snapshots are a few kilobytes each; the default open cost would pack only 32 of them into a task.
    "spark.sql.files.openCostInBytes": "128k",
    # A reading takes about 15 bytes in Parquet but hundreds in a sort or aggregation. With the default
    # sizes, partitions would grow to many millions of rows as the table grows.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    # The JVM does not JIT-compile methods above this size, so wider stages are faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Each task writes only a few date partitions. Keeping a writer open for each avoids a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # No stream waits for a watermark to emit, and the next batch with data evicts old state anyway.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

LOCAL_SETTINGS = {
    # Small shuffles would otherwise coalesce into one task that writes every date partition sequentially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Listing a few dozen local directories on the driver is faster than scheduling tasks to do it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100",
    # Registering a table would otherwise run a job just to gather statistics on its local directories.
    "spark.sql.hive.gatherFastStats": "false",
    # The default manager spawns several processes for each file rename on a local disk.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count adds a lookup before every write and delete.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# These can only be set when a session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A run plans the same stages repeatedly, and each must be recompiled if evicted from this cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Isolation gives every stream its own class loader, causing codegen cache misses.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Per-task row limits for shuffles, and for scans whose split size exceeds the preferred one.
ROWS_PER_SHUFFLE_TASK = 500_000
ROWS_PER_SCAN_TASK = 1_500_000

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_TUNING_LOCK = threading.Lock()


def is_local(spark: SparkSession) -> bool:
    """Return whether the application runs on a single machine."""
    return spark.sparkContext.master.startswith("local")


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to a session. This is idempotent."""
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        parallelism_keys = (
            "spark.sql.shuffle.partitions",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        )
        deployment_settings = LOCAL_SETTINGS | dict.fromkeys(parallelism_keys, cores)
        if (
            spark.sparkContext.master.startswith("local-cluster")
            and spark.conf.get(parallelism_keys[0], None) is None
        ):
            # Adaptive query execution (AQE) coalesces small partitions but never splits those of an aggregation.
            deployment_settings[_INITIAL_PARTITIONS_KEY] = max(200, 4 * cores)
    else:
        deployment_settings = CLUSTER_SETTINGS | {
            "spark.sql.shuffle.partitions": max(200, 4 * cores)
        }
    for key, value in (PREFERRED_SETTINGS | deployment_settings).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def tune_partitions(df: DataFrame) -> DataFrame:
    """Count ``df`` (a plain scan), tune the session's partitioning to sort or aggregate it, and return it unchanged.

    With a fixed shuffle partition count, per-task memory grows with the table. AQE's initial partition count is
    therefore scaled to the row count, and AQE coalesces any small partitions. Tuning only ever reduces partition
    sizes, so concurrent jobs do not undo each other's settings.
    """
    spark = df.sparkSession
    partition_counts = df.groupBy(F.spark_partition_id()).count()
    total_rows, max_partition_rows = partition_counts.agg(
        F.zeroifnull(F.sum("count")), F.zeroifnull(F.max("count"))
    ).first()
    num_partitions = math.ceil(total_rows / ROWS_PER_SHUFFLE_TASK)
    split_size = PREFERRED_SETTINGS[_MAX_PARTITION_BYTES_KEY]
    with _TUNING_LOCK:
        if num_partitions > int(
            spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
            or spark.conf.get("spark.sql.shuffle.partitions")
        ):
            spark.conf.set(_INITIAL_PARTITIONS_KEY, num_partitions)
        if max_partition_rows > ROWS_PER_SCAN_TASK:
            parse_bytes = (
                spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
            )
            spark.conf.set(
                _MAX_PARTITION_BYTES_KEY,
                min(
                    spark.conf.get(_MAX_PARTITION_BYTES_KEY),
                    split_size,
                    key=parse_bytes,
                ),
            )
    return df


def start(name: str = "stationlake") -> SparkSession:
    """Get or create a configured session. The master and resources come from ``spark-submit``."""
    return configure(
        SparkSession.builder.appName(name).config(map=STARTUP_SETTINGS).getOrCreate()
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run the jobs concurrently to make use of idle executors, and return their results.

    Every job runs to completion even if another fails. Failures are then raised as an ``ExceptionGroup``.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    failures = [future.exception() for future in futures if future.exception()]
    if failures:
        raise ExceptionGroup(f"{len(failures)} of {len(futures)} jobs failed", failures)
    return [future.result() for future in futures]
