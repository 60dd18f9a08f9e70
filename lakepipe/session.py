"""Spark session configuration and the shared work folder for intermediate results."""

from __future__ import annotations

import functools
import sys
import tempfile
import uuid
from collections.abc import Mapping

from pyspark import cloudpickle
from pyspark.sql import SparkSession

from lakepipe.errors import SettingsError
from lakepipe.filesystem import Location

# Required for correctness: timestamps are UTC, keys are case-sensitive, and duplicate keys take the last value.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.caseSensitive": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}

# These only affect performance and memory usage, so existing session values are not overridden.
PREFERRED_SETTINGS = {
    # Enables Parquet statistics for timestamps, so that high-water mark filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Lets a task write valid and rejected rows concurrently without sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Splits skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lets AQE coalesce a small cached micro-batch, regardless of the shuffle partition count.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Keeps a task's sketches (a few KB each) in a hash table instead of falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # The JVM does not JIT-compile methods above this size, which a wide mapping's generated code would exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Log folders contain many small files. The default would create a task and an output file for every 32 of them.
    "spark.sql.files.openCostInBytes": "128k",
    # Spark would otherwise launch one listing task per file in a micro-batch.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "256",
    # A Python worker buffers several batches and retains that memory. By default, a batch of files is 64 MB.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Stores streaming state on disk and checkpoints only each micro-batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# These can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A load reuses the same few plans across many tables, so their compiled code is worth caching.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column expression doubles the planning time of a wide mapping.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Metrics observed during a write are delivered as listener events, which a full queue would drop.
    "spark.scheduler.listenerbus.eventqueue.capacity": "100000",
    # Each streaming query would otherwise get its own class loader and Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
}

_PROCESS_FOLDER = f"lakepipe-{uuid.uuid4().hex}"
_created_folders: set[str] = set()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. If ``master`` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName("lakepipe").config(map=STARTUP_SETTINGS)
    if master:
        builder = builder.master(master)
    return configure(builder.config(map=dict(settings or {})).getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Configure an existing session for this library and return it."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    # Serialize the few Python helpers with their tasks, so executors do not need the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return spark


def new_work_folder(spark: SparkSession, name: str) -> str:
    """A path that nothing uses yet, under the shared folder named by ``spark.checkpoint.dir``."""
    folder = f"{_shared_folder(spark)}/{_PROCESS_FOLDER}"
    _created_folders.add(folder)
    return f"{folder}/{name}-{uuid.uuid4().hex}"


def remove_work_folders(spark: SparkSession) -> None:
    """Remove every folder this process got from :func:`new_work_folder`. Call it once all results are consumed."""
    while _created_folders:
        Location(spark, _created_folders.pop()).remove()


def _shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] not in ("local", "local-cluster"):
        raise SettingsError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{_local_temp_folder().name}"


@functools.cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return the temporary directory used as the fallback shared folder in local mode. It is deleted at exit."""
    return tempfile.TemporaryDirectory(prefix="lakepipe-", ignore_cleanup_errors=True)
