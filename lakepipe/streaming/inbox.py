"""Inputs for the streaming jobs: a landing folder of Parquet files, or a backfill from stored data."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lakepipe.errors import LakepipeError
from lakepipe.filesystem import Location
from lakepipe.sinks.table import Table
from lakepipe.sources.folders import new_files_reader
from lakepipe.streaming.batches import process_available

StreamJob = Callable[[DataFrame, Table, str], DataStreamWriter]


def read_inbox(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream rows from Parquet files that arrive anywhere under ``folder``, reading each file once."""
    return new_files_reader(spark, batch_bytes).schema(schema).parquet(folder)


def backfill(
    job: StreamJob, table: Table, source_df: DataFrame, delivery: Column
) -> int:
    """Replay stored rows through a streaming job in ``delivery`` order and return the number of batches.

    The job restarts from its checkpoint for each ``delivery`` value, so each is exactly one micro-batch
    regardless of size. The inbox and checkpoint are stored under the table root. On completion, only the
    ``path`` and delivery of the input rows are retained. Later calls use these keys to skip processed
    rows, whether resuming after an interruption or loading additional data.
    """
    spark = table.spark
    stream_dir = table.root / "_stream"
    inbox_dir = stream_dir / "inbox"
    backlog_dir = stream_dir / f"backlog-{uuid.uuid4().hex}"
    run_dir = inbox_dir / uuid.uuid4().hex
    processed_table = Table(spark, (stream_dir / "fed").uri)
    dedup_key = F.struct("path", delivery.alias("delivery"))

    def read_dedup_keys(location: Location) -> DataFrame:
        staged_df = spark.read.schema(source_df.schema).parquet(
            location.uri, recursiveFileLookup=True
        )
        return staged_df.select(dedup_key.alias("parcel")).distinct()

    is_resumed = inbox_dir.exists()
    if table.exists() and not is_resumed:
        raise LakepipeError(f"a backfill could double the rows of {table.root.uri}")
    run_dir.make_folder()
    writer = job(
        read_inbox(spark, inbox_dir.uri, source_df.schema),
        table,
        (stream_dir / "checkpoint").uri,
    )
    if is_resumed:
        process_available(writer)
        inbox_keys = read_dedup_keys(inbox_dir)
        processed_keys = inbox_keys.unionByName(
            processed_table.read(if_missing=inbox_keys.schema)
        )
        source_df = source_df.join(
            processed_keys, dedup_key == processed_keys.parcel, "left_anti"
        )

    source_df.withColumn("_delivery", delivery).write.partitionBy("_delivery").parquet(
        backlog_dir.uri
    )
    delivery_partitions = [
        name for name in backlog_dir.children() if name.startswith("_delivery=")
    ]
    for index, name in enumerate(delivery_partitions):
        (backlog_dir / name).move(run_dir / str(index))
        process_available(writer)
    processed_table.commit_append(processed_table.stage(read_dedup_keys(run_dir)))
    for temp_dir in (run_dir, backlog_dir):
        temp_dir.remove()
    table.purge()
    return len(delivery_partitions)
