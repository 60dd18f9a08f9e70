"""Write micro-batches to tables with exactly-once semantics."""

from __future__ import annotations

import functools
import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from lakepipe.filesystem import Location
from lakepipe.sinks.table import Table

# A table, or one of its partitions, is compacted when it has this many small segments.
COMPACT_AT = 16

Progress = dict[str, Any]


def build_idempotent_writer(
    stream: DataFrame,
    table: Table,
    checkpoint: str,
    write_batch: Callable[[DataFrame, Progress], None],
) -> DataStreamWriter:
    """Build a writer that calls ``write_batch`` for each batch, skipping committed batches replayed after a restart.

    ``write_batch`` must commit the given progress with its rows, so that the batch ID is recorded
    atomically with the data. The table is compacted and vacuumed after each write.
    """

    @functools.cache
    def get_progress_key() -> str:
        # The query ID is tied to the checkpoint. A new checkpoint restarts batch IDs at 0 and gets a new key.
        return (
            "stream:"
            + json.loads(Location(table.spark, f"{checkpoint}/metadata").read_bytes())[
                "id"
            ]
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > table.version().properties.get(get_progress_key(), -1):
            write_batch(batch, {get_progress_key(): batch_id})
            compact_and_vacuum(table)
        else:
            # Stateful operators commit their state only when their output is consumed.
            batch.write.format("noop").mode("append").save()

    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        process_batch
    )


def compact_and_vacuum(table: Table) -> None:
    """Delete files that the latest two table versions do not need, then compact small segments."""
    table.purge(versions=2)
    table.compact(at_least=COMPACT_AT)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context and unpersist it on exit."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def process_available(writer: DataStreamWriter) -> None:
    """Run a streaming query until it has processed all currently available data."""
    writer.trigger(availableNow=True).start().awaitTermination()
