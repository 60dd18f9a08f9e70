"""Utilities for shuffling billions of small records.

One Spark row per n-gram would cost several times the record's 12 bytes. Instead, each task packs records for the
same shard into a single row with a binary payload, and Spark shuffles those rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakepipe.llm.arrays import chain, run_offsets, segment_sums
from lakepipe.llm.texts import Block, iter_blocks

PAYLOAD_SCHEMA = "shard int, records binary"
_COUNT_DTYPE = np.dtype([("hash", "u8"), ("count", "u4")])


def assign_shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Map each hash to a shard id using its upper 32 bits. Sorted hashes produce sorted shard ids."""
    return (((hashes >> 32) * np.uint64(shards)) >> 32).astype(
        np.min_scalar_type(shards)
    )


def pack(records: np.ndarray, shard_ids: np.ndarray) -> pa.RecordBatch:
    """Serialise records into one payload per non-empty shard, preserving their order within each shard."""
    order = np.argsort(shard_ids, kind="stable")
    records, shard_ids = records.take(order), shard_ids[order]
    offsets = run_offsets(shard_ids)
    payloads = [
        records[start:end].tobytes() for start, end in zip(offsets[:-1], offsets[1:])
    ]
    return pa.record_batch(
        {
            "shard": shard_ids[offsets[:-1]].astype(np.int32),
            "records": pa.array(payloads, pa.binary()),
        }
    )


def pack_by_document(records: np.ndarray, shards: int) -> pa.Table:
    """Pack records into payloads, sharded by document key (``id`` and ``tag``)."""
    key_hashes = chain(
        records["id"].astype(np.uint64), records["tag"].astype(np.uint64)
    )
    return pa.table(pack(records, assign_shards(key_hashes, shards)))


def unpack(
    payloads: pa.Table | pa.RecordBatch, dtype: np.dtype, column: str = "records"
) -> np.ndarray:
    return np.frombuffer(b"".join(payloads[column].to_pylist()), dtype)


def build_records(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    records = np.empty(len(columns[0]), dtype)
    for name, values in zip(dtype.names, columns, strict=True):
        records[name] = values
    return records


def map_batches(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to each batch with ``mapInArrow``, holding only one batch in memory at a time."""
    return rows.mapInArrow(
        lambda batches: (result for batch in batches for result in work(batch)), schema
    )


def apply_per_shard(
    payloads: DataFrame, work: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group payloads by shard and apply ``work`` to each group."""
    return payloads.groupBy("shard").applyInArrow(lambda table: work(table), schema)


def count_hashes(
    texts: DataFrame, extract_hashes: Callable[[Block], np.ndarray], shards: int
) -> DataFrame:
    """Return the exact ``count`` of each ``hash`` that ``extract_hashes`` produces from the lower-cased texts."""

    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        batch_hashes = np.concatenate(
            [extract_hashes(block) for block in iter_blocks(batch["text"], lower=True)]
        )
        hashes, counts = np.unique(batch_hashes, return_counts=True)
        yield pack(
            build_records(_COUNT_DTYPE, hashes, counts), assign_shards(hashes, shards)
        )

    def merge_counts(payloads: pa.Table) -> pa.Table:
        records = unpack(payloads, _COUNT_DTYPE)
        records = records.take(np.argsort(records["hash"]))
        offsets = run_offsets(records["hash"])
        counts = segment_sums(records["count"].astype(np.int64), offsets)
        return pa.table(
            {"hash": records["hash"][offsets[:-1]].view(np.int64), "count": counts}
        )

    return apply_per_shard(
        map_batches(texts.select("text"), count_batch, PAYLOAD_SCHEMA),
        merge_counts,
        "hash long, count long",
    )
