"""Exact deduplication with counting quotient filters.

Each partition counts the fingerprints of its texts in small filters, one per shard of the fingerprint space. A
shard's filters merge losslessly. Only texts whose fingerprint occurs more than once are shuffled, and these
candidates are compared byte for byte to confirm duplicates.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakepipe.llm import corpus
from lakepipe.llm.arrays import run_offsets
from lakepipe.llm.corpus import KEY
from lakepipe.llm.parcels import map_batches, apply_per_shard
from lakepipe.llm.quotient_filter import FINGERPRINT_BITS, QuotientFilter

SHARD_ROWS = 1_000_000
# A partition with more batches than this builds several sets of filters, which bounds its memory use.
_BATCHES_PER_FILTER = 100


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row of ``docs``.

    Texts are duplicates if they are identical after lower-casing A-Z; null equals empty. Each group keeps exactly one
    row with the largest id, even if that row is repeated. A row with a null id is kept only if all its group's are null.
    """
    digests, candidate_fingerprints, verified_df = _verify_duplicates(docs)
    unique_df = digests.join(candidate_fingerprints, "fingerprint", "left_anti")
    unique_df = unique_df.withColumns(
        {
            "keep_id": F.col("doc_id"),
            "group_size": F.lit(1).cast("long"),
            "kept": F.lit(True),
        }
    )
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    return unique_df.select(*columns).unionByName(verified_df.select(*columns))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all their columns."""
    verified_by_key = _verify_duplicates(docs)[2].groupBy(*KEY)
    return corpus.deduplicate_groups(
        docs,
        verified_by_key.agg(
            F.count("*").alias("rows"), F.bool_or("kept").alias("kept")
        ),
    )


def _verify_duplicates(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the digests of all rows, the repeated fingerprints, and the candidate rows flagged with ``kept``."""
    spark = corpus.configure_session(docs)
    texts = corpus.select_keyed_texts(docs)
    doc_id = corpus.as_doc_id(F.col("id"))
    digest_checkpoint = corpus.checkpoint_with_metrics(
        map_batches(texts, _compute_digests, "id long, tag int, text_sha256 string"),
        "digests",
    )
    shards = corpus.compute_num_shards(
        spark, digest_checkpoint.figures["rows"], SHARD_ROWS
    )
    digests = digest_checkpoint.frame.withColumns(
        {"doc_id": doc_id, "fingerprint": _fingerprint(F.col("text_sha256"), shards)}
    )

    filters = digests.select("fingerprint").mapInArrow(
        _build_filters, "shard int, filter binary"
    )
    candidate_fingerprints = corpus.checkpoint_lookup(
        apply_per_shard(filters, _find_duplicate_fingerprints, "fingerprint long"),
        "suspects",
    )

    candidate_keys = corpus.checkpoint_lookup(
        digests.join(candidate_fingerprints, "fingerprint")
        .select(*KEY, "text_sha256")
        .distinct(),
        "routed",
    )
    candidates_df = texts.join(candidate_keys, list(KEY)).withColumn(
        "text", F.arrow_udf(_lower, "binary")("text")
    )
    candidates_df = corpus.stored(
        candidates_df.withColumns(
            {"doc_id": doc_id, "row": F.monotonically_increasing_id()}
        ),
        "routed-texts",
    )
    row_to_keep = F.max(F.struct("doc_id", "row")).alias("best")
    groups = corpus.checkpoint_for_shuffle_join(
        candidates_df.groupBy("text").agg(
            row_to_keep, F.count("*").alias("group_size")
        ),
        "groups",
    )
    result_columns = {
        "keep_id": F.col("best.doc_id"),
        "kept": F.col("best.row") == F.col("row"),
    }
    return (
        digests,
        candidate_fingerprints,
        candidates_df.join(groups, "text").withColumns(result_columns),
    )


def _fingerprint(digest: Column, shards: int) -> Column:
    """Derive a fingerprint with the shard id in the high bits and the value stored in its filter in the low bits."""
    return F.conv(digest.substr(1, 15), 16, 10).cast("long") % (
        shards << FINGERPRINT_BITS
    )


def _compute_digests(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    digests = [
        hashlib.sha256(text.lower()).hexdigest() for text in batch["text"].to_pylist()
    ]
    yield batch.select(KEY).append_column("text_sha256", pa.array(digests, pa.string()))


def _lower(texts: pa.Array) -> pa.Array:
    return pa.array([text.lower() for text in texts.to_pylist()], pa.binary())


def _build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while buffered := [
        batch["fingerprint"].to_numpy()
        for batch in itertools.islice(batches, _BATCHES_PER_FILTER)
    ]:
        shard_ids, fingerprints = np.divmod(
            np.sort(np.concatenate(buffered)), 1 << FINGERPRINT_BITS
        )
        shard_offsets = run_offsets(shard_ids)
        parts = (
            fingerprints[start:end] for start, end in itertools.pairwise(shard_offsets)
        )
        filters = [
            QuotientFilter.of(part, np.ones_like(part)).to_bytes() for part in parts
        ]
        yield pa.record_batch(
            {
                "shard": shard_ids[shard_offsets[:-1]].astype(np.int32),
                "filter": pa.array(filters, pa.binary()),
            }
        )


def _find_duplicate_fingerprints(filters: pa.Table) -> pa.Table:
    merged_filter = QuotientFilter.merged(
        map(QuotientFilter.from_bytes, filters["filter"].to_pylist())
    )
    fingerprints, counts = merged_filter.entries()
    return pa.table(
        {
            "fingerprint": fingerprints[counts > 1]
            + (filters["shard"][0].as_py() << FINGERPRINT_BITS)
        }
    )
