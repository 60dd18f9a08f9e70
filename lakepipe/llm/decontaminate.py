"""Remove benchmark passages from training documents.

A hash index of the benchmark's word windows (n-grams) is broadcast. Every window of every document is looked up in
it, and each hit is verified word for word. The documents are read once and never shuffled.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakepipe.errors import SettingsError
from lakepipe.frames import unique_column_name, with_columns_once
from lakepipe.llm import corpus
from lakepipe.llm.arrays import find, concat_ranges
from lakepipe.llm.texts import (
    LETTER_OR_DIGIT,
    Block,
    Words,
    iter_blocks,
    cut_spans,
    merge_spans,
    window_hashes,
)

# The index for a benchmark part is about five times the size of its text, and at most twelve times.
PART_BYTES = 8 * 1024 * 1024
_PREFILTER_BITS = 22
_NON_WORD_TO_SPACE = bytes(
    byte if LETTER_OR_DIGIT[byte] else ord(" ") for byte in range(256)
)
_RESULT_SCHEMA = "n_words long, n_hit long, item_ids array<string>, hit_spans array<struct<start: int, end: int>>"
_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "hit_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, the sorted matching ``item_ids``, and ``hit_spans`` as byte offsets.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window is
    ``window`` consecutive words of a ``benchmark`` item (``item_id``, ``text``), or all words of a shorter item.
    A word is a hit if it is part of a matched window. Null texts have no words, in both documents and items.
    Rows that share an item id count as one item, and a null item id is treated as ''.

    A benchmark larger than ``part_bytes`` is broadcast in parts, with one pass over the documents per part.
    """
    scanned_df, result_column = _with_scan_results(docs, benchmark, window, part_bytes)
    return corpus.with_struct_fields(scanned_df, F.col(result_column)).drop(
        result_column
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows in which :func:`find_contamination` finds no hits."""
    scanned_df, result_column = _with_scan_results(docs, benchmark, window, PART_BYTES)
    return scanned_df.filter(F.col(result_column)["n_hit"] == 0).drop(result_column)


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Remove the spans found by :func:`find_contamination` from ``text``, keeping all rows. A null text stays null."""
    scanned_df, result_column = _with_scan_results(docs, benchmark, window, PART_BYTES)
    cleaned_text = F.arrow_udf(cut_spans, "binary")(
        F.col("text").cast("binary"), F.col(result_column)["hit_spans"]
    )
    return scanned_df.withColumn("text", cleaned_text.cast("string")).drop(
        result_column
    )


def _with_scan_results(
    docs: DataFrame, benchmark: DataFrame, window: int, part_bytes: int
) -> tuple[DataFrame, str]:
    """Return the documents with an added scan result column, and the name of that column."""
    if window < 1:
        raise SettingsError("window must be at least 1")
    spark = corpus.configure_session(docs)
    result_column, previous_column = (
        unique_column_name(prefix, docs.columns) for prefix in ("_hits", "_earlier")
    )
    scanned_df = docs.withColumn(
        result_column, F.lit(None).cast(f"struct<{_RESULT_SCHEMA}>")
    )
    broadcast_index = None
    for items in _iter_benchmark_parts(benchmark, part_bytes):
        if broadcast_index is not None:
            scanned_df = corpus.stored(scanned_df, "scanned")
            broadcast_index.destroy()
        broadcast_index = spark.sparkContext.broadcast(
            _build_window_index(items, window)
        )
        scan_result = _make_scan_udf(broadcast_index)(
            corpus.text_bytes(), previous_column
        )
        scanned_df = with_columns_once(
            scanned_df.withColumnRenamed(result_column, previous_column),
            {result_column: scan_result},
        ).drop(previous_column)
    return scanned_df, result_column


def _iter_benchmark_parts(
    benchmark: DataFrame, part_bytes: int
) -> Iterator[list[tuple[str, bytes]]]:
    """Lazily fetch benchmark items in parts of bounded size. Always yields at least one part."""
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")), corpus.text_bytes()
    )
    part, size = [], 0
    for item_id, text in items.toLocalIterator():
        size += len(item_id) + len(text) + 1
        if part and size > part_bytes:
            yield part
            part, size = [], len(item_id) + len(text) + 1
        part.append((item_id, bytes(text)))
    yield part


def _build_window_index(items: list[tuple[str, bytes]], window: int) -> dict:
    """Build an index of sorted window ``hashes`` and their locations in ``text`` (``places``: item, start, end)."""
    block = Block(
        [b" ".join(text.translate(_NON_WORD_TO_SPACE).split()) for _, text in items],
        lower=True,
    )
    words = block.words()
    window_lengths = np.minimum(words.counts, window)
    hashes, locations = [], []
    for length, ngram_hashes in enumerate(
        window_hashes(block.hashes(words.starts, words.ends), window), 1
    ):
        item_indices = np.flatnonzero(window_lengths == length)
        window_counts = words.counts[item_indices] - length + 1
        window_starts = concat_ranges(words.offsets[item_indices], window_counts)
        hashes.append(ngram_hashes[window_starts])
        locations.append(
            np.stack(
                [
                    np.repeat(item_indices, window_counts),
                    words.starts[window_starts],
                    words.ends[window_starts + length - 1],
                ],
                1,
            )
        )
    hashes = np.concatenate(hashes)
    locations = np.concatenate(locations).astype(np.int32)
    order = np.lexsort((locations[:, 0], hashes))
    # One lookup in this hash prefix filter rules out most document windows without a binary search.
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[hashes >> (64 - _PREFILTER_BITS)] = True
    return {
        "lengths": set(window_lengths.tolist()) - {0},
        "sieve": prefilter,
        "hashes": hashes[order],
        "places": locations[order],
        "text": block.data,
        "item_ids": [item_id for item_id, _ in items],
    }


def _find_matches(
    index: dict, block: Block, words: Words
) -> Iterator[tuple[int, int, int, set[str]]]:
    """Yield the row number, byte span and item ids of each verified window match."""

    @functools.cache
    def lookup_item_ids(window_text: bytes, window_hash: np.uint64) -> set[str]:
        phrase = b" ".join(window_text.translate(_NON_WORD_TO_SPACE).split())
        candidates = index["places"][
            index["hashes"]
            .searchsorted(window_hash) : index["hashes"]
            .searchsorted(window_hash, "right")
        ]
        return {
            index["item_ids"][item]
            for item, start, end in candidates.tolist()
            if index["text"][start:end] == phrase
        }

    max_length = max(index["lengths"], default=0)
    for length, ngram_hashes in enumerate(
        window_hashes(block.hashes(words.starts, words.ends), max_length), 1
    ):
        if length not in index["lengths"]:
            continue
        window_starts = np.flatnonzero(
            index["sieve"][(ngram_hashes >> (64 - _PREFILTER_BITS)).view(np.int64)]
        )
        window_starts = window_starts[
            find(index["hashes"], ngram_hashes[window_starts])[0]
        ]
        rows = np.searchsorted(words.offsets, window_starts, "right") - 1
        within_document = window_starts + length <= words.offsets[rows + 1]
        window_starts = window_starts[within_document]
        rows = rows[within_document]
        spans = (
            words.starts[window_starts].tolist(),
            words.ends[window_starts + length - 1].tolist(),
        )
        for row, start, end, window_hash in zip(
            rows.tolist(), *spans, ngram_hashes[window_starts]
        ):
            if item_ids := lookup_item_ids(block.data[start:end], window_hash):
                yield row, start, end, item_ids


def _make_scan_udf(broadcast_index: Broadcast) -> Callable[..., Column]:
    return F.arrow_udf(
        lambda texts, previous_results: _scan(
            broadcast_index.value, texts, previous_results
        ),
        _RESULT_SCHEMA,
    )


def _scan(index: dict, texts: pa.Array, previous_results: pa.Array) -> pa.Array:
    results = []
    for block in iter_blocks(texts, lower=True):
        words = block.words(LETTER_OR_DIGIT)
        spans_by_row = defaultdict(list)
        item_ids_by_row = defaultdict(set)
        for row, result in enumerate(previous_results[block.rows].to_pylist()):
            if result and result["n_hit"]:
                spans_by_row[row] += [
                    (span["start"], span["end"]) for span in result["hit_spans"]
                ]
                item_ids_by_row[row].update(result["item_ids"])
        for row, start, end, matched_item_ids in _find_matches(index, block, words):
            spans_by_row[row].append((start, end))
            item_ids_by_row[row] |= matched_item_ids
        for row, n_words in enumerate(words.counts.tolist()):
            merged_spans = merge_spans(spans_by_row[row])
            n_hit = (
                int(np.diff(words.starts.searchsorted(merged_spans)).sum())
                if merged_spans
                else 0
            )
            results.append((n_words, n_hit, sorted(item_ids_by_row[row]), merged_spans))
    return pa.array(results, _RESULT_TYPE)
