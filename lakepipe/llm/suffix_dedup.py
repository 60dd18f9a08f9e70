"""Exact substring deduplication using a logarithmic number of suffix arrays.

A full suffix array would be many times the size of the corpus, so suffixes are sampled with minimizers: of every
``min_bytes - PREFIX_BYTES + 1`` consecutive suffixes, the one whose leading bytes hash lowest is indexed. Sampling
depends only on content, so all occurrences of a substring of ``min_bytes`` bytes have an indexed suffix at the same
relative offset, and these suffixes share at least ``PREFIX_BYTES`` leading bytes. No duplicate is missed. Comparing
the context around each match then gives the exact duplicate byte ranges.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakepipe.errors import SettingsError
from lakepipe.frames import union_all
from lakepipe.llm import corpus
from lakepipe.llm.arrays import (
    GOLDEN_RATIO_64,
    chain,
    distinct,
    find,
    from_list_array,
    is_repeated,
    mix64,
    parent_indices,
    run_offsets,
    to_list_array,
)
from lakepipe.llm.corpus import KEY
from lakepipe.llm.parcels import (
    PAYLOAD_SCHEMA,
    map_batches,
    pack,
    pack_by_document,
    apply_per_shard,
    build_records,
    assign_shards,
    unpack,
)
from lakepipe.llm.texts import Block, iter_blocks, cut_spans, merge_spans

# Number of leading bytes used as a suffix's sort key.
PREFIX_BYTES = 32
SHARD_BYTES = 16 * 1024 * 1024
_CHUNK_SIZE = 32 * 1024
_LOW_32_MASK = np.uint64(2**32 - 1)
_LOCATION_FIELDS = [("id", "i8"), ("tag", "i4"), ("start", "i4")]
_SUFFIX_DTYPE = np.dtype([("prefix", f"S{PREFIX_BYTES}"), *_LOCATION_FIELDS])
_WINDOW_DTYPE = np.dtype([("prefix", "S16"), *_LOCATION_FIELDS])
_SPAN_DTYPE = np.dtype([*_LOCATION_FIELDS, ("end", "i4")])
# Sentinel levels for payloads outside the index: the incoming batch and the matches it produced.
_INCOMING, _MATCHES = -1, -2


class SuffixIndex:
    """Sparse suffix arrays of all batches added so far. Level ``k`` covers ``2**k`` batches.

    All levels are co-partitioned into ``shards`` by suffix prefix, so a task holds the same shard of every level.
    """

    def __init__(self, shards: int, min_bytes: int = 400) -> None:
        self.shards, self.min_bytes = shards, min_bytes
        self.levels: dict[int, DataFrame] = {}

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch and return the suffixes, from this or earlier batches, involved in its matches.

        Each row has the document key, the ``start`` byte offset, and a ``seed`` hash shared by matching suffixes.
        """
        corpus.configure_session(docs)
        sample_fn = functools.partial(
            _sample_batch, min_bytes=self.min_bytes, shards=self.shards
        )
        incoming = map_batches(
            corpus.select_keyed_texts(docs), sample_fn, PAYLOAD_SCHEMA
        ).withColumn("level", F.lit(_INCOMING))
        # Like a carry in a binary counter, merge the batch with all levels below the first empty one.
        target = next(level for level in itertools.count() if level not in self.levels)
        insert_fn = functools.partial(_insert_shard, target=target)
        payloads = apply_per_shard(
            union_all([incoming, *self.levels.values()]),
            insert_fn,
            f"{PAYLOAD_SCHEMA}, level int",
        )
        checkpointed = corpus.stored(payloads, "suffixes")
        self.levels = {
            level: array for level, array in self.levels.items() if level > target
        }
        self.levels[target] = checkpointed.filter(F.col("level") == target)
        matches = checkpointed.filter(F.col("level") == _MATCHES)
        return map_batches(
            matches, _list_matches, "seed long, id long, tag int, start int"
        )


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 400, batches: int = 4, skew_threshold: int = 2048
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, within and across documents, including overlapping ones. Adds ``removed_spans``, the
    maximal removed byte ranges, and ``kept_bytes``, which is binary because a removal may split a character.

    Documents are indexed in ``batches`` batches, and match groups of more than ``skew_threshold`` suffixes are spread
    across tasks. Neither setting affects the result. Null, empty and short texts have nothing removed, and duplicate
    rows count as separate occurrences.
    """
    if min_bytes <= PREFIX_BYTES or batches < 1:
        raise SettingsError(
            f"min_bytes must be above {PREFIX_BYTES}, and batches at least 1"
        )
    spark = corpus.configure_session(docs)
    index_bytes = (
        corpus.total_bytes(docs)
        * 2
        / (min_bytes - PREFIX_BYTES + 2)
        * _SUFFIX_DTYPE.itemsize
    )
    index = SuffixIndex(
        corpus.compute_num_shards(spark, index_bytes, SHARD_BYTES), min_bytes
    )
    batch_id = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    matches = union_all([index.add(docs.filter(batch_id == i)) for i in range(batches)])

    annotated, spans_col = corpus.join_annotations(
        docs, find_duplicate_spans(docs, matches, min_bytes, skew_threshold), "spans"
    )
    spans = F.coalesce(spans_col, F.array())
    kept_bytes = F.arrow_udf(cut_spans, "binary")(corpus.text_bytes(), spans)
    return annotated.withColumns(
        {"removed_spans": spans, "kept_bytes": kept_bytes}
    ).drop(spans_col)


def find_duplicate_spans(
    docs: DataFrame, matches: DataFrame, min_bytes: int, skew_threshold: int
) -> DataFrame:
    """Extend :class:`SuffixIndex` matches into sorted, maximal duplicate ``spans`` for each document.

    Suffixes that share a seed are compared byte by byte in one task. A hot key with more than ``skew_threshold``
    suffixes would overload that task, so each window around them is shuffled separately, as a 128-bit digest.
    """
    spark, matches = docs.sparkSession, corpus.checkpoint_with_metrics(
        matches.distinct(), "matches"
    )
    hot_key_counts = (
        matches.frame.groupBy("seed").count().filter(F.col("count") > skew_threshold)
    )
    hot_keys = corpus.checkpoint_lookup_with_metrics(
        hot_key_counts, "crowds", members=F.coalesce(F.sum("count"), F.lit(0))
    )
    num_contexts = matches.figures["rows"]
    num_windows = hot_keys.figures["members"] * min_bytes
    span_shards = corpus.compute_num_shards(
        spark, (num_contexts + num_windows) * _SPAN_DTYPE.itemsize, SHARD_BYTES
    )

    def group_starts_by_doc(how: str) -> DataFrame:
        return (
            matches.frame.join(hot_keys.frame, "seed", how)
            .groupBy(*KEY)
            .agg(F.collect_set("start").alias("starts"))
        )

    def extend_matches(
        starts: DataFrame, pack_fn: Callable, shuffle_bytes: int, compare_fn: Callable
    ) -> DataFrame:
        pack_fn = functools.partial(
            pack_fn,
            min_bytes=min_bytes,
            shards=corpus.compute_num_shards(spark, shuffle_bytes, SHARD_BYTES),
        )
        payloads = map_batches(
            corpus.select_keyed_texts(docs).join(starts, list(KEY)),
            pack_fn,
            PAYLOAD_SCHEMA,
        )
        return apply_per_shard(
            payloads,
            lambda shard: pack_by_document(
                _merge_span_records(compare_fn(shard, min_bytes)), span_shards
            ),
            PAYLOAD_SCHEMA,
        )

    regular_starts = corpus.checkpoint_for_shuffle_join(
        group_starts_by_doc("left_anti"), "starts"
    )
    spans = extend_matches(
        regular_starts,
        _pack_contexts,
        num_contexts * _context_dtype(min_bytes).itemsize,
        _compare_contexts,
    )
    if num_windows:
        # Checkpoint first so that two shuffles of the texts are never on disk at the same time.
        spans = corpus.stored(spans, "spans")
        hot_key_starts = corpus.checkpoint_lookup(
            group_starts_by_doc("left_semi"), "starts"
        )
        spans = spans.unionByName(
            extend_matches(
                hot_key_starts,
                _pack_windows,
                num_windows * _WINDOW_DTYPE.itemsize,
                _compare_windows,
            )
        )
    return apply_per_shard(
        spans,
        _list_spans,
        "id long, tag int, spans array<struct<start: int, end: int>>",
    )


def sample_suffix_starts(block: Block, min_bytes: int) -> np.ndarray:
    """Return each ``min_bytes`` window's minimizer: the leftmost lowest-ranked suffix whose prefix fits in the window."""
    width = min_bytes - PREFIX_BYTES + 1
    window_counts = np.maximum(block.lengths - min_bytes + 1, 0)
    has_full_window = np.repeat(
        np.tile([True, False], len(block)),
        np.stack([window_counts, block.lengths + 1 - window_counts], 1).ravel(),
    )
    uint64_view = block.octets()
    minimizers = [np.empty(0, np.uint64)]
    for chunk_start in range(0, len(has_full_window) - min_bytes, _CHUNK_SIZE):
        chunk_end = min(
            chunk_start + _CHUNK_SIZE + width - 1, len(has_full_window) - PREFIX_BYTES
        )
        min_ranks = _rank_suffixes(
            uint64_view[chunk_start : chunk_end + PREFIX_BYTES - 8]
        ) | np.arange(chunk_start, chunk_end, dtype=np.uint64)
        covered = 1
        while covered < width:
            step = min(covered, width - covered)
            min_ranks = np.minimum(min_ranks[:-step], min_ranks[step:])
            covered += step
        min_ranks = min_ranks[
            has_full_window[chunk_start : chunk_start + len(min_ranks)]
        ]
        minimizers += [min_ranks[:1], min_ranks[1:][min_ranks[1:] != min_ranks[:-1]]]
    starts = distinct(np.concatenate(minimizers) & _LOW_32_MASK).astype(np.int64)
    return starts[
        ~_inside_periodic_runs(block, starts, has_full_window[starts], min_bytes)
    ]


def _inside_periodic_runs(
    block: Block, starts: np.ndarray, has_full_window: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Flag sampled suffixes that are redundant because they lie well inside a periodic run longer than ``min_bytes``.

    Every period of a run is sampled, but its windows only duplicate those of the previous period. The first periods
    are enough to match other texts. The last one, plus one per half window, is enough to match the run with itself.
    """
    gaps = np.diff(starts, prepend=-min_bytes)
    stride = min_bytes // 2
    data = block.data
    candidates = np.flatnonzero((gaps < stride) & has_full_window)
    candidates = candidates[
        block.octets()[starts[candidates]] == block.octets()[starts[candidates - 1]]
    ]
    matches_previous = np.zeros(len(starts), bool)
    pairs = zip(starts[candidates - 1].tolist(), starts[candidates].tolist())
    matches_previous[candidates] = [
        data[prev : prev + min_bytes] == data[start : start + min_bytes]
        for prev, start in pairs
    ]
    is_periodic = (
        matches_previous & np.roll(matches_previous, 1) & (gaps == np.roll(gaps, 1))
    )
    return (
        is_periodic
        & np.roll(is_periodic, -1)
        & (starts // stride == np.roll(starts, 1) // stride)
    )


def _rank_suffixes(uint64_view: np.ndarray) -> np.ndarray:
    """Return a hash-based rank, in the upper 32 bits, for each suffix with a full ``PREFIX_BYTES`` prefix in the input.

    A suffix whose leading bytes recur within its prefix ranks last. Otherwise, a word repeated many times in a row
    would be indexed at every occurrence, and all of those entries would match.
    """
    hashes = uint64_view * GOLDEN_RATIO_64
    fingerprints = (hashes >> 48).astype(np.uint16)
    count = len(uint64_view) - PREFIX_BYTES + 8
    is_periodic = np.zeros(count, bool)
    for period in range(1, PREFIX_BYTES - 7):
        is_periodic |= fingerprints[:count] == fingerprints[period : period + count]
    ranks = hashes[:count] >> 33 << 32
    ranks[is_periodic] |= np.uint64(1 << 63)
    return ranks


def _sample_batch(
    batch: pa.RecordBatch, min_bytes: int, shards: int
) -> Iterator[pa.RecordBatch]:
    suffixes = []
    for block in iter_blocks(batch["text"]):
        starts = sample_suffix_starts(block, min_bytes)
        prefixes = (
            _bytes_at(block.data, starts, PREFIX_BYTES)
            .view(_SUFFIX_DTYPE["prefix"])
            .ravel()
        )
        suffixes.append(
            build_records(
                _SUFFIX_DTYPE, prefixes, *_locate_positions(batch, block, starts)
            )
        )
    yield _shard_by_prefix(np.concatenate(suffixes), shards)


def _shard_by_prefix(records: np.ndarray, shards: int) -> pa.RecordBatch:
    """Pack records so that each one with a duplicate prefix is co-located with a match, without skewing any shard.

    One record per prefix is hash-partitioned by that prefix. All local duplicates go together to one arbitrary shard.
    """
    records = _sort_by_prefix(records)
    is_first = np.ones(len(records), bool)
    is_first[1:] = records["prefix"][1:] != records["prefix"][:-1]
    representatives = records[is_first]
    duplicates = records[is_repeated(records["prefix"])]
    salt = np.full(
        len(duplicates), xxhash.xxh3_64_intdigest(duplicates.tobytes()), np.uint64
    )
    return pack(
        np.concatenate([representatives, duplicates]),
        assign_shards(np.concatenate([_hash_prefixes(representatives), salt]), shards),
    )


def _insert_shard(parcels: pa.Table, target: int) -> pa.Table:
    """Sort one shard of a batch, match it against each level, and merge it with the levels below ``target``."""
    levels = sorted({_INCOMING, *parcels["level"].unique().to_pylist()})
    arrays = {
        level: unpack(parcels.filter(pc.field("level") == level), _SUFFIX_DTYPE)
        for level in levels
    }
    merged = batch = _sort_by_prefix(arrays.pop(_INCOMING))
    is_matched = is_repeated(batch["prefix"])
    existing_matches = []
    for level, array in arrays.items():
        is_matched |= find(array["prefix"], batch["prefix"])[0]
        existing_matches.append(array[find(batch["prefix"], array["prefix"])[0]])
        if level < target:
            merged = _sort_by_prefix(np.concatenate([array, merged]))
    records = pa.array(
        [
            merged.tobytes(),
            np.concatenate([batch[is_matched], *existing_matches]).tobytes(),
        ]
    )
    shard = pa.repeat(parcels["shard"][0], 2)
    return pa.table(
        {
            "shard": shard,
            "records": records,
            "level": pa.array([target, _MATCHES], pa.int32()),
        }
    )


def _list_matches(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    suffixes = unpack(batch, _SUFFIX_DTYPE)
    yield pa.record_batch(
        {
            "seed": _hash_prefixes(suffixes).view(np.int64),
            **{name: suffixes[name] for name, _ in _LOCATION_FIELDS},
        }
    )


def _context_dtype(min_bytes: int) -> np.dtype:
    """Return the dtype for a suffix and the bytes of all windows containing its prefix; ``room`` is the suffix length."""
    return np.dtype(
        [
            *_LOCATION_FIELDS,
            ("room", "i4"),
            ("around", "u1", 2 * min_bytes - PREFIX_BYTES),
        ]
    )


def _pack_contexts(
    batch: pa.RecordBatch, min_bytes: int, shards: int
) -> Iterator[pa.RecordBatch]:
    max_left_bytes = min_bytes - PREFIX_BYTES
    dtype = _context_dtype(min_bytes)
    for block, positions, _, text_ends in _iter_matched_blocks(batch):
        padded = bytes(max_left_bytes) + block.data
        # Chunk to bound memory: short-period text matches almost everywhere, and each match expands to a full context.
        for chunk in np.array_split(
            np.arange(len(positions)),
            len(positions) * dtype.itemsize // SHARD_BYTES + 1,
        ):
            starts = positions[chunk]
            context_bytes = _bytes_at(padded, starts, max_left_bytes + min_bytes)
            contexts = build_records(
                dtype,
                *_locate_positions(batch, block, starts),
                text_ends[chunk] - starts,
                context_bytes,
            )
            yield pack(
                contexts,
                assign_shards(block.hashes(starts, starts + PREFIX_BYTES), shards),
            )


def _compare_contexts(parcels: pa.Table, min_bytes: int) -> np.ndarray:
    """Return the spans of duplicate windows: those where two contexts match on both sides of the suffix start."""
    max_left_bytes = min_bytes - PREFIX_BYTES
    contexts = unpack(parcels, _context_dtype(min_bytes))
    order, right_lcp = _argsort_with_lcp(contexts["around"][:, max_left_bytes:])
    contexts = contexts.take(order)
    order, left_lcp = _argsort_with_lcp(contexts["around"][:, max_left_bytes - 1 :: -1])
    left_rank = np.argsort(order)
    count = len(contexts)
    suffix_starts = contexts["start"].copy()
    suffix_lengths = contexts["room"].copy()

    span_starts = suffix_starts.copy()
    span_ends = suffix_starts.copy()
    for left_bytes in range(max_left_bytes + 1):
        in_bounds = np.flatnonzero(
            (suffix_starts >= left_bytes) & (suffix_lengths >= min_bytes - left_bytes)
        )
        window_ids = (
            np.cumsum(right_lcp < min_bytes - left_bytes) * count
            + np.cumsum(left_lcp < left_bytes)[left_rank]
        )
        in_bounds = in_bounds[np.argsort(window_ids[in_bounds], kind="stable")]
        matched = in_bounds[is_repeated(window_ids[in_bounds])]
        span_starts[matched] = suffix_starts[matched] - left_bytes
        span_ends[matched] = np.maximum(
            span_ends[matched], span_starts[matched] + min_bytes
        )
    matched = span_ends > span_starts
    return build_records(
        _SPAN_DTYPE,
        contexts["id"][matched],
        contexts["tag"][matched],
        span_starts[matched],
        span_ends[matched],
    )


def _argsort_with_lcp(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Argsort the rows of a byte matrix; also return each sorted row's longest common prefix length with the previous."""
    order = np.argsort(
        np.ascontiguousarray(strings).view(f"S{strings.shape[1]}").ravel()
    )
    differs = np.ones((len(strings), strings.shape[1] + 1), bool)
    differs[1:, :-1] = strings[order[1:]] != strings[order[:-1]]
    return order, differs.argmax(axis=1)


def _pack_windows(
    batch: pa.RecordBatch, min_bytes: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for block, positions, text_starts, text_ends in _iter_matched_blocks(batch):
        min_starts = np.maximum(positions - min_bytes + PREFIX_BYTES, text_starts)
        max_starts = np.minimum(positions, text_ends - min_bytes)
        start_ranges = merge_spans(zip(min_starts.tolist(), (max_starts + 1).tolist()))
        window_starts = itertools.chain.from_iterable(
            itertools.starmap(range, start_ranges)
        )
        while starts := list(itertools.islice(window_starts, 2 * _CHUNK_SIZE)):
            digests = b"".join(
                [
                    xxhash.xxh3_128_digest(block.data[start : start + min_bytes])
                    for start in starts
                ]
            )
            locations = _locate_positions(batch, block, np.array(starts))
            yield _shard_by_prefix(
                build_records(
                    _WINDOW_DTYPE,
                    np.frombuffer(digests, _WINDOW_DTYPE["prefix"]),
                    *locations,
                ),
                shards,
            )


def _compare_windows(parcels: pa.Table, min_bytes: int) -> np.ndarray:
    windows = _sort_by_prefix(unpack(parcels, _WINDOW_DTYPE))
    windows = windows[is_repeated(windows["prefix"])]
    return build_records(
        _SPAN_DTYPE,
        windows["id"],
        windows["tag"],
        windows["start"],
        windows["start"] + min_bytes,
    )


def _merge_span_records(spans: np.ndarray) -> np.ndarray:
    """Sort the spans and merge adjacent or overlapping ones within each document."""
    spans = spans.take(np.lexsort((spans["start"], spans["tag"], spans["id"])))
    doc_base = parent_indices(run_offsets(spans["id"], spans["tag"])) << 32
    running_max_end = np.maximum.accumulate(doc_base + spans["end"])
    is_boundary = np.ones(len(spans) + 1, bool)
    is_boundary[1:-1] = (doc_base + spans["start"])[1:] > running_max_end[:-1]
    merged = spans[is_boundary[:-1]]
    merged["end"] = (running_max_end - doc_base)[is_boundary[1:]]
    return merged


def _list_spans(parcels: pa.Table) -> pa.Table:
    spans = _merge_span_records(unpack(parcels, _SPAN_DTYPE))
    doc_offsets = run_offsets(spans["id"], spans["tag"])
    span_structs = pa.StructArray.from_arrays(
        [spans["start"], spans["end"]], ["start", "end"]
    )
    return pa.table(
        {
            **{name: spans[name][doc_offsets[:-1]] for name in KEY},
            "spans": to_list_array(span_structs, doc_offsets),
        }
    )


def _iter_matched_blocks(
    batch: pa.RecordBatch,
) -> Iterator[tuple[Block, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each block with the positions of its matched suffixes and the start and end offsets of their texts."""
    for block in iter_blocks(batch["text"]):
        starts, offsets = from_list_array(batch["starts"][block.rows])
        text_indices = parent_indices(offsets)
        yield block, block.offsets[text_indices] + starts, block.offsets[
            text_indices
        ], block.offsets[text_indices + 1] - 1


def _locate_positions(
    batch: pa.RecordBatch, block: Block, positions: np.ndarray
) -> list[np.ndarray]:
    text_indices = np.searchsorted(block.offsets, positions, "right") - 1
    return [
        *(batch[name].to_numpy()[block.rows][text_indices] for name in KEY),
        positions - block.offsets[text_indices],
    ]


def _bytes_at(data: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    return sliding_window_view(np.frombuffer(data + bytes(length), np.uint8), length)[
        starts
    ]


def _sort_by_prefix(records: np.ndarray) -> np.ndarray:
    """Sort records by prefix. A stable sort merges presorted runs in a single pass."""
    return records.take(np.argsort(records["prefix"], kind="stable"))


def _hash_prefixes(records: np.ndarray) -> np.ndarray:
    uint64_view = (
        records["prefix"]
        .copy()
        .view(np.uint64)
        .reshape(-1, records.dtype["prefix"].itemsize // 8)
    )
    return functools.reduce(chain, mix64(uint64_view).T)
