"""Score texts with an n-gram model whose counts are stored in a log-frequency Bloom filter.

The model uses interpolated absolute discounting::

    P(word | context) = (max(count - DISCOUNT, 0) + DISCOUNT * kinds * P(word | shorter context)) / (repeats + kinds)

For a context, ``kinds`` is the number of distinct continuations and ``repeats`` is how often they occur after their
first occurrence. Unigrams are interpolated with a uniform distribution over the vocabulary plus an unknown token.

Most n-grams are singletons. Each takes one entry in the filter part for its length, which is built in the task that
counts them to avoid another shuffle. Part 0 holds the statistics of all repeated n-grams.

The n-grams of a text are several times its size, so a large corpus is counted and scored in multiple passes, with
only one pass's shuffle data on disk at a time. The filter is written once and never shuffled.
"""

from __future__ import annotations

import dataclasses
import functools
import itertools
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepipe.errors import SettingsError
from lakepipe.filesystem import Location, TaskFolder, get_task_folder
from lakepipe.frames import union_all
from lakepipe.llm import bloom, corpus
from lakepipe.llm.arrays import (
    chain,
    distinct,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from lakepipe.llm.corpus import KEY
from lakepipe.llm.parcels import (
    PAYLOAD_SCHEMA,
    map_batches,
    pack,
    build_records,
    assign_shards,
    unpack,
)
from lakepipe.llm.texts import Block, iter_blocks
from lakepipe.llm.vocabulary import (
    SHARD_TEXT_BYTES,
    Vocabulary,
    count_tokens,
    tokenize_block,
)
from lakepipe.session import new_work_folder

DISCOUNT = 0.75
_COUNT, _REPEATS, _KINDS = range(3)
# The first count level marks the n-gram as present; higher levels encode how often it repeats.
_COUNT_BY_LEVEL = np.concatenate(([0], 1 + bloom.LEVEL_COUNTS))
_PART_PAYLOAD_SCHEMA = f"{PAYLOAD_SCHEMA}, part int"
_CHUNK_PAYLOAD_SCHEMA = f"{PAYLOAD_SCHEMA}, length int, lot long"
_CHUNK_PAYLOAD_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "records": pa.binary(),
        "length": pa.int32(),
        "lot": pa.int64(),
    }
)
# 32 bits of a word's hash are enough to distinguish the continuations of one context.
_NGRAM_DTYPE = np.dtype([("context", "u8"), ("word", "u4"), ("count", "u4")])
_STATS_DTYPE = np.dtype([("key", "u8"), ("count", "i8"), ("repeats", "i8")])
_CACHE_BITS = 20
# Each pass rescans the texts, so the number of passes must not grow with the corpus.
_COUNTING_TURNS = 7
_BUILDING_TURNS = 3
_SCORING_TURNS = 4
# Size of each pass relative to the previous one, whose stored output reduces the available disk space.
_PASS_SIZE_RATIO = 0.85
# Small enough for a batch's arrays to fit in the CPU cache.
_PROBE_BATCH_SIZE = 50_000
# Loading a smaller fraction of the filter would cost a task more than the remote lookups it saves.
_MIN_BROADCAST_FRACTION = 0.25

_Filter = dict[int, bloom.LogFrequencyFilter]


class LanguageModel(NamedTuple):
    """A trained model. ``segments`` lists the ``file`` and ``bytes`` of each ``shard`` and ``part`` of its filter."""

    order: int
    vocabulary: Vocabulary
    segments: DataFrame
    shards: int
    filter_bytes: int


def train_language_model(
    docs: DataFrame, order: int = 3, bits_per_entry: int = 16
) -> LanguageModel:
    """Count every n-gram of up to ``order`` tokens exactly, and store the counts in a Bloom filter sized to fit.

    At 16 bits per entry, the false positive rate is about 1 in 250. An empty corpus produces a model that contains
    only the unknown token.
    """
    if order < 1 or bits_per_entry < 1:
        raise SettingsError("order and bits_per_entry must be at least 1")
    spark = docs.sparkSession
    vocabulary = count_tokens(docs)
    shards = corpus.compute_num_shards(spark, vocabulary.text_bytes, SHARD_TEXT_BYTES)
    texts = docs.select(corpus.text_bytes().alias("text"))

    def write_parts(
        parcels: DataFrame,
        build_fn: Callable[[pa.Table, int], pa.Table],
        *group_cols: str,
    ) -> str:
        output = parcels.groupBy("shard", *group_cols).applyInArrow(
            lambda group: build_fn(group, bits_per_entry), _PART_PAYLOAD_SCHEMA
        )
        return corpus.write_partitioned(output, "filter", "part")

    def read_parts(folder: str) -> DataFrame:
        return spark.read.schema(_PART_PAYLOAD_SCHEMA).parquet(folder)

    def plan_passes(most: int) -> list[range]:
        return _shard_ranges_per_pass(
            shards, _turns(spark, vocabulary.text_bytes, most)
        )

    count_folders = []
    for shard_range in plan_passes(_COUNTING_TURNS) if order > 1 else []:
        ngrams = map_batches(
            texts,
            functools.partial(
                _pack_ngrams, order=order, shards=shards, own=shard_range
            ),
            _PART_PAYLOAD_SCHEMA,
        )
        count_folders.append(
            write_parts(
                ngrams, functools.partial(_compute_ngram_stats, shards=shards), "part"
            )
        )
    repeated_unigrams, singleton_unigrams = (
        map_batches(
            vocabulary.counts.filter(condition),
            functools.partial(_pack_unigram_stats, shards=shards),
            PAYLOAD_SCHEMA,
        )
        for condition in ("count > 1", "count = 1")
    )
    stats = union_all(
        [
            repeated_unigrams,
            *(
                read_parts(folder).filter("part = 0").drop("part")
                for folder in count_folders
            ),
        ]
    )
    parts = [read_parts(write_parts(singleton_unigrams, _build_unigram_segment))]
    for shard_range in plan_passes(_BUILDING_TURNS):
        parts.append(
            read_parts(
                write_parts(
                    stats.filter(
                        F.col("shard").between(shard_range.start, shard_range.stop - 1)
                    ),
                    _build_segment,
                )
            )
        )
    for folder in count_folders:
        # Delete the intermediate counts, which are now stored in the filter.
        Location(spark, f"{folder}/part=0").remove()
        parts.append(read_parts(folder))
    columns = (
        "shard",
        "part",
        "length(records) AS bytes",
        "_metadata.file_path AS file",
    )
    manifest = union_all(part.selectExpr(*columns) for part in parts)
    segments = corpus.checkpoint_with_metrics(
        manifest, "segments", size=F.coalesce(F.sum("bytes"), F.lit(0))
    )
    return LanguageModel(
        order, vocabulary, segments.frame, shards, segments.figures["size"]
    )


def with_model_score(
    docs: DataFrame, model: LanguageModel, broadcast_bytes: int = 128 * 1024 * 1024
) -> DataFrame:
    """Add ``score``, the log10 probability of the whole text, including its end token.

    A null or empty text is scored as the end token alone.

    A filter of up to ``broadcast_bytes`` is broadcast through the shared folder: each worker loads its own copy,
    so no single process has to serve it. For a larger filter, workers load at most that many bytes and lookups
    for the remaining shards are shuffled to those shards. The scores are the same either way.
    """
    spark = corpus.configure_session(docs)
    score = functools.partial(
        _score,
        order=model.order,
        tokens=model.vocabulary.tokens,
        size=model.vocabulary.size,
    )
    if model.filter_bytes > broadcast_bytes:
        scored, score_col = corpus.join_annotations(
            docs, _score_by_shuffle(docs, model, score, broadcast_bytes), "score"
        )
        return scored.withColumn("score", F.col(score_col)).drop(score_col)
    load_filter = _make_filter_loader(spark, model, model.shards)

    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        probe = _make_cached_probe(functools.partial(_probe, load_filter()))
        for texts in batches:
            scores = [score(block, probe) for block in iter_blocks(texts, lower=True)]
            yield pa.array(np.concatenate(scores))

    return docs.withColumn(
        "score", F.arrow_udf(score_texts, "double")(corpus.text_bytes())
    )


def _turns(spark: SparkSession, text_bytes: int, most: int) -> int:
    """Return the number of shuffle passes, capped at ``most``. Each covers about one shard per core, or more."""
    return min(
        most,
        text_bytes // (SHARD_TEXT_BYTES * spark.sparkContext.defaultParallelism) + 1,
    )


def _shard_ranges_per_pass(shards: int, turns: int) -> list[range]:
    """Return the range of shards to process in each pass."""
    cumulative_weights = 1 - _PASS_SIZE_RATIO ** np.arange(turns + 1)
    boundaries = (
        np.rint(shards * cumulative_weights / cumulative_weights[-1])
        .astype(int)
        .tolist()
    )
    return [
        range(start, end)
        for start, end in itertools.pairwise(boundaries)
        if start < end
    ]


def _ngram_keys(block: Block, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return n-gram keys indexed by length and last token, each token's position in its text, and the text offsets.

    The preceding end token serves as a text's start token, so n-grams are complete from position n - 2 onwards.
    """
    tokens, offsets = tokenize_block(block)
    keys = [tokens]
    for _ in range(1, order):
        keys.append(chain(np.roll(keys[-1], 1), tokens.astype(np.uint32)))
    return (
        np.stack(keys),
        concat_ranges(np.zeros(len(block), np.int64), np.diff(offsets)),
        offsets,
    )


def _pack_ngrams(
    batch: pa.RecordBatch, order: int, shards: int, own: range
) -> Iterator[pa.RecordBatch]:
    """Pack a batch's n-grams (n >= 2) that fall in the shard range ``own``, with ``part`` set to their length."""
    records_by_length = {length: [] for length in range(2, order + 1)}
    for block in iter_blocks(batch["text"], lower=True):
        keys, positions, _ = _ngram_keys(block, order)
        for length, records in records_by_length.items():
            shard_ids = assign_shards(keys[length - 1], shards)
            ends = np.flatnonzero((shard_ids >= own.start) & (shard_ids < own.stop))
            ends = ends[positions[ends] >= length - 2]
            records.append(
                build_records(
                    _NGRAM_DTYPE, keys[length - 2][ends - 1], keys[0][ends], 1
                )
            )
    for length, records in records_by_length.items():
        ngrams, keys, counts = _aggregate_ngrams(np.concatenate(records))
        ngrams["count"] = counts
        yield _with_part_column(pack(ngrams, assign_shards(keys, shards)), length)


def _with_part_column(parcels: pa.RecordBatch, part: int) -> pa.RecordBatch:
    return parcels.append_column(
        "part", pa.array(np.full(len(parcels), part, np.int32))
    )


def _aggregate_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams sorted by key, along with their keys and total counts."""
    keys = chain(ngrams["context"], ngrams["word"])
    first_indices, counts = _sum_by_key(keys, ngrams["count"].astype(np.int64))
    return ngrams.take(first_indices), keys[first_indices], counts


def _sum_by_key(keys: np.ndarray, *value_arrays: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return one index per distinct key, followed by the per-key sums of each value array."""
    sort_indices, runs = _sort_and_group(keys)
    return sort_indices[runs[:-1]], *(
        segment_sums(values[sort_indices], runs) for values in value_arrays
    )


def _sort_and_group(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys, and the offsets of each run of equal keys in sorted order.

    Sorting hashes with their low bits replaced by their indices is faster than ``argsort`` and rarely needs correcting.
    """
    index_bits = len(keys).bit_length()
    sort_indices = (
        np.sort(
            keys >> index_bits << index_bits | np.arange(len(keys), dtype=np.uint64)
        ).view(np.int64)
        & (1 << index_bits) - 1
    )
    sorted_keys = keys.take(sort_indices)
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        correction = np.argsort(sorted_keys, kind="stable")
        sort_indices = sort_indices[correction]
        sorted_keys = sorted_keys[correction]
    return sort_indices, run_offsets(sorted_keys)


def _pack_stats(stats: np.ndarray, shards: int) -> pa.RecordBatch:
    payloads = pack(stats, assign_shards(stats["key"], shards))
    planes = [
        _to_planes(np.frombuffer(records, _STATS_DTYPE))
        for records in payloads["records"].to_pylist()
    ]
    return payloads.set_column(1, "records", pa.array(planes, pa.binary()))


def _unpack_stats(parcels: pa.Table) -> np.ndarray:
    return np.concatenate(
        [
            _from_byte_planes(planes, _STATS_DTYPE)
            for planes in parcels["records"].to_pylist()
        ]
    )


def _pack_unigram_stats(batch: pa.RecordBatch, shards: int) -> Iterator[pa.RecordBatch]:
    keys = batch["hash"].to_numpy().view(np.uint64)
    yield _pack_stats(
        build_records(_STATS_DTYPE, keys, batch["count"].to_numpy(), 0), shards
    )


def _compute_ngram_stats(
    parcels: pa.Table, bits_per_entry: int, shards: int
) -> pa.Table:
    """Return a shard's repeated n-gram counts, their per-context repeat totals, and its singleton filter segment."""
    ngrams, keys, counts = _aggregate_ngrams(unpack(parcels, _NGRAM_DTYPE))
    singleton_segment = _encode_segment(
        parcels, parcels["part"][0].as_py(), keys, counts == 1, bits_per_entry
    )
    contexts, keys, counts = (
        values[counts > 1] for values in (ngrams["context"], keys, counts)
    )
    first_indices, repeats = _sum_by_key(contexts, counts - 1)
    stats = np.concatenate(
        [
            build_records(_STATS_DTYPE, keys, counts, 0),
            build_records(_STATS_DTYPE, contexts[first_indices], 0, repeats),
        ]
    )
    return pa.concat_tables(
        [pa.table(_with_part_column(_pack_stats(stats, shards), 0)), singleton_segment]
    )


def _build_unigram_segment(parcels: pa.Table, bits_per_entry: int) -> pa.Table:
    stats = _unpack_stats(parcels)
    return _encode_segment(parcels, 1, stats["key"], stats["count"], bits_per_entry)


def _build_segment(parcels: pa.Table, bits_per_entry: int) -> pa.Table:
    stats = _unpack_stats(parcels)
    first_indices, counts, repeats = _sum_by_key(
        stats["key"], stats["count"], stats["repeats"]
    )
    # A context with repeats always has a continuation, so the first level of ``kinds`` is implicit. Halving drops it.
    values_by_statistic = {
        _COUNT: counts - 1,
        _REPEATS: repeats,
        _KINDS: np.where(repeats > 0, (counts - repeats) // 2, 0),
    }
    keys = np.concatenate(
        [
            chain(stats["key"][first_indices], np.uint64(statistic))
            for statistic in values_by_statistic
        ]
    )
    return _encode_segment(
        parcels,
        0,
        keys,
        bloom.quantize_counts(np.concatenate(list(values_by_statistic.values()))),
        bits_per_entry,
    )


def _encode_segment(
    parcels: pa.Table,
    part: int,
    keys: np.ndarray,
    levels: np.ndarray,
    bits_per_entry: int,
) -> pa.Table:
    words = bloom.build_segment(keys, levels, bits_per_entry)
    return pa.table(
        {
            "shard": parcels["shard"][:1],
            "records": [words.tobytes()],
            "part": pa.array([part], pa.int32()),
        }
    )


def _make_filter_loader(
    spark: SparkSession, model: LanguageModel, held: int
) -> Callable[[], _Filter]:
    """Return a function that tasks call to load the first ``held`` shards of the filter, cached per worker."""
    load_segments = _make_segment_loader(spark, model)
    segments = model.segments.filter(F.col("shard") < held).toArrow()
    # A worker caches its copy of a broadcast value until it runs a task that does not reference it.
    cache = spark.sparkContext.broadcast([])

    def load_once() -> _Filter:
        if not cache.value:
            cache.value.append(load_segments(segments))
        return cache.value[0]

    return load_once


def _make_segment_loader(
    spark: SparkSession, model: LanguageModel
) -> Callable[[pa.Table], _Filter]:
    """Return a function that tasks call to load the segments for given rows of ``model.segments``."""
    store = get_task_folder(
        spark, Location(spark, new_work_folder(spark, "filter")).uri
    )
    return functools.partial(
        _load_segments, store=store, order=model.order, shards=model.shards
    )


def _load_segments(
    segments: pa.Table, store: TaskFolder, order: int, shards: int
) -> _Filter:
    """Load the listed segments into a filter. Each unlisted segment is filled with a single zero word."""
    sizes = np.ones((order + 1) * shards, np.int64)
    sizes[segments["part"].to_numpy() * shards + segments["shard"].to_numpy()] = (
        segments["bytes"].to_numpy() // 8
    )
    offsets = lengths_to_offsets(sizes)
    words = np.zeros(offsets[-1], np.uint64)
    for file in (
        segments.group_by(["file", "part"], use_threads=False)
        .aggregate([("shard", "list")])
        .to_pylist()
    ):
        for shard, segment_words in _read_segments(
            dataclasses.replace(store, uri=unquote(file["file"])), file["shard_list"]
        ):
            segment_index = file["part"] * shards + shard
            words[offsets[segment_index] : offsets[segment_index + 1]] = segment_words
    return {
        part: bloom.LogFrequencyFilter(words, offsets[part * shards :][: shards + 1])
        for part in range(order + 1)
    }


def _read_segments(
    file: TaskFolder, shards: list[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the shard id and 64-bit filter words of each requested shard in a Parquet file."""
    (filesystem, path), requested_shards = file.open(), set(shards)
    with pq.ParquetFile(path, filesystem=filesystem) as reader:
        for row_group in range(reader.num_row_groups):
            shard_ids = reader.read_row_group(row_group, ["shard"], use_threads=False)[
                "shard"
            ].to_pylist()
            if not requested_shards.isdisjoint(shard_ids):
                for shard, words in zip(
                    shard_ids,
                    reader.read_row_group(row_group, ["records"], use_threads=False)[
                        "records"
                    ],
                ):
                    if shard in requested_shards:
                        yield shard, np.frombuffer(words.as_buffer(), np.uint64)


def _probe(parts: _Filter, length: int, keys: np.ndarray) -> np.ndarray:
    """Look up the quantized ``count``, ``repeats`` and ``kinds`` per key. Each is present only if the previous is."""
    if len(keys) > _PROBE_BATCH_SIZE:
        key_batches = np.array_split(keys, math.ceil(len(keys) / _PROBE_BATCH_SIZE))
        return np.concatenate(
            [_probe(parts, length, key_batch) for key_batch in key_batches]
        )
    levels = np.zeros((len(keys), 3), np.uint8)
    active_indices = np.arange(len(keys))
    segments = parts[0].segments_of(keys)
    for statistic in (_COUNT, _REPEATS, _KINDS):
        stored_levels = parts[0].levels(
            chain(keys[active_indices], np.uint64(statistic)), segments[active_indices]
        )
        levels[active_indices, statistic] = stored_levels + (statistic != _REPEATS)
        active_indices = active_indices[stored_levels > 0]
    singleton_candidates = np.flatnonzero(levels[:, _COUNT] == 1)
    levels[singleton_candidates, _COUNT] = (
        parts[length].levels(keys[singleton_candidates], segments[singleton_candidates])
        > 0
    )
    return levels


def _make_cached_probe(
    probe: Callable[[int, np.ndarray], np.ndarray],
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Wrap ``probe`` with a fixed-size cache of frequent n-grams, which recur most and need the most probes."""
    cached_keys = np.zeros(1 << _CACHE_BITS, np.uint64)
    cached_levels = np.zeros((1 << _CACHE_BITS, 3), np.uint8)

    def cached_probe(length: int, keys: np.ndarray) -> np.ndarray:
        slots = (keys >> (64 - _CACHE_BITS)).view(np.int64)
        levels = cached_levels.take(slots, axis=0)
        misses = np.flatnonzero(cached_keys[slots] != keys)
        levels[misses] = probed_levels = probe(length, keys[misses])
        frequent = misses[probed_levels[:, _COUNT] > 3]
        cached_keys[slots[frequent]], cached_levels[slots[frequent]] = (
            keys[frequent],
            levels[frequent],
        )
        return levels

    return cached_probe


def _score(
    block: Block, probe: Callable, order: int, tokens: int, size: int
) -> np.ndarray:
    """Return each text's log10 probability. ``probe`` takes an n-gram length and its sorted distinct keys."""
    keys, positions, offsets = _ngram_keys(block, order)
    probability = np.full(len(positions), 1 / (size + 1))
    repeats = np.full(len(positions), float(tokens - size))
    continuations = np.full(len(positions), float(size))
    count = repeats + 1
    for length, ngrams in enumerate(keys, 1):
        (sort_indices, runs), inverse = _sort_and_group(ngrams), np.empty(
            len(ngrams), np.int64
        )
        inverse[sort_indices] = parent_indices(runs)
        levels = probe(length, ngrams[sort_indices[runs[:-1]]]).take(inverse, axis=0).T
        # Cap each count at the bounds set by the n-gram's suffix and context, which removes most false positives.
        count = np.minimum(
            _COUNT_BY_LEVEL[levels[_COUNT]],
            np.minimum(count, repeats + (continuations > 0)),
        )
        has_context = (continuations > 0) & (positions >= length - 2)
        mass = np.maximum(count - DISCOUNT, 0) + DISCOUNT * continuations * probability
        np.divide(mass, repeats + continuations, out=probability, where=has_context)
        # Without repeats, every occurrence of a context has a distinct continuation.
        repeats = np.where(count > 1, bloom.LEVEL_COUNTS[levels[_REPEATS]], 0)
        repeats, continuations = np.roll(repeats, 1), np.roll(
            np.where(repeats > 0, bloom.LEVEL_COUNTS[levels[_KINDS]], count), 1
        )
    return segment_sums(np.log10(probability), offsets)


def _score_by_shuffle(
    docs: DataFrame, model: LanguageModel, score: Callable, broadcast_bytes: int
) -> DataFrame:
    """Split the documents into chunks and score each chunk by looking up its n-grams in the filter shards."""
    spark = docs.sparkSession
    text_bytes = corpus.total_bytes(docs)
    num_passes = _turns(spark, text_bytes, _SCORING_TURNS)
    num_local_shards = _shards_to_broadcast(model, broadcast_bytes)
    chunk_bytes = SHARD_TEXT_BYTES // model.order
    # Use enough tasks per shard that none handles more lookups than one chunk generates.
    tasks_per_shard = text_bytes // (num_passes * chunk_bytes * model.shards) + 1
    score_chunk = functools.partial(
        _score_chunk,
        score,
        _make_filter_loader(spark, model, num_local_shards),
        model.shards,
        num_local_shards,
    )
    scores = []
    for pass_index in range(num_passes):
        texts = corpus.select_keyed_texts(docs).filter(
            F.pmod(F.hash(*KEY), F.lit(num_passes)) == pass_index
        )
        chunks = map_batches(
            texts,
            functools.partial(_pack_chunks, size=chunk_bytes),
            "lot long, documents binary",
        )
        # Lookups and scoring run in one job so that both reuse the same shuffle of the texts.
        chunks = chunks.repartition("lot")
        cogrouped = chunks.groupBy("lot").cogroup(
            _probe_remote_shards(
                chunks, model, num_local_shards, tasks_per_shard
            ).groupBy("lot")
        )
        scored = cogrouped.applyInArrow(
            lambda lot, answers: score_chunk(lot, answers),
            "id long, tag int, score double",
        )
        scores.append(corpus.stored(scored, "scores"))
    return union_all(scores).dropDuplicates(list(KEY))


def _shards_to_broadcast(model: LanguageModel, broadcast_bytes: int) -> int:
    """Return how many leading filter shards fit in ``broadcast_bytes``, or 0 if too few to be worth broadcasting."""
    if broadcast_bytes < _MIN_BROADCAST_FRACTION * model.filter_bytes:
        return 0
    for shard, shard_bytes in sorted(
        model.segments.groupBy("shard").agg(F.sum("bytes")).collect()
    ):
        broadcast_bytes -= shard_bytes
        if broadcast_bytes < 0:
            return shard
    return model.shards


def _pack_chunks(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """Compress adjacent documents into chunks keyed by content hash, so identical chunks are scored once."""
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    for block in iter_blocks(batch["text"], size=size):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write(batch[block.rows])
        payload = sink.getvalue().to_pybytes()
        yield pa.record_batch(
            {"lot": [xxhash.xxh3_64_intdigest(payload) - 2**63], "documents": [payload]}
        )


def _unpack_chunk(lot: pa.Table) -> tuple[pa.Table, Block]:
    """Deserialize a chunk into its document keys and texts."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    documents = pa.ipc.open_stream(
        lot["documents"][0].as_buffer(), options=options
    ).read_all()
    return documents.select(KEY), Block(documents["text"].to_pylist(), lower=True)


def _score_chunk(
    score: Callable,
    load_filter: Callable[[], _Filter],
    shards: int,
    held: int,
    lot: pa.Table,
    answers: pa.Table,
) -> pa.Table:
    """Score a chunk, probing the first ``held`` shards locally and using the results in ``answers`` for the rest."""
    (doc_keys, block), codec = _unpack_chunk(lot), pa.Codec("zstd")

    def look_up_levels(length: int, keys: np.ndarray) -> np.ndarray:
        shard_ids = assign_shards(keys, shards)
        payloads = (
            answers.filter(pc.equal(answers["length"], length))
            .sort_by("shard")["records"]
            .to_pylist()
        )
        levels = [_probe(load_filter(), length, keys[shard_ids < held])]
        for payload, num_keys in zip(
            payloads,
            np.diff(run_offsets(shard_ids[shard_ids >= held])).tolist(),
            strict=True,
        ):
            levels.append(
                np.frombuffer(codec.decompress(payload, 3 * num_keys), np.uint8)
                .reshape(3, num_keys)
                .T
            )
        return np.concatenate(levels)

    return doc_keys.append_column("score", pa.array(score(block, look_up_levels)))


def _probe_remote_shards(
    chunks: DataFrame, model: LanguageModel, held: int, copies: int
) -> DataFrame:
    """Look up the levels of each chunk's distinct n-grams, returning one payload per length and non-broadcast shard.

    Concatenated by shard, the levels are in key order, so responses can omit the keys. Requests delta-encode the
    keys to reduce their size.
    """
    shards = model.shards
    order = model.order
    load_segments = _make_segment_loader(chunks.sparkSession, model)

    def build_requests(lot: pa.Table) -> pa.Table:
        request_rows, chunk_id = [], lot["lot"][0].as_py()
        for length, keys in enumerate(_ngram_keys(_unpack_chunk(lot)[1], order)[0], 1):
            keys = distinct(keys[assign_shards(keys, shards) >= held])
            shard_ids = assign_shards(keys, shards)
            offsets = run_offsets(shard_ids)
            deltas = keys - np.roll(keys, 1)
            deltas[offsets[:-1]] = keys[offsets[:-1]]
            for start, end in itertools.pairwise(offsets.tolist()):
                records = _to_planes(deltas[start:end])
                request_rows.append(
                    {
                        "shard": int(shard_ids[start]),
                        "records": records,
                        "length": length,
                        "lot": chunk_id,
                    }
                )
        return pa.Table.from_pylist(request_rows, _CHUNK_PAYLOAD_ARROW_SCHEMA)

    def process_requests(requests: pa.Table, segments: pa.Table) -> pa.Table:
        parts = load_segments(segments)
        codec = pa.Codec("zstd")
        responses = []
        for length in range(1, order + 1):
            payloads = requests.filter(pc.equal(requests["length"], length))
            keys = [
                _from_byte_planes(deltas, np.dtype(np.uint64)).cumsum()
                for deltas in payloads["records"].to_pylist()
            ]
            levels = _probe(
                parts, length, np.concatenate([np.empty(0, np.uint64), *keys])
            )
            bounds = itertools.pairwise(
                lengths_to_offsets(
                    pc.binary_length(payloads["records"]).to_numpy() // 8
                )
            )
            planes = (levels[start:end].T.tobytes() for start, end in bounds)
            records = pa.array(
                [codec.compress(plane, asbytes=True) for plane in planes], pa.binary()
            )
            responses.append(
                payloads.select(["shard", "length", "lot"]).add_column(
                    1, "records", records
                )
            )
        return pa.concat_tables(responses)

    requests = chunks.groupBy("lot").applyInArrow(build_requests, _CHUNK_PAYLOAD_SCHEMA)
    requests = requests.withColumn("copy", F.pmod("lot", F.lit(copies)).cast("int"))
    segments = model.segments.filter(F.col("shard") >= held)
    segments = segments.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
    )
    cogrouped = requests.groupBy("shard", "copy").cogroup(
        segments.groupBy("shard", "copy")
    )
    return cogrouped.applyInArrow(process_requests, _CHUNK_PAYLOAD_SCHEMA)


def _to_planes(records: np.ndarray) -> bytes:
    """Transpose records into byte planes (byte stream split), so zeros form runs that compress well in a shuffle."""
    return records.view(np.uint8).reshape(-1, records.itemsize).T.tobytes()


def _from_byte_planes(planes: bytes, dtype: np.dtype) -> np.ndarray:
    return (
        np.frombuffer(planes, np.uint8)
        .reshape(dtype.itemsize, -1)
        .T.flatten()
        .view(dtype)
    )
