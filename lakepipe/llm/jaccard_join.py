"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Candidate pairs are generated with count-vector R-trees and then verified. A single tree over the whole corpus would
prune poorly, because long texts of the same size have nearly identical count vectors. The sets are therefore first
partitioned across many small trees in three steps, none of which introduces false negatives:

1. Filter out documents that have too many globally unique shingles to match any other document.
2. Deduplicate documents with identical sets into one node. Nodes that differ only in their unique shingles, such as
   one template filled with different ids, share a single representative.
3. Apply prefix filtering: with shingles sorted by ascending frequency, the prefixes of two similar sets must overlap.
   Each shingle maps to a cell (the blocking key), and each node is assigned to the cells of its prefix shingles.
   Large cells are split into tiles.

Shingles are compared as 64-bit hashes.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakepipe.errors import SettingsError
from lakepipe.frames import repartition_for_parallelism
from lakepipe.llm import corpus
from lakepipe.llm.arrays import (
    distinct,
    find,
    from_list_array,
    is_repeated,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    segment_value_counts,
    to_list_array,
)
from lakepipe.llm.components import connected_components, local_roots
from lakepipe.llm.corpus import KEY, NULL_ID_SENTINEL
from lakepipe.llm.count_tree import (
    CountTree,
    OverlapCounter,
    count_vectors,
    meets_jaccard_threshold,
)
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
from lakepipe.llm.texts import Block, iter_blocks, window_hashes

# This much text yields about two million shingles.
SHARD_TEXT_BYTES = 14 * 1024 * 1024
# When sizing tiles, sets with more shingles than this are weighted in proportion to their size.
_TYPICAL_SHINGLE_COUNT = 1024
# Maps the next ``count`` shingles of a payload to their document. Only one record per document carries its size.
_DOC_STATS_DTYPE = np.dtype(
    [("id", "i8"), ("tag", "i4"), ("size", "i4"), ("count", "i4")]
)


def find_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, words: int = 5, tile: int = 512
) -> DataFrame:
    """Add ``n_shingles``, ``n_links`` (number of other similar rows) and ``component_id`` (minimum reachable id).

    A document's shingle set contains its distinct sequences of ``words`` words, with A-Z lowercased; a shorter text
    is a single shingle. Two documents match if their Jaccard similarity is at least ``threshold``. Null and blank
    texts have empty sets and never match. Duplicate rows match each other.

    Each task compares about ``tile`` sets with as many others, and returns counts and a spanning forest, not pairs.
    """
    sizes, members = _similarity_join(docs, threshold, words, tile, count_links=True)
    stats = F.struct("size", "links", "first.id").alias("facts")
    annotated, stats_col = corpus.join_annotations(
        docs, sizes.join(members, list(KEY), "left").select(*KEY, stats), "facts"
    )
    output_columns = {
        "n_shingles": F.coalesce(F.col(stats_col)["size"], F.lit(0)).cast("long"),
        "n_links": F.coalesce(F.col(stats_col)["links"], F.lit(0)),
        "component_id": F.coalesce(corpus.as_doc_id(F.col(stats_col)["id"]), "doc_id"),
    }
    return annotated.withColumns(output_columns).drop(stats_col)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, words: int = 5, tile: int = 512
) -> DataFrame:
    """Keep the row with the minimum id in each connected component of :func:`find_near_duplicates`.

    Texts without words are kept. Link counts are not needed here, so members of a large cell that match its first
    node are not compared with each other. A very large cluster of near-duplicates therefore takes linear time.
    """
    _, members = _similarity_join(docs, threshold, words, tile, count_links=False)
    return corpus.deduplicate_groups(
        docs, members.withColumn("kept", F.struct(*KEY) == F.col("first"))
    )


def build_shingle_sets(block: Block, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text, and the per-text offsets."""
    words = block.words()
    word_counts = words.counts
    text_starts = words.offsets[:-1]
    sizes = np.maximum(word_counts - length + 1, word_counts > 0)
    offsets = lengths_to_offsets(sizes)
    shingles = np.empty(offsets[-1], np.uint64)
    for window_size, windows in enumerate(
        window_hashes(block.hashes(words.starts, words.ends), length), 1
    ):
        mask = np.minimum(word_counts, length) == window_size
        shingles[concat_ranges(offsets[:-1][mask], sizes[mask])] = windows[
            concat_ranges(text_starts[mask], sizes[mask])
        ]
    return segment_value_counts(shingles, offsets)[:2]


def _similarity_join(
    docs: DataFrame, threshold: float, words: int, tile: int, count_links: bool
) -> tuple[DataFrame, DataFrame]:
    """Run the self-join and return ``(sizes, members)``.

    ``sizes`` has the ``size`` of each set. ``members`` has the ``rows`` and ``links`` counts of each candidate
    document, and the minimum key of its component as ``first``.
    """
    if not 0 < threshold <= 1 or words < 1 or tile < 1:
        raise SettingsError(
            "threshold must be above 0 and at most 1, and words and tile at least 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    shards = corpus.compute_num_shards(
        corpus.configure_session(docs), corpus.total_bytes(docs), SHARD_TEXT_BYTES
    )
    texts = corpus.select_keyed_texts(docs)

    sizes = _compute_set_sizes(texts, words, shards)
    candidate_keys = sizes.filter(
        meets_jaccard_threshold(
            F.col("shared"), F.col("size") + F.col("shared"), min_similarity
        )
    ).select(*KEY)
    candidate_texts = texts.join(
        corpus.checkpoint_lookup(candidate_keys, "hopeful"), list(KEY), "left_semi"
    )
    emit_sets = functools.partial(_emit_shingle_sets, words=words)
    doc_sets = map_batches(
        candidate_texts,
        emit_sets,
        "id long, tag int, digest binary, shingles array<long>",
    )
    doc_sets = corpus.stored(
        doc_sets.withColumn("node", F.monotonically_increasing_id()), "sets"
    )
    aggregations = [
        F.min("node").alias("node"),
        F.count("*").alias("copies"),
        F.min(F.struct(*KEY)).alias("first"),
    ]
    nodes = corpus.checkpoint_lookup(
        doc_sets.groupBy("digest").agg(*aggregations), "nodes"
    )
    sets = doc_sets.select("node", "shingles").join(
        nodes.select("node", "copies"), "node"
    )

    edges = _find_edges(sets, min_similarity, tile, count_links)
    link_counts = corpus.checkpoint_lookup(
        edges.groupBy("node").agg(F.sum("links").alias("links")), "counts"
    )
    labelled = nodes.join(connected_components(edges), "node", "left").join(
        link_counts, "node", "left"
    )
    labelled = labelled.select(
        "digest",
        "first",
        F.coalesce("component", "node").alias("component"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
    )
    labelled = corpus.checkpoint_lookup(labelled, "labelled")
    min_keys = corpus.checkpoint_lookup(
        labelled.groupBy("component").agg(F.min("first").alias("first")), "firsts"
    )
    members = doc_sets.groupBy(*KEY, "digest").agg(F.count("*").alias("rows"))
    return sizes, members.join(labelled.drop("first"), "digest").join(
        min_keys, "component"
    )


def _compute_set_sizes(texts: DataFrame, words: int, shards: int) -> DataFrame:
    """Return the ``size`` of each non-empty set and an upper bound on its number of ``shared`` shingles."""
    pack_shingles = functools.partial(_pack_shingles, words=words, shards=shards)
    payloads = map_batches(texts, pack_shingles, f"{PAYLOAD_SCHEMA}, holders binary")
    partial_counts = apply_per_shard(
        payloads, functools.partial(_count_shared, shards=shards), PAYLOAD_SCHEMA
    )
    sizes = apply_per_shard(
        partial_counts, _sum_shared_counts, "id long, tag int, size int, shared long"
    )
    return corpus.stored(sizes.filter(F.col("size") > 0), "sizes")


def _build_node_profiles(sets: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Return the ``copies``, assigned ``cells`` and ``kind`` of each candidate ``node``.

    A shingle's cell id is the minimum node that contains it, so near-duplicates are co-located in a few cells rather
    than once per shared shingle. ``kind`` is a signature of the set's ``size`` and its ``shared`` shingles.
    """
    size = F.size("shingles").cast("long").alias("size")
    postings = sets.select("node", size, "shingles").select(
        "node", "size", F.explode("shingles").alias("shingle")
    )
    frequencies = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("node").alias("cell")
    )
    shared_postings = postings.join(
        corpus.checkpoint_for_shuffle_join(
            frequencies.filter(F.col("holders") > 1), "shingles"
        ),
        "shingle",
    )
    groups = shared_postings.groupBy("node", "size", "holders", "cell")
    groups = groups.agg(
        F.count("*").alias("count"), F.bit_xor("shingle").alias("digest")
    )
    suffix_size = F.sum("count").over(
        Window.partitionBy("node").orderBy(F.desc("holders"), F.desc("cell"))
    )
    in_prefix = meets_jaccard_threshold(
        F.col("rest"), F.col("size") + F.col("rest"), min_similarity
    )
    by_node = groups.withColumn("rest", suffix_size).groupBy("node", "size")
    profiles = by_node.agg(
        F.array_sort(F.collect_set(F.when(in_prefix, F.col("cell")))).alias("cells"),
        F.struct(
            "size", F.sum("count").alias("shared"), F.bit_xor("digest").alias("digest")
        ).alias("kind"),
    )
    return corpus.stored(
        profiles.filter(F.size("cells") > 0).join(sets.drop("shingles"), "node"),
        "profiles",
    )


def _find_edges(
    sets: DataFrame, min_similarity: Fraction, tile: int, count_links: bool
) -> DataFrame:
    """Return edges ``(node, other)`` that span all components, each with a partial ``links`` count for its node.

    Nodes of the same ``kind`` have the same external matches, so only one representative is compared. Within a
    kind, either every pair matches or none does.
    """
    profiles = _build_node_profiles(sets, min_similarity)
    representatives = profiles.groupBy("kind", "cells").agg(
        F.min("node").alias("node"), F.sum("copies").alias("copies")
    )
    representatives = corpus.stored(representatives, "kinds")
    members = representatives.select(
        "node", "kind.size", "cells", F.posexplode("cells").alias("place", "cell")
    )
    members = members.select(
        "cell", "node", "size", F.slice("cells", 1, "place").alias("earlier")
    )
    representative_sets = sets.drop("copies").join(
        corpus.checkpoint_lookup(representatives.select("node", "copies"), "copies"),
        "node",
    )
    edges = _find_edges_in_cells(
        members, representative_sets, min_similarity, tile, count_links
    )

    endpoints = F.array(
        F.struct(F.col("node").alias("other"), "links"),
        F.struct("other", F.lit(0).alias("links")),
    )
    external_links = edges.filter("node != other OR links > 0").select(
        F.inline(endpoints)
    )
    external_links = corpus.checkpoint_lookup(
        external_links.groupBy("other").agg(F.sum("links").alias("outside")), "outside"
    )
    internal_edges = profiles.join(
        representatives.withColumnsRenamed({"node": "other", "copies": "total"}),
        ["kind", "cells"],
    )
    internal_edges = internal_edges.filter(F.col("copies") < F.col("total")).join(
        external_links, "other", "left"
    )
    matches_within_kind = meets_jaccard_threshold(
        F.col("kind.shared"), 2 * F.col("size"), min_similarity
    )
    inherited_links = F.zeroifnull(
        F.when(F.col("node") != F.col("other"), F.col("outside"))
    )
    link_count = inherited_links + F.when(
        matches_within_kind, F.col("total") - F.col("copies")
    ).otherwise(0)
    internal_edges = internal_edges.filter(
        matches_within_kind | F.col("outside").isNotNull()
    ).select("node", "other", link_count.alias("links"))
    return edges.unionByName(corpus.stored(internal_edges, "links"))


def _find_edges_in_cells(
    members: DataFrame,
    sets: DataFrame,
    min_similarity: Fraction,
    tile: int,
    count_links: bool,
) -> DataFrame:
    """Return the edges within each ``cell``, in the format of :func:`_find_edges`.

    ``members`` must include each node's ``size`` and ``earlier`` cells.
    """
    members = (
        _mark_unmatched(members)
        if count_links
        else _match_to_first_node(members, sets, min_similarity, tile)
    )
    is_matched = F.col("other").isNotNull()

    # A tile pairs two partitions of a cell. Partitions of already matched members need not be compared with each other.
    aggregations = [
        _num_parts(~is_matched, tile).alias("open"),
        _num_parts(is_matched, tile).alias("closed"),
        F.count("*").alias("count"),
    ]
    cells = corpus.checkpoint_lookup(
        members.groupBy("cell")
        .agg(*aggregations)
        .filter("count > 1 AND open > 0")
        .drop("count"),
        "parts",
    )
    node_hash = F.xxhash64("node")
    part = F.when(is_matched, F.col("open") + F.pmod(node_hash, "closed")).otherwise(
        F.pmod(node_hash, "open")
    )
    paired_parts = F.sequence(
        F.lit(0), F.col("open") + F.when(is_matched, 0).otherwise(F.col("closed")) - 1
    )
    tile_rows = (
        members.join(cells, "cell")
        .join(sets, "node")
        .withColumns({"part": part, "partner": F.explode(paired_parts)})
    )
    tile_rows = tile_rows.withColumns(
        {"low": F.least("part", "partner"), "high": F.greatest("part", "partner")}
    )
    tile_rows = tile_rows.select(
        "cell", "low", "high", "part", "node", "copies", "earlier", "shingles"
    )
    tiles = repartition_for_parallelism(tile_rows, "cell", "low", "high").groupBy(
        "cell", "low", "high"
    )
    tile_edges = tiles.applyInArrow(
        lambda table: _join_tile(table, min_similarity),
        "node long, other long, links long",
    )
    pivot_edges = members.filter(is_matched).select(
        "node", "other", F.lit(0).alias("links")
    )
    return corpus.stored(tile_edges.unionByName(pivot_edges), "links")


def _num_parts(condition: Column, tile: int) -> Column:
    weight = F.when(
        condition, F.greatest("size", F.lit(_TYPICAL_SHINGLE_COUNT))
    ).otherwise(0)
    return F.least(
        F.ceil(F.sum(weight) / (tile * _TYPICAL_SHINGLE_COUNT)), F.count_if(condition)
    )


def _mark_unmatched(members: DataFrame) -> DataFrame:
    return members.withColumn("other", F.lit(None).cast("long"))


def _match_to_first_node(
    members: DataFrame, sets: DataFrame, min_similarity: Fraction, tile: int
) -> DataFrame:
    """In each multi-partition cell, set ``other`` to the cell's first node for the members that match that node."""
    large_cells = members.groupBy("cell").agg(
        F.min("node").alias("node"), _num_parts(F.lit(True), tile).alias("parts")
    )
    large_cells = corpus.checkpoint_lookup_with_metrics(
        large_cells.filter(F.col("parts") > 1), "large-cells"
    )
    if not large_cells.figures["rows"]:
        return _mark_unmatched(members)
    pivots = sets.join(large_cells.frame, "node").selectExpr(
        "cell", "node AS other", "shingles AS others"
    )
    pairs = members.join(large_cells.frame, "cell", "left_semi").join(sets, "node")
    pairs = pairs.join(corpus.checkpoint_lookup(pivots, "pivots"), "cell")
    overlap = F.size(F.array_intersect("shingles", "others")).cast("long")
    matches = pairs.filter(
        meets_jaccard_threshold(
            overlap, F.col("size") + F.size("others"), min_similarity
        )
    ).select("cell", "node", "other")
    return members.join(
        corpus.checkpoint_lookup(matches, "settled"), ["cell", "node"], "left"
    )


def _pack_shingles(
    batch: pa.RecordBatch, words: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Shard shingles so that each is co-located with a duplicate if it has one, avoiding skew from frequent shingles.

    Shingles that repeat within this batch all go to one arbitrary shard. Their usual shard receives a single
    placeholder that belongs to no document.
    """
    sets = [
        build_shingle_sets(block, words)
        for block in iter_blocks(batch["text"], lower=True)
    ]
    shingles = np.concatenate([values for values, _ in sets])
    sizes = np.concatenate([np.diff(offsets) for _, offsets in sets])
    sorted_shingles = np.sort(shingles)
    placeholders = distinct(sorted_shingles[is_repeated(sorted_shingles)])
    shard_ids = assign_shards(np.concatenate([shingles, placeholders]), shards)
    shard_ids[: len(shingles)][find(placeholders, shingles)[0]] = (
        xxhash.xxh3_64_intdigest(sorted_shingles.tobytes()) % shards
    )

    sort_indices = np.argsort(shard_ids, kind="stable")
    truncated_hashes = np.concatenate([shingles, placeholders]).astype(np.uint32)[
        sort_indices
    ]
    shard_ids = shard_ids[sort_indices]
    doc_indices = parent_indices(
        lengths_to_offsets(np.append(sizes, len(placeholders)))
    )[sort_indices]
    runs = run_offsets(shard_ids, doc_indices)
    doc_indices = doc_indices[runs[:-1]]
    reported_sizes = np.zeros(len(doc_indices), np.int32)
    unique_docs, first_indices = np.unique(doc_indices, return_index=True)
    reported_sizes[first_indices] = np.append(sizes, 0)[unique_docs]
    ids = np.append(batch["id"].to_numpy(), NULL_ID_SENTINEL)
    tags = np.append(batch["tag"].to_numpy(), 0)
    doc_stats = build_records(
        _DOC_STATS_DTYPE,
        ids[doc_indices],
        tags[doc_indices],
        reported_sizes,
        np.diff(runs),
    )
    yield pack(truncated_hashes, shard_ids).append_column(
        "holders", pack(doc_stats, shard_ids[runs[:-1]])["records"]
    )


def _count_shared(parcels: pa.Table, shards: int) -> pa.Table:
    """Count each document's shared shingles in one shard. Hashes are truncated to 32 bits, which can only overcount."""
    doc_stats = unpack(parcels, _DOC_STATS_DTYPE, "holders")
    postings = unpack(parcels, np.dtype(np.uint32)).astype(np.uint64) << 32
    postings |= np.repeat(
        np.arange(len(doc_stats), dtype=np.uint64), doc_stats["count"]
    )
    postings.sort()
    shared_counts = np.bincount(
        postings[is_repeated(postings >> 32)].astype(np.uint32),
        minlength=len(doc_stats),
    )
    partial_counts = build_records(
        _DOC_STATS_DTYPE,
        doc_stats["id"],
        doc_stats["tag"],
        doc_stats["size"],
        shared_counts,
    )
    return pack_by_document(
        partial_counts[(shared_counts > 0) | (doc_stats["size"] > 0)], shards
    )


def _sum_shared_counts(parcels: pa.Table) -> pa.Table:
    partial_counts = unpack(parcels, _DOC_STATS_DTYPE)
    by_document = pa.table(
        {name: partial_counts[name] for name in _DOC_STATS_DTYPE.names}
    ).group_by(list(KEY), use_threads=False)
    totals = by_document.aggregate([("size", "max"), ("count", "sum")])
    return totals.rename_columns({"size_max": "size", "count_sum": "shared"})


def _emit_shingle_sets(batch: pa.RecordBatch, words: int) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batch["text"], lower=True):
        shingles, offsets = build_shingle_sets(block, words)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end].tobytes())
            for start, end in itertools.pairwise(offsets)
        ]
        keys = batch.select(KEY)[block.rows].append_column(
            "digest", pa.array(digests, pa.binary())
        )
        yield keys.append_column(
            "shingles", to_list_array(shingles.view(np.int64), offsets)
        )


def _join_tile(tile: pa.Table, min_similarity: Fraction) -> pa.Table:
    """Index one partition of a cell, query it with the other, and verify the candidate pairs.

    A pair is counted only in the first cell that contains both nodes.
    """
    part, nodes, copies = (tile[name].to_numpy() for name in ("part", "node", "copies"))
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    query_rows = np.flatnonzero(part == low)
    indexed_rows = np.flatnonzero(part == high)
    shingles, offsets = from_list_array(tile["shingles"])
    points = count_vectors(shingles, offsets)
    sizes = np.diff(offsets)
    shingle_overlaps = OverlapCounter(shingles, offsets)
    earlier_cell_overlaps = OverlapCounter(*from_list_array(tile["earlier"]))

    pairs = [np.empty((2, 0), np.int64)]
    for query, point in (
        CountTree(points[indexed_rows]).search(points[query_rows], min_similarity)
        if len(indexed_rows)
        else ()
    ):
        candidates = np.stack([query_rows[query], indexed_rows[point]])
        candidates = candidates[
            :,
            ((candidates[0] < candidates[1]) | (low != high))
            & (earlier_cell_overlaps.of(*candidates) == 0),
        ]
        pairs.append(
            candidates[
                :,
                meets_jaccard_threshold(
                    shingle_overlaps.of(*candidates),
                    sizes[candidates].sum(axis=0),
                    min_similarity,
                ),
            ]
        )
    left, right = np.concatenate(pairs, axis=1)

    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    has_links = link_counts > 0
    roots = local_roots(len(nodes), left, right)
    return pa.table(
        {
            "node": nodes[has_links],
            "other": nodes[roots[has_links]],
            "links": link_counts[has_links],
        }
    )
