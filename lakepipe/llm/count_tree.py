"""An R-tree over the count vectors of sets, used for exact set similarity joins between two small collections."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from lakepipe.llm.arrays import (
    distinct,
    find,
    is_repeated,
    parent_indices,
    concat_ranges,
)

GROUPS = 64
FANOUT = 8
_QUERY_BATCH_SIZE = 64
_WORD_BATCH_SIZE = 1 << 20


def count_vectors(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one vector per set, counting how many of its token hashes fall into each group."""
    flat_indices = parent_indices(offsets) * GROUPS + tokens % GROUPS
    return (
        np.bincount(flat_indices, minlength=(len(offsets) - 1) * GROUPS)
        .astype(np.int32)
        .reshape(-1, GROUPS)
    )


class CountTree:
    """A packed R-tree over count vectors. Requires at least one point.

    In each group, the overlap of two sets is at most the smaller of their counts. The upper corner of a node's bounding
    box therefore bounds the overlap with every set in its subtree, and their minimum size bounds the union.
    """

    def __init__(self, points: np.ndarray) -> None:
        self.order = _sort_tile_recursive(points, np.arange(len(points)))
        self.levels = [(points[self.order], points[self.order].sum(axis=1))]
        while len(self.levels[0][1]) > 1:
            upper_corners, min_sizes = self.levels[0]
            child_offsets = np.arange(0, len(min_sizes), FANOUT)
            self.levels.insert(
                0,
                (
                    np.maximum.reduceat(upper_corners, child_offsets),
                    np.minimum.reduceat(min_sizes, child_offsets),
                ),
            )

    def search(
        self, queries: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate (query, point) index pairs whose Jaccard similarity may reach the threshold."""
        query_sizes = queries.sum(axis=1)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            query_indices = np.arange(
                start, min(start + _QUERY_BATCH_SIZE, len(queries))
            )
            node_indices = np.zeros_like(query_indices)
            for upper_corners, min_sizes in self.levels:
                child_counts = np.minimum(
                    FANOUT, len(min_sizes) - node_indices * FANOUT
                )
                query_indices = np.repeat(query_indices, child_counts)
                node_indices = concat_ranges(node_indices * FANOUT, child_counts)
                max_overlap = np.minimum(
                    queries[query_indices], upper_corners[node_indices]
                ).sum(axis=1)
                is_candidate = meets_jaccard_threshold(
                    max_overlap,
                    query_sizes[query_indices]
                    + np.maximum(min_sizes[node_indices], max_overlap),
                    threshold,
                )
                query_indices = query_indices[is_candidate]
                node_indices = node_indices[is_candidate]
            yield query_indices, self.order[node_indices]


class OverlapCounter:
    """Computes exact intersection sizes using bitsets, with one bit for each token that occurs in multiple sets."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray) -> None:
        sorted_tokens = np.sort(tokens)
        shared_tokens = distinct(sorted_tokens[is_repeated(sorted_tokens)])
        found, bit_indices = find(shared_tokens, tokens)
        words_per_set = len(shared_tokens) // 64 + 1
        bits = np.zeros((len(offsets) - 1) * words_per_set, np.uint64)
        np.add.at(
            bits,
            parent_indices(offsets)[found] * words_per_set + bit_indices // 64,
            np.uint64(1) << (bit_indices % 64).astype(np.uint64),
        )
        self.bits = bits.reshape(-1, words_per_set)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        overlaps = np.empty(len(left), np.int64)
        batch_size = max(1, _WORD_BATCH_SIZE // self.bits.shape[1])
        for start in range(0, len(left), batch_size):
            batch = slice(start, start + batch_size)
            overlaps[batch] = np.bitwise_count(
                self.bits[left[batch]] & self.bits[right[batch]]
            ).sum(axis=1)
        return overlaps


def meets_jaccard_threshold(overlap, size_sum, threshold: Fraction):
    """Check whether sets with this overlap and sum of sizes meet the threshold. Accepts arrays or Spark columns."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _sort_tile_recursive(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points for locality within each node by recursively splitting into slabs along the widest dimension."""
    if len(indices) <= FANOUT:
        return indices
    widest_dim = np.ptp(points[indices], axis=0).argmax()
    indices = indices[np.argsort(points[indices, widest_dim], kind="stable")]
    slab_size = FANOUT
    while slab_size * FANOUT < len(indices):
        slab_size *= FANOUT
    return np.concatenate(
        [
            _sort_tile_recursive(points, indices[start : start + slab_size])
            for start in range(0, len(indices), slab_size)
        ]
    )
