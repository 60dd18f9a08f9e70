"""Log-frequency Bloom filters, based on Talbot and Osborne (2007).

A count is quantized to its bit length, q, and stored as the q entries (key, 1) to (key, q). A lookup probes
(key, 1), (key, 2) and so on until the first miss. Most counts are small, so most keys need few entries. The level
is never underestimated, and is overestimated by j with probability p^j, where p is the false positive rate.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from lakepipe.llm.arrays import mix64
from lakepipe.llm.parcels import assign_shards

MAX_LEVEL = 63
# Estimated count for each level: the geometric mean of its lower and upper bounds.
LEVEL_COUNTS = np.array(
    [0, *((2.0 ** (q - 1) * (2.0**q - 1)) ** 0.5 for q in range(1, MAX_LEVEL + 1))]
)
# Masks for every pair of bit positions. An entry's six bits share one 64-bit word, so a probe is one memory read.
_BIT_PAIRS = np.array(
    [1 << first | 1 << second for first in range(64) for second in range(64)], np.uint64
)


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts)[1].astype(np.uint8)


def build_segment(
    keys: np.ndarray, levels: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    """Build a filter segment sized for the given keys and levels, as an array of 64-bit words."""
    words = np.zeros(
        int(levels.sum(dtype=np.int64)) * bits_per_entry // 64 + 1, np.uint64
    )
    for level in range(1, int(levels.max(initial=0)) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(words, *_locate_entries(keys, level, np.uint64(len(words))))
    return words


class LogFrequencyFilter(NamedTuple):
    """A concatenation of independently built filter segments. Keys are hash-partitioned across segments."""

    words: np.ndarray
    offsets: np.ndarray

    def segments_of(self, hashes: np.ndarray) -> np.ndarray:
        return assign_shards(hashes, len(self.offsets) - 1)

    def levels(self, keys: np.ndarray, segments: np.ndarray) -> np.ndarray:
        """Return the quantized count of each key, or 0 if it is absent."""
        key_levels = np.zeros(len(keys), np.uint8)
        starts, sizes = (
            self.offsets[segments],
            np.diff(self.offsets).astype(np.uint64)[segments],
        )
        active_indices = np.arange(len(keys))
        for level in range(1, MAX_LEVEL + 1):
            word_indices, masks = _locate_entries(keys, level, sizes)
            hits = np.flatnonzero(
                self.words.take(starts + word_indices) & masks == masks
            )
            if not len(hits):
                break
            active_indices, keys, starts, sizes = (
                array.take(hits) for array in (active_indices, keys, starts, sizes)
            )
            key_levels[active_indices] = level
        return key_levels


def _locate_entries(
    keys: np.ndarray, level: int, segment_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index within its segment and the bitmask for each (key, level) entry."""
    hashes = mix64(keys + np.uint64(level))
    hash_bits = hashes.view(np.int64)
    masks = (
        _BIT_PAIRS[hash_bits & 4095]
        | _BIT_PAIRS[hash_bits >> 12 & 4095]
        | _BIT_PAIRS[hash_bits >> 24 & 4095]
    )
    return (((hashes >> 32) * segment_sizes) >> 32).view(np.int64), masks
