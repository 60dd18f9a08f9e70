"""Vectorized text processing within tasks. Texts share one UTF-8 buffer to avoid looping over characters or words."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakepipe.llm.arrays import (
    GOLDEN_RATIO_64,
    chain,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
)

# Sized so that the arrays derived from a block fit in the CPU cache.
BLOCK_BYTES = 512 * 1024
WHITESPACE = b" \t\n\v\f\r"
# Translation tables that map word bytes to 1 and separators to 0.
NOT_SPACE = bytes(byte not in WHITESPACE for byte in range(256))
LETTER_OR_DIGIT = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Word boundaries in a block. Text ``i`` contains the words from ``offsets[i]`` up to ``offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        return parent_indices(self.offsets)


class Block:
    """Consecutive texts of a batch, each followed by a newline so that no word spans two texts."""

    def __init__(
        self, texts: list[bytes], lower: bool = False, first_row: int = 0
    ) -> None:
        self.texts = texts
        self.rows = slice(first_row, first_row + len(texts))
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.offsets = lengths_to_offsets(self.lengths + 1)
        # Pad the buffer so that eight bytes can be read from any position.
        joined = b"\n".join([*texts, b"\n" * 7])
        self.data = joined.lower() if lower else joined

    def __len__(self) -> int:
        return len(self.texts)

    def octets(self) -> np.ndarray:
        """Return a strided view that reads the eight bytes at each position as a little-endian uint64."""
        return np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

    def words(self, alphabet: bytes = NOT_SPACE) -> Words:
        is_word_byte = np.frombuffer(b"\0" + self.data.translate(alphabet), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return Words(starts, ends, np.searchsorted(starts, self.offsets))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of the full contents of each span."""
        uint64_view = self.octets()
        lengths = ends - starts
        hashes = mix64(
            uint64_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        long_spans = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_spans] - 1) // 8
        chunk_offsets = 8 * concat_ranges(
            np.ones_like(extra_chunk_counts), extra_chunk_counts
        )
        span_indices = np.repeat(long_spans, extra_chunk_counts)
        chunks = (
            uint64_view[starts[span_indices] + chunk_offsets]
            & _BYTE_MASKS[np.minimum(lengths[span_indices] - chunk_offsets, 8)]
        )
        hashes[long_spans] += segment_sums(
            mix64(chunks + chunk_offsets.astype(np.uint64) * GOLDEN_RATIO_64),
            lengths_to_offsets(extra_chunk_counts),
        )
        return mix64(hashes)


def iter_blocks(
    texts: pa.Array | pa.ChunkedArray, lower: bool = False, size: int = BLOCK_BYTES
) -> Iterator[Block]:
    """Split a non-null binary column into blocks of whole texts; ``lower`` lowercases ASCII letters only.

    Always yields at least one block, so that results can be concatenated.
    """
    block_ids = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)[:-1] // size
    boundaries = [0, *(np.flatnonzero(np.diff(block_ids)) + 1).tolist(), len(texts)]
    for start, end in itertools.pairwise(boundaries):
        yield Block(texts[start:end].to_pylist(), lower, start)


def window_hashes(hashes: np.ndarray, max_length: int) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams starting at each word, for n from 1 to ``max_length``.

    N-grams can cross text boundaries; callers must filter those out.
    """
    ngram_hashes = hashes
    yield ngram_hashes
    for length in range(1, max_length):
        ngram_hashes = chain(ngram_hashes[:-1], hashes[length:])
        yield ngram_hashes


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort half-open spans and merge those that are adjacent or overlapping."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def cut_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the (``start``, ``end``) spans from each binary text. Spans must be sorted and must not overlap."""

    def remove_spans(text: bytes, text_spans: list[dict]) -> bytes:
        boundaries = [
            0,
            *(span[key] for span in text_spans for key in ("start", "end")),
            len(text),
        ]
        return b"".join(
            text[start:end] for start, end in zip(boundaries[0::2], boundaries[1::2])
        )

    pairs = zip(texts.to_pylist(), spans.to_pylist())
    return pa.array(
        [
            remove_spans(text, text_spans) if text_spans else text
            for text, text_spans in pairs
        ],
        pa.binary(),
    )
