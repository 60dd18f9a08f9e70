"""Counting quotient filter: a compact multiset of fingerprints that supports sorted iteration and merging."""

from __future__ import annotations

import struct
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from lakepipe.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    segment_sums,
)

FINGERPRINT_BITS = 36
_SLOT_BITS = 32
_HEADER_FORMAT = "<BQ"


class QuotientFilter(NamedTuple):
    """A counting quotient filter backed by NumPy arrays.

    A fingerprint's upper bits (the quotient) select its home slot, and its lower bits (the remainder) are stored at
    or after that slot. Remainders with the same quotient form a sorted run, and runs are ordered by quotient. The
    k-th ``occupied`` quotient maps to the run ending at the k-th ``run_end``. A remainder with a count above one is
    followed by the digits of that count, in slots flagged as ``counter``.
    """

    remainder_bits: int
    occupied: np.ndarray
    run_end: np.ndarray
    counter: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, counts: np.ndarray) -> QuotientFilter:
        """Build the smallest filter for sorted fingerprints and their counts, summing the counts of duplicates."""
        runs = run_offsets(fingerprints)
        fingerprints = fingerprints[runs[:-1]].astype(np.int64)
        counts = segment_sums(counts.astype(np.int64), runs)
        num_digits = (counts > 1).astype(np.int64) + (counts >> _SLOT_BITS > 0)
        packed_offsets = lengths_to_offsets(num_digits + 1)
        quotient_bits = max(
            FINGERPRINT_BITS - _SLOT_BITS, int(packed_offsets[-1]).bit_length()
        )
        remainder_bits = FINGERPRINT_BITS - quotient_bits
        quotients = fingerprints >> remainder_bits
        # Place each entry in its home slot or, on collision, immediately after the previous entry.
        positions = (
            np.maximum.accumulate(quotients - packed_offsets[:-1]) + packed_offsets[:-1]
        )

        size = (positions + num_digits + 1).max(initial=1 << quotient_bits)
        occupied, run_end, counter = np.zeros((3, size), bool)
        slots = np.zeros(size, np.uint32)
        occupied[quotients] = True
        run_end[(positions + num_digits)[run_offsets(quotients)[1:] - 1]] = True
        slots[positions] = fingerprints & ((1 << remainder_bits) - 1)
        for digit in range(2):
            has_digit = num_digits > digit
            counter[positions[has_digit] + digit + 1] = True
            slots[positions[has_digit] + digit + 1] = (
                counts[has_digit] >> (digit * _SLOT_BITS)
            ).astype(np.uint32)
        return cls(remainder_bits, occupied, run_end, counter, slots)

    @classmethod
    def merged(cls, filters: Iterable[QuotientFilter]) -> QuotientFilter:
        """Merge filters, summing their counts. Resizing is lossless: bits move from remainder to quotient."""
        fingerprints, counts = map(
            np.concatenate, zip(*(qf.entries() for qf in filters))
        )
        order = np.argsort(fingerprints, kind="stable")
        return cls.of(fingerprints[order], counts[order])

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct fingerprints and their counts."""
        quotients = np.flatnonzero(self.occupied)
        ends = np.flatnonzero(self.run_end) + 1
        starts = np.maximum(quotients, np.append(0, ends)[:-1])
        used_slots = concat_ranges(starts, ends - starts)
        values = self.slots[used_slots].astype(np.int64)
        is_digit = self.counter[used_slots]
        entry_starts = np.flatnonzero(~is_digit)
        digits = np.where(is_digit, values << (np.roll(is_digit, 1) * _SLOT_BITS), 0)
        counts = np.maximum(
            segment_sums(digits, np.append(entry_starts, len(used_slots))), 1
        )
        return (
            np.repeat(quotients, ends - starts)[entry_starts] << self.remainder_bits
        ) | values[entry_starts], counts

    def to_bytes(self) -> bytes:
        flags = np.packbits([self.occupied, self.run_end, self.counter])
        return (
            struct.pack(_HEADER_FORMAT, self.remainder_bits, len(self.slots))
            + self.slots.tobytes()
            + flags.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> QuotientFilter:
        remainder_bits, size = struct.unpack_from(_HEADER_FORMAT, data)
        body = data[struct.calcsize(_HEADER_FORMAT) :]
        slots = np.frombuffer(body, np.uint32, size)
        flags = np.unpackbits(
            np.frombuffer(body, np.uint8, offset=slots.nbytes), count=3 * size
        )
        return cls(remainder_bits, *flags.view(bool).reshape(3, size), slots)
