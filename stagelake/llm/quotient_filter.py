"""Counting quotient filter: a compact multiset of fingerprints that supports lossless merging.

A fingerprint's high bits (the quotient) select its home slot, and only the low bits (the remainder) are
stored. Remainders with the same quotient are stored in a sorted *run*, which starts at the home slot or,
if that slot is in use, immediately after the previous run. One bit per slot marks whether that quotient
has a run and another marks the end of a run, so the n-th set bits of the two bitmaps refer to the same
run. Each slot also has a counter.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

MAX_LOAD_FACTOR = 0.9
_HEADER = struct.Struct("<BBBI")


@dataclass(frozen=True)
class QuotientFilter:
    """A multiset of fingerprints, each ``quotient_bits + remainder_bits`` bits wide (at most 63)."""

    quotient_bits: int
    remainder_bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    remainders: np.ndarray
    counters: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, bits: int) -> QuotientFilter:
        """Build a filter that counts fingerprints of the given bit width."""
        return cls._of_sorted(*np.unique(fingerprints, return_counts=True), bits)

    @classmethod
    def merged(cls, filters: Sequence[QuotientFilter]) -> QuotientFilter:
        """Merge filters by summing their counts. Sizes may differ, but fingerprint widths must match.

        Each filter's entries are already sorted, so the stable sort only has to merge them. A larger
        result takes its additional quotient bits from the remainders.
        """
        fingerprints, counts = map(
            np.concatenate, zip(*(qf.entries() for qf in filters))
        )
        order = np.argsort(fingerprints, kind="stable")
        fingerprints = fingerprints[order]
        counts = counts[order]
        group_starts = np.flatnonzero(np.diff(fingerprints, prepend=-1))
        bits = filters[0].quotient_bits + filters[0].remainder_bits
        return cls._of_sorted(
            fingerprints[group_starts], np.add.reduceat(counts, group_starts), bits
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        used_slots = np.flatnonzero(self.counters)
        is_run_end = self.run_ends[used_slots]
        quotients = np.flatnonzero(self.occupied)[np.cumsum(is_run_end) - is_run_end]
        remainders = self.remainders[used_slots].astype(np.int64)
        return quotients << self.remainder_bits | remainders, self.counters[
            used_slots
        ].astype(np.int64)

    def to_bytes(self) -> bytes:
        """Serialize the filter for transfer between tasks."""
        header = _HEADER.pack(
            self.quotient_bits,
            self.remainder_bits,
            self.counters.itemsize,
            len(self.counters),
        )
        flags = np.packbits(np.concatenate([self.occupied, self.run_ends]))
        return (
            header
            + self.remainders.tobytes()
            + self.counters.tobytes()
            + flags.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> QuotientFilter:
        """Deserialize a filter produced by :meth:`to_bytes`."""
        quotient_bits, remainder_bits, counter_bytes, n_slots = _HEADER.unpack_from(
            data
        )
        remainders = np.frombuffer(
            data, _min_unsigned_dtype(remainder_bits), n_slots, _HEADER.size
        )
        counters = np.frombuffer(
            data, f"u{counter_bytes}", n_slots, _HEADER.size + remainders.nbytes
        )
        flags = np.frombuffer(
            data, np.uint8, offset=_HEADER.size + remainders.nbytes + counters.nbytes
        )
        occupied, run_ends = (
            np.unpackbits(flags, count=2 * n_slots).astype(bool).reshape(2, n_slots)
        )
        return cls(
            quotient_bits, remainder_bits, occupied, run_ends, remainders, counters
        )

    @classmethod
    def _of_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> QuotientFilter:
        quotient_bits = min(bits, int(len(fingerprints) / MAX_LOAD_FACTOR).bit_length())
        remainder_bits = bits - quotient_bits
        quotients = fingerprints >> remainder_bits
        ranks = np.arange(len(fingerprints))
        slots = ranks + np.maximum.accumulate(quotients - ranks)
        n_slots = max(1 << quotient_bits, slots.max(initial=0) + 1)

        occupied, run_ends = np.zeros((2, n_slots), bool)
        occupied[quotients] = True
        run_ends[slots[np.diff(quotients, append=-1) != 0]] = True
        remainders = np.zeros(n_slots, _min_unsigned_dtype(remainder_bits))
        remainders[slots] = fingerprints & ((1 << remainder_bits) - 1)
        counters = np.zeros(n_slots, np.min_scalar_type(counts.max(initial=0)))
        counters[slots] = counts
        return cls(
            quotient_bits, remainder_bits, occupied, run_ends, remainders, counters
        )


def _min_unsigned_dtype(bits: int) -> np.dtype:
    return np.min_scalar_type((1 << bits) - 1)
