"""A counting quotient filter (Pandey, Bender, Johnson and Patro, SIGMOD 2017), built and read in bulk.

A fingerprint's high bits (the quotient) select its home slot; only the low bits (the remainder) are stored.
Remainders with the same quotient form a sorted run that starts at the home slot or is shifted right by
earlier runs. A count above one is stored in extra slots after its remainder, one slot per digit.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from blotterlake.llm.batches import lengths_to_offsets, concat_ranges

MAX_FINGERPRINT_BITS = 60

# Metadata flags in a slot's low bits: home slot of a run, last slot of a run, and counter digit.
_OCCUPIED, _RUN_END, _COUNTER = 1, 2, 4
_FLAG_BITS = 3


@dataclass(frozen=True)
class QuotientFilter:
    """An exact multiset of fingerprints, each ``bits`` bits wide."""

    bits: int
    remainder_bits: int
    slots: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, bits: int) -> "QuotientFilter":
        """Build a filter that counts the given fingerprints."""
        return cls._from_sorted(*np.unique(fingerprints, return_counts=True), bits)

    @classmethod
    def merge(cls, filters: Iterable["QuotientFilter"], bits: int) -> "QuotientFilter":
        """Merge filters of any size into one, summing the counts per fingerprint.

        Each filter is decoded in quotient and remainder order, and the sorted runs are merged. A larger
        result moves bits from the remainder to the quotient, so no fingerprint bits are lost.
        """
        fingerprints, counts = map(
            np.concatenate,
            zip(*(quotient_filter.counts() for quotient_filter in filters)),
        )
        order = np.argsort(fingerprints, kind="stable")
        group_starts = np.flatnonzero(np.diff(fingerprints[order], prepend=-1))
        return cls._from_sorted(
            fingerprints[order[group_starts]],
            np.add.reduceat(counts[order], group_starts),
            bits,
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "QuotientFilter":
        """Deserialise a filter written by ``to_bytes``."""
        bits, remainder_bits = data[:2]
        packed = np.frombuffer(data, np.uint8, offset=2).reshape(
            -1, _slot_bytes(remainder_bits)
        )
        padded = np.zeros((len(packed), 8), np.uint8)
        padded[:, : packed.shape[1]] = packed
        return cls(bits, remainder_bits, padded.view("<i8").ravel())

    def to_bytes(self) -> bytes:
        """Serialise the filter using the minimum number of bytes per slot."""
        packed = (
            self.slots.astype("<i8")
            .view(np.uint8)
            .reshape(-1, 8)[:, : _slot_bytes(self.remainder_bits)]
        )
        return bytes([self.bits, self.remainder_bits]) + packed.tobytes()

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        home_slots = np.flatnonzero(self.slots & _OCCUPIED)
        run_ends = np.flatnonzero(self.slots & _RUN_END) + 1
        run_starts = np.maximum(home_slots, np.append(0, run_ends)[:-1])
        used_slots = self.slots[concat_ranges(run_starts, run_ends - run_starts)]
        values = used_slots >> _FLAG_BITS
        entry_starts = np.flatnonzero(used_slots & _COUNTER == 0)

        digit_indices = concat_ranges(
            np.full(len(entry_starts), -1),
            np.diff(entry_starts, append=len(used_slots)),
        )
        count_terms = np.where(
            digit_indices < 0,
            1,
            values << np.maximum(digit_indices, 0) * self.remainder_bits,
        )
        quotients = np.repeat(home_slots, run_ends - run_starts)[entry_starts]
        return quotients << self.remainder_bits | values[entry_starts], np.add.reduceat(
            count_terms, entry_starts
        )

    @classmethod
    def _from_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> "QuotientFilter":
        quotient_bits = min(
            int(len(counts) + np.count_nonzero(counts > 1)).bit_length(), bits - 1
        )
        remainder_bits = bits - quotient_bits
        _, count_bits = np.frexp(counts - 1)
        entry_widths = 1 + (count_bits + remainder_bits - 1) // remainder_bits

        digit_indices = concat_ranges(np.full(len(counts), -1), entry_widths)
        values = (
            np.repeat(counts - 1, entry_widths)
            >> np.maximum(digit_indices, 0) * remainder_bits
        )
        values[lengths_to_offsets(entry_widths)[:-1]] = fingerprints
        home_slots = np.repeat(fingerprints >> remainder_bits, entry_widths)
        ranks = np.arange(len(values))
        positions = np.maximum.accumulate(home_slots - ranks) + ranks

        slots = np.zeros(positions.max(initial=-1) + 1, np.int64)
        flags = _RUN_END * (np.diff(home_slots, append=-1) != 0) | _COUNTER * (
            digit_indices >= 0
        )
        slots[positions] = (values & (1 << remainder_bits) - 1) << _FLAG_BITS | flags
        slots[home_slots] |= _OCCUPIED
        return cls(bits, remainder_bits, slots)


def _slot_bytes(remainder_bits: int) -> int:
    return (remainder_bits + _FLAG_BITS + 7) // 8
