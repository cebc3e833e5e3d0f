"""A bulk-loaded counting quotient filter (Pandey et al., 2017) over full 64-bit fingerprints."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

MAX_LOAD_FACTOR = 0.9


@dataclass(frozen=True)
class QuotientFilter:
    """A multiset of fingerprints, each split into a quotient (its home slot) and a remainder.

    Remainders with the same quotient form a sorted run that starts at the home slot or the first
    free slot after it. A count greater than one is stored in the slot after its remainder. Three
    bit vectors mark which quotients have a run, which slots end a run, and which slots hold a
    count. Fingerprints are never truncated, so filters of any size can be merged losslessly.
    """

    quotient_bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    is_count: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> "QuotientFilter":
        """Build a filter from an array of fingerprints."""
        sorted_fingerprints = np.sort(fingerprints.view(np.uint64))
        return cls._from_sorted(
            sorted_fingerprints, np.ones(len(sorted_fingerprints), np.uint64)
        )

    @classmethod
    def merge(cls, filters: Iterable["QuotientFilter"]) -> "QuotientFilter":
        """Merge the sorted runs of one or more filters, summing the counts per fingerprint."""
        fingerprints, counts = map(np.concatenate, zip(*(qf.items() for qf in filters)))
        order = np.argsort(fingerprints, kind="stable")
        return cls._from_sorted(fingerprints[order], counts[order])

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints in ascending order, and their counts."""
        used_slots, quotients = _find_used_slots(self.occupied, self.run_ends)
        values = self.slots[used_slots]
        is_count = self.is_count[used_slots]
        counts = np.ones(len(used_slots), np.uint64)
        counts[np.flatnonzero(is_count) - 1] = values[is_count]
        fingerprints = (
            quotients.astype(np.uint64) << np.uint64(64 - self.quotient_bits) | values
        )
        return fingerprints[~is_count], counts[~is_count]

    def to_bytes(self) -> bytes:
        """Serialize the filter as a size header, the bit vectors, and the used slots."""
        header = np.array([self.quotient_bits, len(self.slots)], "<u4")
        bits = np.packbits(
            np.concatenate([self.occupied, self.run_ends, self.is_count])
        )
        values = self.slots[_find_used_slots(self.occupied, self.run_ends)[0]].astype(
            "<u8"
        )
        return header.tobytes() + bits.tobytes() + values.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> "QuotientFilter":
        """Deserialize a filter from the output of `to_bytes`."""
        quotient_bits, n_slots = np.frombuffer(data, "<u4", 2).tolist()
        bits = np.frombuffer(data, np.uint8, (3 * n_slots + 7) // 8, offset=8)
        bit_vectors = (
            np.unpackbits(bits, count=3 * n_slots).view(bool).reshape(3, n_slots)
        )
        slots = np.zeros(n_slots, np.uint64)
        slots[_find_used_slots(*bit_vectors[:2])[0]] = np.frombuffer(
            data[8 + len(bits) :], "<u8"
        )
        return cls(quotient_bits, *bit_vectors, slots)

    @classmethod
    def _from_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray
    ) -> "QuotientFilter":
        is_first = np.ones(len(fingerprints), bool)
        is_first[1:] = fingerprints[1:] != fingerprints[:-1]
        fingerprints = fingerprints[is_first]
        counts = np.add.reduceat(counts, np.flatnonzero(is_first))
        widths = 1 + (counts > 1)
        quotient_bits = max(int(widths.sum() / MAX_LOAD_FACTOR).bit_length(), 1)
        remainder_bits = np.uint64(64 - quotient_bits)
        quotients = (fingerprints >> remainder_bits).astype(np.int64)
        # Each entry starts at its home slot unless earlier entries shift it to the right.
        packed_starts = widths.cumsum() - widths
        starts = np.maximum.accumulate(quotients - packed_starts) + packed_starts
        last_slots = starts + widths - 1
        n_slots = max(1 << quotient_bits, last_slots.max(initial=0) + 1)
        occupied, run_ends, is_count = np.zeros((3, n_slots), bool)
        slots = np.zeros(n_slots, np.uint64)
        occupied[quotients] = True
        run_ends[last_slots[np.diff(quotients, append=-1) != 0]] = True
        slots[last_slots], is_count[last_slots] = counts, counts > 1
        slots[starts] = fingerprints & ((np.uint64(1) << remainder_bits) - np.uint64(1))
        return cls(quotient_bits, occupied, run_ends, is_count, slots)


def _find_used_slots(
    occupied: np.ndarray, run_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return used slots and their quotients. The k-th run belongs to the k-th occupied quotient."""
    home_slots = np.flatnonzero(occupied)
    run_stops = np.flatnonzero(run_ends) + 1
    run_lengths = run_stops - np.maximum(home_slots, np.append(0, run_stops)[:-1])
    used_slots = np.arange(run_lengths.sum()) + (
        run_stops - run_lengths.cumsum()
    ).repeat(run_lengths)
    return used_slots, home_slots.repeat(run_lengths)
