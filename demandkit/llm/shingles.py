"""Word shingle sets, and signatures that any two similar sets are guaranteed to share."""

from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Use more groups than the required minimum, so that a set can skip its least selective ones.
_GROUP_HEADROOM_FACTOR = 1.25


@dataclass(frozen=True)
class JaccardSimilarity:
    """Texts match if the Jaccard similarity of their `width`-word shingles reaches `percent`."""

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted 64-bit hashes of the distinct shingles, after ASCII lowercasing.

        Words are split on ASCII whitespace. A text with fewer than `width` words is one shingle.
        """
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.width, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1].copy()
        for offset in range(1, width):
            hashes *= _HASH_MULTIPLIER
            hashes ^= word_hashes[offset : offset + len(hashes)]
        hashes.sort()
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two non-empty shingle sets meet the similarity threshold."""
        overlap = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        return 100 * overlap >= self.percent * (len(left) + len(right) - overlap)

    def max_difference(self, size: int) -> int:
        """Return the maximum symmetric difference between a set of this size and a similar one."""
        return size * (100 - self.percent) // self.percent

    def signatures(self, shingles: np.ndarray) -> list[np.ndarray]:
        """Hash-partition the shingles into groups and return their signatures, largest group first.

        A pair of sets uses the group count of the smaller set, so one array is returned for each
        group count that a match could require. Similar sets differ in at most `max_difference`
        groups (Deng et al., 2015), so under any global ordering they share one of their first
        `max_difference` + 1 signatures.
        """
        if not len(shingles):
            return []
        min_match_size = -(-len(shingles) * self.percent // 100)
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), shingles.cumsum()])
        signature_arrays = []
        for bits in range(
            self._group_bits(min_match_size), self._group_bits(len(shingles)) + 1
        ):
            counts = count_shingles_by_group(shingles, bits)
            ends = counts.cumsum()
            group_ids = np.arange(1 << bits, 2 << bits, dtype=np.uint64)
            group_hashes = (
                prefix_sums[ends]
                - prefix_sums[ends - counts]
                + group_ids * _HASH_MULTIPLIER
            )
            signature_arrays.append(
                group_hashes[np.argsort(-counts, kind="stable")].view(np.int64)
            )
        return signature_arrays

    def _group_bits(self, size: int) -> int:
        return int(
            _GROUP_HEADROOM_FACTOR * (self.max_difference(size) + 1)
        ).bit_length()


def count_shingles_by_group(shingles: np.ndarray, bits: int) -> np.ndarray:
    """Count the shingles in each group, using the top `bits` bits of the hash as the group ID."""
    return np.bincount(
        (shingles >> np.uint64(64 - bits)).view(np.int64), minlength=1 << bits
    )
