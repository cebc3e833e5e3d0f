"""Suffix array construction with GSACA (Baier, 2016), vectorized over many short texts.

Phase one groups suffixes by their longest Lyndon prefix, from the highest group down. Phase two
sorts within each group, from the lowest up. The algorithm needs no renaming or recursion. A text's
groups must be processed sequentially, so each step handles the next group of every text.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from demandkit.functions.batches import concat_ranges
from demandkit.llm.workers import find_runs


class _GroupingStep(NamedTuple):
    """One finalized group per text. A member's prefix may repeat before the next smaller suffix."""

    first_slots: np.ndarray
    sizes: np.ndarray
    members: np.ndarray
    repeats: np.ndarray
    next_smaller: np.ndarray


class _SuffixGroups:
    """An ordered partition of the suffixes. A group's ID is its first slot in the suffix array.

    Members are listed in text order when a group is created. Deletion is lazy: suffixes that move
    to another group stay in the list and are filtered out on read.
    """

    def __init__(self, suffixes: np.ndarray, keys: np.ndarray):
        n = len(suffixes)
        self.of, self.end, self.ending_at, self._list_start, self._list_size = np.empty(
            (5, n + 1), np.int32
        )
        self._lists = np.empty(2 * n, np.int32)
        self._n_listed = 0
        starts, sizes = find_runs(keys)
        self._found(starts, suffixes, starts, sizes)

    def members(self, groups: np.ndarray) -> np.ndarray:
        """Return the suffixes that currently belong to `groups`."""
        sizes = self._list_size[groups]
        candidates = self._lists[concat_ranges(self._list_start[groups], sizes)].astype(
            np.intp
        )
        return candidates[self.of[candidates] == groups.repeat(sizes)]

    def promote(self, suffixes: np.ndarray, levels: np.ndarray) -> None:
        """Move `suffixes` to new groups directly above their current ones, one group per level."""
        keys = self.of[suffixes].astype(np.int64) << 32 | levels
        order = keys.argsort(kind="stable")
        keys = keys[order]
        starts, sizes = find_runs(keys)
        old_ids = keys[starts] >> 32
        run_starts, n_new = find_runs(old_ids)
        moved_ends = (starts + sizes)[run_starts + n_new - 1]
        new_ids = self.end[old_ids] - moved_ends.repeat(n_new) + starts
        shrunk = run_starts[new_ids[run_starts] > old_ids[run_starts]]
        self.end[old_ids[shrunk]], self.ending_at[new_ids[shrunk]] = (
            new_ids[shrunk],
            old_ids[shrunk],
        )
        self._found(new_ids, suffixes[order], starts, sizes)

    def _found(
        self,
        groups: np.ndarray,
        members: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        self.of[members] = groups.repeat(sizes)
        self.end[groups], self.ending_at[groups + sizes] = groups + sizes, groups
        self._list_start[groups], self._list_size[groups] = (
            self._n_listed + starts,
            sizes,
        )
        self._lists[self._n_listed : self._n_listed + len(members)] = members
        self._n_listed += len(members)


def build_suffix_arrays(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build the suffix arrays of the texts concatenated in `data`, as offsets into `data`."""
    # Prepend a sentinel to each text so that every suffix has a previous smaller suffix.
    symbols = np.insert(data.astype(np.uint16) + 1, lengths.cumsum() - lengths, 0)
    text_ids = np.arange(len(lengths), dtype=np.min_scalar_type(len(lengths))).repeat(
        lengths + 1
    )
    steps = list(_iter_lyndon_groups(symbols, text_ids, lengths))
    ranks, suffix_array = np.zeros((2, len(symbols) + 1), np.int32)
    while steps:
        step = steps.pop()
        # The suffix after the last repeat is in a lower group, so its rank is already known.
        sort_keys = step.first_slots.repeat(step.sizes) + step.repeats
        ordered = step.members[(sort_keys << 32 | ranks[step.next_smaller]).argsort()]
        slots = concat_ranges(step.first_slots, step.sizes)
        ranks[ordered], suffix_array[slots] = slots, ordered
    return (suffix_array[:-1] - text_ids - 1)[symbols > 0]


def _iter_lyndon_groups(
    symbols: np.ndarray, text_ids: np.ndarray, lengths: np.ndarray
) -> Iterator[_GroupingStep]:
    """Finalize each text's highest group, appending its prefix to those of the preceding suffixes.

    Unprocessed suffixes form a linked list, and each one's prefix extends up to the next one.
    """
    initial_order = np.lexsort((symbols, text_ids))
    groups = _SuffixGroups(
        initial_order, text_ids.astype(np.int64) << 16 | symbols[initial_order]
    )
    prev_ptr = np.arange(-1, len(symbols), dtype=np.int32)
    next_ptr = np.arange(1, len(symbols) + 1, dtype=np.int32)
    group_ends = (lengths + 1).cumsum()
    while len(group_ends := group_ends[symbols[group_ends - 1] > 0]):
        group_starts = groups.ending_at[group_ends].astype(np.intp)
        members = groups.members(group_starts)
        predecessors = prev_ptr[members]
        # Consecutive members form a chain and share its previous smaller suffix.
        is_boundary = np.ones(len(members) + 1, bool)
        is_boundary[1:-1] = predecessors[1:] != members[:-1]
        boundaries = is_boundary.nonzero()[0]
        chain_tails = boundaries[1:] - 1
        chain_lengths = boundaries[1:] - boundaries[:-1]
        prev_smaller = predecessors[boundaries[:-1]].astype(np.intp)
        next_smaller = next_ptr[members[chain_tails]]
        prev_ptr[next_smaller], next_ptr[prev_smaller] = prev_smaller, next_smaller
        groups.promote(prev_smaller, chain_lengths)
        repeats = chain_tails.repeat(chain_lengths) - np.arange(len(members))
        yield _GroupingStep(
            group_starts,
            group_ends - group_starts,
            members.astype(np.int32),
            repeats.astype(np.int32),
            next_smaller.repeat(chain_lengths),
        )
        group_ends = group_starts
