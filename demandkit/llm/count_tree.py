"""Set similarity search using an R-tree over count vectors (Zhang et al., 2020)."""

from collections.abc import Sequence

import numpy as np

from demandkit.llm.shingles import JaccardSimilarity, count_shingles_by_group

FANOUT = 16
MAX_GROUP_BITS = 14


class CountRTree:
    """A bulk-loaded R-tree whose points are each set's shingle counts per hash group.

    Within a group, the overlap of two sets is at most the smaller of their counts. Summing the
    element-wise minimum of a query and a bounding box's upper corner therefore bounds the query's
    overlap with every set in the box. With about two groups per shingle, the bound is nearly tight
    at the leaves.
    """

    def __init__(self, sets: Sequence[np.ndarray]):
        sizes = np.array([len(shingles) for shingles in sets])
        self.bits = min(int(2 * sizes.mean()).bit_length(), MAX_GROUP_BITS)
        points = np.stack([self._point(shingles) for shingles in sets])
        self._order = np.array(_bulk_load_order(points, sizes, np.arange(len(sets))))
        self._leaf_of = np.argsort(self._order)
        points = points[self._order]
        sizes = sizes[self._order]
        # Per level, leaves first: (lower corners, upper corners, min sizes, max sizes, active sets).
        self._levels = [(points, points, sizes, sizes, np.ones(len(sets), int))]
        while len(self._levels[-1][0]) > FANOUT:
            starts = np.arange(0, len(self._levels[-1][0]), FANOUT)
            reductions = zip(
                (np.minimum, np.maximum, np.minimum, np.maximum, np.add),
                self._levels[-1],
            )
            self._levels.append(
                tuple(ufunc.reduceat(values, starts) for ufunc, values in reductions)
            )

    def __len__(self) -> int:
        return self._levels[-1][-1].sum()

    def __contains__(self, set_id: int) -> bool:
        return self._levels[0][-1][self._leaf_of[set_id]] > 0

    def remove(self, set_id: int) -> None:
        """Exclude a set from subsequent searches."""
        for height, level in enumerate(self._levels):
            level[-1][self._leaf_of[set_id] // FANOUT**height] -= 1

    def search(self, shingles: np.ndarray, percent: int) -> np.ndarray:
        """Return the ids of sets whose Jaccard upper bound with `shingles` is at least `percent`."""
        point = self._point(shingles)
        boxes = np.zeros(1, int)
        for low, high, min_size, max_size, n_active in reversed(self._levels):
            boxes = (boxes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            boxes = boxes[boxes < len(n_active)]
            boxes = boxes[n_active[boxes] > 0]
            overlap = np.minimum(
                np.minimum(high[boxes], point).sum(1, int), max_size[boxes]
            )
            union = np.maximum(low[boxes], point).sum(1, int)
            union = np.maximum(union, len(shingles) + min_size[boxes] - overlap)
            boxes = boxes[100 * overlap >= percent * union]
        return self._order[boxes]

    def _point(self, shingles: np.ndarray) -> np.ndarray:
        counts = count_shingles_by_group(shingles, self.bits)
        return counts.astype(np.min_scalar_type(counts.max()))


def find_component_roots(
    sets: Sequence[np.ndarray], n_indexed: int, similarity: JaccardSimilarity
) -> np.ndarray:
    """Return, for each set, the root from which it was reached through verified similarity edges.

    Sets from `n_indexed` onwards are known to be connected, so they are used only as queries.
    Visited sets are removed from the tree, so a large duplicate cluster costs one search per set.
    """
    roots = np.arange(len(sets))
    tree = CountRTree(sets[:n_indexed]) if n_indexed else ()
    for root in reversed(range(len(sets))):
        if root < n_indexed:
            if root not in tree:
                continue
            tree.remove(root)
        frontier = [root]
        while frontier and len(tree):
            shingles = sets[frontier.pop()]
            for candidate in tree.search(shingles, similarity.percent):
                if similarity.holds(shingles, sets[candidate]):
                    tree.remove(candidate)
                    roots[candidate] = root
                    frontier.append(candidate)
    return roots


def _bulk_load_order(
    points: np.ndarray, sizes: np.ndarray, set_ids: np.ndarray
) -> list[int]:
    """Order the leaves by recursively splitting on the widest dimension or on set size.

    Splits are always aligned to box boundaries.
    """
    if len(set_ids) <= FANOUT:
        return set_ids.tolist()
    widest_coords = points[set_ids, np.ptp(points[set_ids], axis=0).argmax()]
    set_ids = set_ids[
        max(widest_coords, sizes[set_ids], key=np.ptp).argsort(kind="stable")
    ]
    split = 1 << (len(set_ids) - 1).bit_length() - 1
    return _bulk_load_order(points, sizes, set_ids[:split]) + _bulk_load_order(
        points, sizes, set_ids[split:]
    )
