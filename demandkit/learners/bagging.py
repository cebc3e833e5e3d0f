"""Level-wise growth of random forest trees on bootstrap samples of many small datasets at once.

The split search is exact, as in `trees.grow_trees`. Each node may only split on its few sampled
features, so cell statistics are aggregated for those features only. A cell is a group of rows in
one series with identical features (see `Examples.cells`).
"""

from typing import NamedTuple

import numpy as np

from demandkit.functions.batches import take_unchecked, concat_ranges
from demandkit.learners import trees
from demandkit.learners.examples import Examples


class BootstrapSamples(NamedTuple):
    """Bootstrap statistics with one entry per tree and sampled cell, ordered by tree.

    `weight` is the draw count, `distinct` the distinct row count, and `target` the sum of sales
    over all draws.
    """

    tree: np.ndarray
    cell: np.ndarray
    weight: np.ndarray
    distinct: np.ndarray
    target: np.ndarray


class TreeLimits(NamedTuple):
    """Stopping criteria for tree growth. Row minimums count distinct rows."""

    max_depth: int
    min_split_rows: int
    min_leaf_rows: int


class _RankedFeatures:
    """Each cell's feature values, encoded as dense ranks within its series."""

    def __init__(self, cells: Examples, width: int):
        self.series = cells.series
        self.n_numeric = cells.numeric.shape[1]
        matrix = cells.matrix(width - self.n_numeric)
        # Invert the one-hot columns so a season's cells rank first, on the left side of its split.
        matrix[:, self.n_numeric :] = 1 - matrix[:, self.n_numeric :]
        unused = np.zeros_like(self.series)
        self.values = trees.Sample.of(self.series, unused, matrix, unused)
        self.firsts = self.values.edges[:-1].reshape(-1, width + 1)[:, :width]
        self.sizes = np.diff(self.values.edges).reshape(-1, width + 1)[:, :width]
        self.width = width
        self._stride = -(-width // 8) * 8
        self._ranks = np.zeros(
            (len(matrix), self._stride), np.min_scalar_type(self.sizes.max())
        )
        self._ranks[:, :width] = (
            self.values.of_cell[:, :width] - self.firsts[self.series]
        )
        self._words = self._ranks.view(np.uint64).T.copy()

    def rank(self, cell: np.ndarray, feature: np.ndarray) -> np.ndarray:
        """Return the rank of each `cell` for the corresponding `feature`."""
        return take_unchecked(self._ranks.ravel(), cell * self._stride + feature)

    def varying(self, cell: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return a mask of the non-constant features in each segment of cells.

        Ranks are packed into 64-bit words to compare several features at once.
        """
        reduce_or = np.bitwise_or.reduceat
        reduce_and = np.bitwise_and.reduceat
        words = (take_unchecked(word, cell) for word in self._words)
        diff_bits = [
            reduce_or(word, starts) ^ reduce_and(word, starts) for word in words
        ]
        return (
            np.column_stack(diff_bits)
            .view(self._ranks.dtype)
            .T[: self.width]
            .astype(bool, order="C")
        )


class _LevelNodes(NamedTuple):
    """Nodes at one depth, each with the start and size of its segment in the level's entries."""

    number: np.ndarray
    tree: np.ndarray
    path: np.ndarray
    start: np.ndarray
    size: np.ndarray


def grow_bagged_trees(
    cells: Examples,
    samples: BootstrapSamples,
    priorities: np.ndarray,
    tree_offsets: np.ndarray,
    limits: TreeLimits,
) -> trees.TreeFit:
    """Grow one tree per bootstrap sample, splitting every node that has a valid candidate split.

    A node's candidates are its non-constant features with the lowest value in
    `priorities[:, tree_offsets[tree] + path]`, where `path` is a binary heap index: 1 for the
    root, and 2p and 2p + 1 for the children of p.
    """
    features = _RankedFeatures(cells, len(priorities))
    size = np.bincount(samples.tree)
    packed_stats = trees.tallies(samples.tree, samples.weight, samples.target)
    roots = np.arange(len(size))
    entry = np.arange(len(samples.tree))
    leaf = samples.tree.copy()
    nodes = _LevelNodes(roots, roots, np.ones_like(roots), size.cumsum() - size, size)
    tree_ids = [roots]
    levels = []
    n_nodes = len(roots)
    for _ in range(limits.max_depth):
        cell = take_unchecked(samples.cell, entry)
        entry_stats = take_unchecked(packed_stats, entry), take_unchecked(
            samples.distinct, entry
        )
        eligible = features.varying(cell, nodes.start)
        eligible &= (
            np.add.reduceat(entry_stats[1], nodes.start) >= limits.min_split_rows
        )
        priority = priorities.take(
            take_unchecked(tree_offsets, nodes.tree) + nodes.path, axis=1, mode="wrap"
        )
        priority += ~eligible * priority.dtype.type(len(priorities))
        candidates = (eligible & (priority == priority.min(axis=0))).T.nonzero()
        split_idx, feature, split_rank, *branch_fields = _find_best_splits(
            features, nodes, *candidates, cell, entry_stats, limits
        )

        nodes, n_splits = _LevelNodes(
            *(take_unchecked(field, split_idx) for field in nodes)
        ), len(split_idx)
        left_ids = np.arange(n_nodes, n_nodes + n_splits)
        levels.append(
            trees.Branches(nodes.number, left_ids, left_ids + n_splits, *branch_fields)
        )
        if not n_splits:
            break
        positions = concat_ranges(nodes.start, nodes.size)
        rank = features.rank(
            take_unchecked(cell, positions), feature.repeat(nodes.size)
        )
        entry = take_unchecked(entry, positions)
        goes_right = rank > split_rank.astype(rank.dtype).repeat(nodes.size)
        n_right = np.add.reduceat(
            goes_right, nodes.size.cumsum() - nodes.size, dtype=np.intp
        )
        entry = take_unchecked(
            entry, np.concatenate([(~goes_right).nonzero()[0], goes_right.nonzero()[0]])
        )
        size = np.concatenate([nodes.size - n_right, n_right])
        child_ids = np.append(left_ids, left_ids + n_splits)
        path = np.append(2 * nodes.path, 2 * nodes.path + 1)
        nodes = _LevelNodes(
            child_ids, np.tile(nodes.tree, 2), path, size.cumsum() - size, size
        )
        leaf[entry] = child_ids.repeat(size)
        tree_ids.append(nodes.tree)
        n_nodes += 2 * n_splits

    weight = np.bincount(leaf, samples.weight, n_nodes)
    value = np.bincount(leaf, samples.target, n_nodes) / np.maximum(weight, 1)
    return trees.assemble_trees(
        features.values, features.n_numeric, levels, value, tree_ids, leaf
    )


def _find_best_splits(
    features: _RankedFeatures,
    nodes: _LevelNodes,
    node: np.ndarray,
    feature: np.ndarray,
    cell: np.ndarray,
    entry_stats: tuple[np.ndarray, np.ndarray],
    limits: TreeLimits,
) -> tuple[np.ndarray, ...]:
    """Find each node's best split among the candidate (`node`, `feature`) pairs.

    `cell` holds each entry's cell, and `entry_stats` its packed statistics and distinct row count.
    Returns the splittable nodes, their split features and the highest rank on the left side,
    followed by the fields of `trees.Branches` from `below` onward.
    """
    start = take_unchecked(nodes.start, node)
    size = take_unchecked(nodes.size, node)
    series = take_unchecked(features.series, take_unchecked(cell, start))
    positions = concat_ranges(start, size)
    n_values = features.sizes[series, feature]
    ends = n_values.cumsum()
    bin_idx = (ends - n_values).repeat(size) + features.rank(
        take_unchecked(cell, positions), feature.repeat(size)
    )
    histograms = [np.zeros(n_values.sum(), stat.dtype) for stat in entry_stats]
    for total, stat in zip(histograms, entry_stats):
        np.add.at(total, bin_idx, take_unchecked(stat, positions))
    bins = (histograms[1] != 0).nonzero()[0]
    edges = np.append(0, bins.searchsorted(ends))
    n_bins = np.diff(edges)

    def sum_left_and_parent(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prefix_sums = np.append(0, take_unchecked(histogram, bins)).cumsum()
        edge_sums = take_unchecked(prefix_sums, edges)
        return prefix_sums[1:] - edge_sums[:-1].repeat(n_bins), np.diff(
            edge_sums
        ).repeat(n_bins)

    (left_stats, parent_stats), (left_rows, parent_rows) = map(
        sum_left_and_parent, histograms
    )
    (left_sum, left_weight), (total, weight) = trees.unpack_stats(
        left_stats
    ), trees.unpack_stats(parent_stats)
    left_sum -= total / weight * left_weight
    is_valid = np.minimum(left_rows, parent_rows - left_rows) >= max(
        limits.min_leaf_rows, 1
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        score = np.where(
            is_valid, left_sum * left_sum / (left_weight * (weight - left_weight)), -1
        )

    node_edges = np.append(edges[np.diff(node, prepend=-1).nonzero()[0]], len(bins))
    best_idx, best_score = trees.first_best(score, node_edges[:-1], np.diff(node_edges))
    best_idx = best_idx[best_score >= 0]
    candidate = take_unchecked(np.arange(len(node)).repeat(n_bins), best_idx)
    split_rank, next_rank = (
        bins[[best_idx, best_idx + 1]] - (ends - n_values)[candidate]
    )
    offset = features.firsts[series[candidate], feature[candidate]]
    gain = trees.split_gain(left_stats[best_idx], parent_stats[best_idx], 0.0)
    missing_flags = np.zeros(len(best_idx), bool)
    return (
        node[candidate],
        feature[candidate],
        split_rank,
        offset + split_rank,
        offset + next_rank,
        missing_flags,
        gain,
    )
