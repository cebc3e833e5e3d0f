"""Exact greedy regression trees, grown level by level for many small data sets at once.

A series has only a few hundred rows, too few to justify a distributed MLlib fit or even its own
NumPy call. All trees in a batch therefore share flat arrays and are vectorized together.

Targets are quantized to integers per tree. This makes their cumulative sums exact, so a tree is
independent of the others in its batch, and results don't depend on Spark's partitioning.
"""

from typing import NamedTuple

import numpy as np

from demandkit.functions.batches import take_unchecked, concat_ranges

# Each tree's absolute targets are scaled to sum to at most 2**_PRECISION_BITS. A target sum (high
# 32 bits) and its weight (low 32 bits) can then be packed into one int64 and summed together.
_PRECISION_BITS = 30
# Relative tolerance for ties with the best score. Ties go to the first column and value.
_TIE_TOLERANCE = 2e-6


class Trees(NamedTuple):
    """Flat node arrays for multiple trees, with the roots first.

    A row goes to the right (second) of a node's `children` if its `column` is >= `threshold`, or is
    missing and `missing_right` is set. A leaf points to itself as both children and has a `value`.
    """

    children: np.ndarray
    column: np.ndarray
    threshold: np.ndarray
    missing_right: np.ndarray
    value: np.ndarray

    def predict(
        self, matrix: np.ndarray, row: np.ndarray, node: np.ndarray
    ) -> np.ndarray:
        """Return the leaf value for each `row` of `matrix`, starting at `node`. -inf is missing."""
        flat = matrix.ravel()
        offset = row * matrix.shape[1]
        children = self.children.ravel()
        while True:
            x = take_unchecked(flat, offset + take_unchecked(self.column, node))
            go_right = x >= take_unchecked(self.threshold, node)
            missing = np.flatnonzero(x == -np.inf)
            go_right.put(
                missing[
                    take_unchecked(
                        self.missing_right, take_unchecked(node.ravel(), missing)
                    )
                ],
                True,
            )
            node, parent = take_unchecked(children, 2 * node + go_right), node
            if (node == parent).all():
                return take_unchecked(self.value, node)


class TreeFit(NamedTuple):
    """Fitted trees, each node's tree index and gain (on that tree's scale), and each cell's leaf."""

    trees: Trees
    tree: np.ndarray
    gain: np.ndarray
    leaf: np.ndarray


class Sample(NamedTuple):
    """Training data for multiple trees, indexed by the distinct values of each tree and feature.

    A cell aggregates `weight` rows with identical features. `of_cell` maps each cell and feature to
    a value index. Values are sorted by tree, feature (season last) and value, and `edges` holds the
    offsets of each (tree, feature) segment. `column` is -1 for the baseline season.
    """

    tree: np.ndarray
    weight: np.ndarray
    of_cell: np.ndarray
    edges: np.ndarray
    value: np.ndarray
    column: np.ndarray

    @classmethod
    def of(
        cls,
        tree: np.ndarray,
        weight: np.ndarray,
        numeric: np.ndarray,
        level: np.ndarray,
    ) -> "Sample":
        """Build a sample by indexing the cells' feature values. -inf in `numeric` means missing."""
        values = np.vstack([numeric.T, level])
        n_features = len(values)
        distinct = np.unique(values)
        keys = (tree * n_features + np.arange(n_features)[:, None]) * len(distinct)
        keys, value_idx = np.unique(
            keys + distinct.searchsorted(values), return_inverse=True
        )
        segment = keys // len(distinct)
        value = distinct[keys % len(distinct)]
        dummy_column = np.where(value > 0, n_features - 2 + value, -1)
        column = np.where(
            segment % n_features == n_features - 1, dummy_column, segment % n_features
        ).astype(np.intp)
        offsets = np.append(0, np.bincount(segment).cumsum())
        return cls(
            tree,
            weight,
            value_idx.reshape(n_features, -1).T.copy(),
            offsets,
            value,
            column,
        )


class Bins:
    """The `Sample` values present in each active node, sorted by node, feature and value.

    `slot` is a bin's index in the histograms, and each bin is one candidate split. The split's
    inner side holds all bins up to and including it for a numeric feature, and only that bin for
    the season. The node's remaining cells form the outer side.
    """

    def __init__(
        self, histograms: "_Histograms", slot: np.ndarray, offsets: np.ndarray
    ):
        self.slot, self._histograms = slot, histograms
        self.width = width = histograms.width
        self.starts = offsets[:-1]
        self.sizes = offsets[1:] - offsets[:-1]
        self.node_starts = self.starts[::width].copy()
        self.node_sizes = offsets[width::width] - self.node_starts
        n_seasons = self.sizes[width - 1 :: width]
        self._seasons = concat_ranges(self.starts[width - 1 :: width], n_seasons)
        self._last_season = n_seasons.cumsum() - 1

    def origin(self, bins: np.ndarray) -> np.ndarray:
        """Return each bin's index into the sample's values."""
        return take_unchecked(self._histograms.origin, take_unchecked(self.slot, bins))

    def feature(self, bins: np.ndarray) -> np.ndarray:
        """Return each bin's feature index."""
        return take_unchecked(self._histograms.feature, take_unchecked(self.slot, bins))

    def inside(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed stats of each candidate's inner side and of each node."""
        bin_stats = take_unchecked(self._histograms.tally, self.slot)
        season_stats = take_unchecked(bin_stats, self._seasons)
        node_stats = take_unchecked(season_stats.cumsum(), self._last_season)
        node_stats[1:] -= node_stats[:-1].copy()
        # Each feature's bins sum to the node total, so subtracting it resets the cumulative sum.
        np.subtract.at(bin_stats, self.starts[1:], node_stats.repeat(self.width)[:-1])
        inner_stats = bin_stats.cumsum()
        inner_stats[self._seasons] = season_stats
        return inner_stats, node_stats

    def spread(self, per_node: np.ndarray) -> np.ndarray:
        """Repeat each node's value for all of its bins."""
        return per_node.repeat(self.node_sizes)


class _Histograms:
    """Packed cell stats summed by node, feature and value, updated incrementally on each split.

    Uses histogram subtraction: the heavier child reuses its parent's slots, while the lighter
    child's cells are subtracted and appended in new slots. Most splits move only a few cells.
    """

    def __init__(self, sample: Sample, target: np.ndarray, max_depth: int):
        self.size = len(sample.value)
        self.width = sample.of_cell.shape[1]
        self.of_cell = sample.of_cell.astype(np.uint32)
        self._cell_tally = tallies(sample.tree, sample.weight, target)
        self._cell_starts = np.arange(0, self.of_cell.size, self.width)
        capacity = self.size + (max_depth - 1) * self.of_cell.size
        root_slots = slice(self.size)
        features = np.arange(self.width, dtype=np.min_scalar_type(self.width))
        self.origin = np.empty(capacity, np.int32)
        self.feature = np.empty(capacity, features.dtype)
        sizes = np.diff(sample.edges)
        self.origin[root_slots] = np.arange(self.size)
        self.feature[root_slots] = np.tile(features, len(sizes) // self.width).repeat(
            sizes
        )
        self.tally = np.empty(capacity, np.int64)
        self.tally[root_slots] = 0
        np.add.at(
            self.tally, sample.of_cell.ravel(), self._cell_tally.repeat(self.width)
        )

    def bins(self) -> Bins:
        """Return the non-empty bins of the active nodes."""
        slot = (self.tally[: self.size] != 0).nonzero()[0]
        feature = take_unchecked(self.feature, slot)
        is_boundary = np.ones(len(slot) + 1, bool)
        np.not_equal(feature[1:], feature[:-1], out=is_boundary[1:-1])
        return Bins(self, slot, is_boundary.nonzero()[0])

    def leaving(self, rules: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Return the cells that match their `group`'s routing rule (feature, first slot, length).

        Slots are unsigned and wrap around, so the complement of a range is also a range.
        """
        feature, first_slot, length, _ = take_unchecked(rules, group).T
        slot = take_unchecked(self.of_cell.ravel(), self._cell_starts + feature)
        return (slot - first_slot < length).nonzero()[0]

    def move(self, cells: np.ndarray, is_active: np.ndarray) -> None:
        """Subtract `cells` from their slots and allocate new slots for those in active nodes."""
        slots = take_unchecked(self.of_cell, cells).astype(np.intp)
        old_slots, remapped = _factorize_slots(
            slots.compress(is_active, axis=0), self.size
        )
        new_slots = slice(self.size, self.size + len(old_slots))
        prev_stats = take_unchecked(self.tally, old_slots)
        np.subtract.at(
            self.tally,
            slots.ravel(),
            take_unchecked(self._cell_tally, cells).repeat(self.width),
        )
        np.subtract(
            prev_stats, take_unchecked(self.tally, old_slots), out=self.tally[new_slots]
        )
        self.origin[new_slots], self.feature[new_slots] = take_unchecked(
            self.origin, old_slots
        ), take_unchecked(self.feature, old_slots)
        remapped = _as_records(remapped.astype(np.uint32) + np.uint32(self.size))
        _as_records(self.of_cell).put(cells.compress(is_active), remapped)
        self.size = new_slots.stop

    def close(self, bins: Bins, nodes: np.ndarray) -> None:
        """Zero the slots of the given `nodes` in `bins`, which have become leaves."""
        self.tally[
            take_unchecked(
                bins.slot,
                concat_ranges(bins.node_starts[nodes], bins.node_sizes[nodes]),
            )
        ] = 0


class _Splits(NamedTuple):
    """Best split per active node. Bins low..high form the inner side; gain is -1 if none exists."""

    gain: np.ndarray
    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    missing_outside: np.ndarray
    inside_lighter: np.ndarray


class Branches(NamedTuple):
    """Applied splits, each between the sample values at indices `below` and `above`."""

    parent: np.ndarray
    inner_child: np.ndarray
    outer_child: np.ndarray
    below: np.ndarray
    above: np.ndarray
    missing_outside: np.ndarray
    gain: np.ndarray


def grow_trees(
    sample: Sample, target: np.ndarray, max_depth: int, penalty: float
) -> TreeFit:
    """Grow squared-error trees. `target` holds each cell's target summed over its rows.

    A leaf's value is target sum / (weight + `penalty`), where `penalty` must be positive. A node is
    split if the gain is positive.
    """
    histograms = _Histograms(sample, target, max_depth)
    bins = Bins(histograms, np.arange(histograms.size), sample.edges)

    # A group holds the cells of one unsplit node, whose id is in `node_of_group`. The heavier child
    # inherits its parent's group. `group` and `tree` have one entry per active node.
    group_of_cell = sample.tree.copy()
    n_cells = np.bincount(sample.tree)
    group = tree = np.arange(len(n_cells))
    node_of_group = tree.copy()
    tree_ids = [tree]
    levels = []
    n_nodes = len(tree)
    for depth in range(1, max_depth + 1):
        best = _find_best_splits(sample, bins, penalty)
        split_nodes = (best.gain > 0).nonzero()[0]
        best = _Splits(*(take_unchecked(field, split_nodes) for field in best))
        group = group[split_nodes]
        tree = tree[split_nodes]
        n_splits = len(split_nodes)
        inner_child = np.arange(n_nodes, n_nodes + n_splits)
        lighter_side = 1 - best.inside_lighter
        below = bins.origin(best.high)
        above = bins.origin((best.high + 1) % len(bins.slot))
        split_fields = (below, above, best.missing_outside, best.gain)
        levels.append(
            Branches(
                node_of_group[group], inner_child, inner_child + n_splits, *split_fields
            )
        )
        tree_ids += [tree] * 2
        n_nodes += 2 * n_splits

        rules = _build_routing_rules(bins, best, group, len(node_of_group))
        n_groups = len(node_of_group)
        moved_cells = histograms.leaving(rules, group_of_cell)
        parent = rules[:, -1][take_unchecked(group_of_cell, moved_cells)].astype(
            np.intp
        )
        group_of_cell[moved_cells] = n_groups + parent
        node_of_group[group] = inner_child + n_splits * best.inside_lighter
        node_of_group = np.concatenate(
            [node_of_group, inner_child + n_splits * lighter_side]
        )
        if depth == max_depth:
            break

        # Only children with multiple cells stay active. Heavier ones come first, as in slot order.
        n_moved = np.bincount(parent, minlength=n_splits)
        n_cells = np.concatenate([n_cells[split_nodes] - n_moved, n_moved])
        active = (n_cells > 1).nonzero()[0]
        if len(active) == 0:
            break
        is_leaf = np.ones(len(bins.node_starts), bool)
        is_leaf[split_nodes] = n_cells[:n_splits] <= 1
        histograms.move(moved_cells, take_unchecked(n_moved > 1, parent))
        histograms.close(bins, is_leaf.nonzero()[0])
        bins = histograms.bins()
        n_cells = n_cells[active]
        tree = tree.take(active, mode="wrap")
        group = np.concatenate([group, np.arange(n_groups, len(node_of_group))])[active]

    leaf = take_unchecked(node_of_group, group_of_cell)
    weight = np.bincount(leaf, sample.weight, n_nodes)
    value = np.bincount(leaf, target, n_nodes) / np.maximum(weight + penalty, 1)
    return assemble_trees(sample, histograms.width - 1, levels, value, tree_ids, leaf)


def _find_best_splits(sample: Sample, bins: Bins, penalty: float) -> _Splits:
    """Score all candidates in single precision, then compute the exact gain of each node's best.

    Given target sums G and penalised weights H for the two sides, GL^2/HL + GR^2/HR increases with
    the score centered_sum^2 / (HL * HR), where centered_sum = GL - G * HL/(HL + HR).
    """

    def compute_scores(out: np.ndarray | None = None) -> np.ndarray:
        squares = np.square(centered_sum, out=out)
        squares /= np.multiply(
            np.subtract(total_weight, inner_weight, out=scratch),
            inner_weight,
            out=scratch,
        )
        return squares

    inner_stats, node_stats = bins.inside()
    node_sum, node_weight = unpack_stats(node_stats)
    mean = node_sum / (node_weight + 2 * penalty)
    total_weight = bins.spread(node_weight + 2 * penalty)
    centered_sum, inner_weight = unpack_stats(inner_stats)
    inner_weight += penalty
    scratch = bins.spread(mean)
    centered_sum -= np.multiply(scratch, inner_weight, out=scratch)
    min_value = take_unchecked(sample.value, bins.origin(bins.starts))
    missing_stats = take_unchecked(inner_stats, bins.starts) * (min_value == -np.inf)
    with np.errstate(divide="ignore", invalid="ignore"):
        score = default_score = compute_scores()
        if missing_stats.any():
            # Missing values sort first, so they default to the inner side. Try the outer side too.
            missing_sum, missing_weight = unpack_stats(missing_stats)
            centered_sum -= (
                missing_sum - mean.repeat(bins.width) * missing_weight
            ).repeat(bins.sizes)
            inner_weight -= missing_weight.repeat(bins.sizes)
            score = np.maximum(
                default_score, compute_scores(out=centered_sum), out=centered_sum
            )
    season_segments = slice(bins.width - 1, None, bins.width)
    score[bins.starts[season_segments].compress(min_value[season_segments] <= 0)] = -1

    high, cutoff = first_best(score, bins.node_starts, bins.node_sizes)
    feature = bins.feature(high)
    missing_outside = default_score[high] < cutoff
    segment = np.arange(0, len(bins.starts), bins.width) + feature
    low = np.where(
        feature == bins.width - 1, high, bins.starts[segment] + missing_outside
    )

    best_stats = inner_stats[high] - missing_stats[segment] * missing_outside
    gain = np.where(cutoff < 0, -1, split_gain(best_stats, node_stats, penalty))
    return _Splits(
        gain,
        feature,
        low,
        high,
        missing_outside,
        2 * unpack_stats(best_stats)[1] < node_weight,
    )


def first_best(
    score: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's first candidate tied for the best score, and the cutoff for a tie."""
    cutoff = np.maximum.reduceat(score, starts)
    cutoff -= _TIE_TOLERANCE * np.abs(cutoff)
    tied = (score >= cutoff.repeat(sizes)).nonzero()[0]
    return tied[tied.searchsorted(starts)], cutoff


def split_gain(inner: np.ndarray, whole: np.ndarray, penalty: float) -> np.ndarray:
    """Return the gain from splitting the packed stats `whole` into `inner` and the remainder."""
    sums, weights = unpack_stats(
        np.concatenate([inner, whole - inner, whole]), np.float64
    )
    inner_score, outer_score, parent_score = (
        sums * sums / np.maximum(weights + penalty, 1)
    ).reshape(3, -1)
    return np.maximum(inner_score + outer_score - parent_score, 0)


def _build_routing_rules(
    bins: Bins, splits: _Splits, group: np.ndarray, n_groups: int
) -> np.ndarray:
    """Return (feature, first slot, length, split index) for the lighter side of each group."""
    start = bins.slot[splits.low]
    end = bins.slot[splits.high] + 1
    first_slot = np.where(splits.inside_lighter, start, end)
    columns = (
        splits.feature,
        first_slot,
        start + end - 2 * first_slot,
        np.arange(len(group)),
    )
    rules = np.zeros((n_groups, len(columns)), np.uint32)
    for rule_column, values in zip(rules.T, columns):
        rule_column[group] = values.astype(np.uint32)
    return rules


def assemble_trees(
    sample: Sample,
    n_numeric: int,
    levels: list[Branches],
    value: np.ndarray,
    tree_ids: list[np.ndarray],
    leaf: np.ndarray,
) -> TreeFit:
    """Convert the branches of all levels to threshold splits, and all other nodes to leaves."""
    branches = Branches(*map(np.concatenate, zip(*levels)))
    n_nodes = len(value)
    parent = branches.parent
    column = sample.column[branches.below]
    is_dummy = column >= n_numeric
    below = sample.value[branches.below]
    above = sample.value[branches.above]
    midpoint = np.maximum(below / 2 + above / 2, np.nextafter(below, np.inf))
    children = np.arange(n_nodes).repeat(2).reshape(n_nodes, 2)
    trees = Trees(
        children,
        np.zeros(n_nodes, np.intp),
        np.zeros(n_nodes),
        np.zeros(n_nodes, bool),
        value,
    )
    # A dummy variable is 1 on the inner side, so its inner child is the right child.
    trees.children[parent, 1 * is_dummy] = branches.inner_child
    trees.children[parent, 1 - is_dummy] = branches.outer_child
    trees.column[parent], trees.missing_right[parent] = column, branches.missing_outside
    trees.threshold[parent] = np.where(is_dummy, 0.5, midpoint)
    return TreeFit(
        trees,
        np.concatenate(tree_ids),
        np.bincount(parent, branches.gain, n_nodes),
        leaf,
    )


def tallies(tree: np.ndarray, weight: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Pack each cell's quantized target and weight into one int64."""
    exponent = _PRECISION_BITS - np.frexp(np.bincount(tree, np.abs(target)))[1]
    scaled = np.rint(np.ldexp(target, take_unchecked(exponent, tree))).astype(np.int64)
    return (scaled << 32) + weight


def _factorize_slots(slots: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique `slots` and the inverse indices. All slots must be below `size`."""
    is_used = np.zeros(size, bool)
    new_index = np.empty(size, np.intp)
    is_used[slots.ravel()] = True
    unique_slots = is_used.nonzero()[0]
    new_index[unique_slots] = np.arange(len(unique_slots))
    return unique_slots, take_unchecked(new_index, slots)


def _as_records(matrix: np.ndarray) -> np.ndarray:
    """Return a view with one element per row, since NumPy is slow to copy short rows."""
    return matrix.view(f"V{matrix.itemsize * matrix.shape[1]}").ravel()


def unpack_stats(
    packed: np.ndarray, dtype: type = np.float32
) -> tuple[np.ndarray, np.ndarray]:
    halves = packed.astype("<i8", copy=False).view("<i4")
    return halves[1::2].astype(dtype), halves[::2].astype(dtype)
