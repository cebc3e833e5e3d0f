"""Random forests with squared error, one per series (Breiman, 2001).

All UDFs take lists of training rows and each series' number of season levels, and use the
first `n_numeric` features. Every series starts from the same seed, so its forest depends only on
its own rows.
"""

import functools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from demandkit.functions.batches import (
    to_list_array,
    arrow_batch_udf,
    chunk_slices,
    raise_malloc_trim_threshold,
    list_lengths,
    take_unchecked,
    split_by_lengths,
)
from demandkit.learners.bagging import BootstrapSamples, TreeLimits, grow_bagged_trees
from demandkit.learners.examples import Examples
from demandkit.learners.trees import TreeFit, Trees

PREDICTION_TABLE_SCHEMA = (
    "struct<flag_cuts array<double>, predictions array<array<double>>>"
)

_CELLS_PER_CHUNK = 50_000
# Gains up to this threshold, in each tree's scaled units, are treated as rounding error.
_GAIN_NOISE = 1e4


class Forest(NamedTuple):
    """Random forest hyperparameters. Row minimums count distinct rows, not bootstrap draws.

    Each split considers floor(sqrt(n_features)) random features, unless `all_columns` is set.
    """

    trees: int = 300
    max_depth: int = 5
    min_split_rows: int = 4
    min_leaf_rows: int = 2
    all_columns: bool = False
    seed: int = 0


@arrow_batch_udf("array<double>")
def forest_forecast(
    train: pa.Array,
    test: pa.Array,
    n_levels: pa.Array,
    *,
    n_numeric: int,
    settings: Forest,
) -> pa.Array:
    """Fit on each `train` list and predict its `test` list."""
    results = []
    for chunk, forests in _fit_chunks(train, n_levels, n_numeric, settings):
        cells, cell_of_row = Examples.of(test[chunk], n_numeric).cells()
        results.append(forests.predict(cells)[cell_of_row])
    return to_list_array(np.concatenate(results), list_lengths(test))


@arrow_batch_udf("array<double>")
def forest_importance(
    train: pa.Array, n_levels: pa.Array, *, n_numeric: int, settings: Forest
) -> pa.Array:
    """Return each feature's share of a tree's gain, averaged over the trees with nonzero gain."""
    results = []
    for _, forests in _fit_chunks(train, n_levels, n_numeric, settings):
        fit = forests.fit
        widths = n_numeric + forests.n_levels
        split_nodes = (fit.gain > _GAIN_NOISE).nonzero()[0]
        tree = fit.tree[split_nodes]
        gain = fit.gain[split_nodes]
        series = tree // settings.trees
        importance = gain / np.bincount(tree, gain)[tree]
        importance /= np.bincount(series, importance)[series]
        feature_idx = (widths.cumsum() - widths)[series] + fit.trees.column[split_nodes]
        results.append(np.bincount(feature_idx, importance, widths.sum()))
    return to_list_array(
        np.concatenate(results, dtype=float), n_numeric + n_levels.to_numpy()
    )


@arrow_batch_udf(PREDICTION_TABLE_SCHEMA)
def forest_table(train: pa.Array, n_levels: pa.Array, *, settings: Forest) -> pa.Array:
    """Fit on promotion flag and season, and return the forest as an equivalent lookup table.

    The prediction is predictions[i][season_code], where i is the number of flag_cuts <= the flag.
    """
    results = []
    for _, forests in _fit_chunks(train, n_levels, 1, settings):
        trees, series = forests.fit.trees, forests.fit.tree // settings.trees
        is_flag_split = (trees.column == 0) & (
            trees.children[:, 0] != trees.children[:, 1]
        )
        n_codes = forests.n_levels + 1
        flag_cuts = [
            np.unique(trees.threshold[is_flag_split & (series == s)])
            for s in range(len(n_codes))
        ]
        flags = [
            np.append(np.finfo(float).min, cuts).repeat(n)
            for cuts, n in zip(flag_cuts, n_codes)
        ]
        level = np.concatenate(
            [np.arange(len(flag)) % n for flag, n in zip(flags, n_codes)]
        )
        lengths = np.array([len(flag) for flag in flags])
        grid = Examples(
            lengths, np.concatenate(flags)[:, None], level, np.zeros(len(level))
        )
        tables = split_by_lengths(forests.predict(grid), lengths)
        results += [
            (cuts, list(table.reshape(-1, n)))
            for cuts, table, n in zip(flag_cuts, tables, n_codes)
        ]
    list_type = pa.list_(pa.float64())
    return pa.array(
        results, pa.struct({"flag_cuts": list_type, "predictions": pa.list_(list_type)})
    )


@arrow_batch_udf(
    """offset double, n_trees int, feature array<int>, threshold array<double>,
       left array<int>, right array<int>, value array<double>"""
)
def forest_nodes(
    train: pa.Array, n_levels: pa.Array, *, n_numeric: int, settings: Forest
) -> pa.Array:
    """Fit on each `train` list and return the forest's node arrays, with the roots first.

    A row goes right if its feature value is >= the threshold. Both child indices of a leaf point
    to the leaf itself. The prediction is the offset plus the mean value of the leaves reached.
    """
    results = []
    for _, forests in _fit_chunks(train, n_levels, n_numeric, settings):
        trees = forests.fit.trees
        series = forests.fit.tree // settings.trees
        order, sizes = series.argsort(kind="stable"), np.bincount(series)
        local_idx = (order.argsort() - (sizes.cumsum() - sizes)[series]).astype(
            np.int32
        )
        left, right = local_idx[trees.children].T
        nodes = {
            "feature": np.where(left == right, 0, trees.column).astype(np.int32),
            "threshold": np.where(left == right, 0, trees.threshold),
            "left": left,
            "right": right,
            "value": np.where(left == right, trees.value, 0),
        }
        columns = {
            "offset": forests.lowest,
            "n_trees": np.full(len(sizes), settings.trees, "i4"),
        }
        columns |= {
            name: to_list_array(values[order], sizes) for name, values in nodes.items()
        }
        results.append(pa.record_batch(columns).to_struct_array())
    return pa.concat_arrays(results)


def predict_stored_forest(forest: pa.StructScalar, matrix: np.ndarray) -> np.ndarray:
    """Predict each row of the feature matrix using a forest returned by `forest_nodes`."""
    field_names = ("left", "right", "feature", "threshold", "value")
    left, right, feature, threshold, value = (
        forest[name].values.to_numpy() for name in field_names
    )
    trees = Trees(
        np.column_stack([left, right]), feature, threshold, left == right, value
    )
    row_idx, roots = np.indices((len(matrix), forest["n_trees"].as_py()))
    tree_predictions = trees.predict(matrix, row_idx.ravel(), roots.ravel())
    return forest["offset"].as_py() + tree_predictions.reshape(row_idx.shape).mean(
        axis=1
    )


class _Forests(NamedTuple):
    """Forests for consecutive series, each fitted to sales minus the series minimum (`lowest`)."""

    fit: TreeFit
    size: int
    n_levels: np.ndarray
    lowest: np.ndarray

    def predict(self, rows: Examples) -> np.ndarray:
        roots = (rows.series[:, None] * self.size + np.arange(self.size)).ravel()
        row_idx = np.arange(len(rows.level)).repeat(self.size)
        tree_predictions = self.fit.trees.predict(
            rows.matrix(self.n_levels.max()), row_idx, roots
        )
        return self.lowest[rows.series] + tree_predictions.reshape(-1, self.size).mean(
            axis=1
        )


def _fit_chunks(
    train: pa.Array, n_levels: pa.Array, n_numeric: int, settings: Forest
) -> Iterator[tuple[slice, _Forests]]:
    draw_counts = functools.lru_cache(256)(
        functools.partial(_draw_bootstrap_counts, settings)
    )
    draw_priorities = functools.lru_cache(16)(
        functools.partial(_draw_feature_orders, settings)
    )
    limits = TreeLimits(
        settings.max_depth, settings.min_split_rows, settings.min_leaf_rows
    )
    n_cells = Examples.of(train, n_numeric).cells()[0].lengths
    for chunk in chunk_slices(n_cells * settings.trees, _CELLS_PER_CHUNK):
        raise_malloc_trim_threshold()
        rows, chunk_n_levels = (
            Examples.of(train[chunk], n_numeric),
            n_levels[chunk].to_numpy(),
        )
        min_sales = np.minimum.reduceat(
            rows.sales, rows.lengths.cumsum() - rows.lengths
        )
        cells, cell_of_row = rows.cells()
        shifted_sales = split_by_lengths(
            rows.sales - min_sales[rows.series], rows.lengths
        )
        samples = [
            _aggregate_bootstrap_samples(
                draw_counts(len(y)), y, cell, series_idx * settings.trees
            )
            for series_idx, (y, cell) in enumerate(
                zip(shifted_sales, split_by_lengths(cell_of_row, rows.lengths))
            )
        ]
        widths, width_idx = np.unique(n_numeric + chunk_n_levels, return_inverse=True)
        tree_idx = width_idx[:, None] * settings.trees + np.arange(settings.trees)
        priority_args = (
            draw_priorities(*widths.tolist()),
            tree_idx.ravel() << settings.max_depth,
        )
        fit = grow_bagged_trees(
            cells,
            BootstrapSamples(*map(np.concatenate, zip(*samples))),
            *priority_args,
            limits,
        )
        # Increase thresholds by one ULP: in a forest, values equal to the threshold go left.
        np.nextafter(fit.trees.threshold, np.inf, out=fit.trees.threshold)
        yield chunk, _Forests(fit, settings.trees, chunk_n_levels, min_sales)


def _draw_bootstrap_counts(settings: Forest, n_rows: int) -> np.ndarray:
    """Return the number of times each row appears in each tree's bootstrap sample."""
    draws = np.random.default_rng(settings.seed).integers(
        n_rows, size=(settings.trees, n_rows)
    )
    draws += np.arange(settings.trees)[:, None] * n_rows
    return (
        np.bincount(draws.ravel(), minlength=draws.size)
        .reshape(draws.shape)
        .astype(np.uint8)
    )


def _draw_feature_orders(settings: Forest, *widths: int) -> np.ndarray:
    """Concatenate `_draw_feature_order` for each feature count, with features on the first axis."""
    priorities = np.zeros(
        (max(widths), len(widths), settings.trees << settings.max_depth), np.int32
    )
    for i, width in enumerate(widths):
        priorities[:width, i] = (
            _draw_feature_order(settings, width).reshape(-1, width).T
        )
    return priorities.reshape(len(priorities), -1).astype(
        np.min_scalar_type(2 * len(priorities))
    )


def _draw_feature_order(settings: Forest, n_features: int) -> np.ndarray:
    """Draw a priority for each tree, node path and feature. Lower values are considered first.

    All regular split candidates have priority 0; each later priority has one fallback feature.
    """
    max_features = n_features if settings.all_columns else math.isqrt(n_features)
    priorities = np.maximum(np.arange(n_features, dtype=np.int32) - max_features + 1, 0)
    unshuffled = np.tile(priorities, (settings.trees, 2**settings.max_depth, 1))
    return np.random.default_rng(settings.seed + 1).permuted(unshuffled, axis=2)


def _aggregate_bootstrap_samples(
    counts: np.ndarray, sales: np.ndarray, cell_of_row: np.ndarray, first_tree: int
) -> tuple:
    """Aggregate draws by tree and sampled cell, returning the fields of `BootstrapSamples`."""
    order = cell_of_row.argsort(kind="stable")
    cells, starts = np.unique(cell_of_row[order], return_index=True)
    counts = counts.take(order, axis=1, mode="wrap")
    weight = np.add.reduceat(counts, starts, axis=1, dtype=np.int32)
    distinct = np.add.reduceat(counts > 0, starts, axis=1, dtype=np.int32)
    target = np.add.reduceat(counts * sales[order], starts, axis=1)
    sampled_idx = np.flatnonzero(weight > 0)
    tree = np.arange(first_tree, first_tree + len(counts)).repeat(len(cells))
    fields = tree, np.tile(cells, len(counts)), weight, distinct, target
    return tuple(take_unchecked(field.ravel(), sampled_idx) for field in fields)
