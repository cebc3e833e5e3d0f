"""Gradient-boosted trees with squared error, one model per series (Chen and Guestrin, 2016)."""

import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from demandkit.functions.batches import (
    to_list_array,
    arrow_batch_udf,
    chunk_slices,
    raise_malloc_trim_threshold,
    list_lengths,
    split_by_lengths,
)
from demandkit.learners.examples import MISSING_SENTINEL, Examples
from demandkit.learners.trees import TreeFit, Sample, Trees, grow_trees

# The initial prediction, and the L2 regularization term added to each leaf's weight.
BASE_SCORE = 0.5
L2_PENALTY = 1.0

# A serialized model is a zlib-compressed array of these nodes, ordered by tree. `children` holds
# offsets relative to the node, and `number` is the split threshold or leaf value.
NODE_DTYPE = np.dtype(
    [
        ("is_root", "?"),
        ("missing_right", "?"),
        ("column", "<i4"),
        ("children", "<i4", 2),
        ("number", "<f8"),
    ]
)

_ROWS_PER_CHUNK = 50_000


class BoostingParams(NamedTuple):
    """Gradient boosting hyperparameters."""

    rounds: int = 100
    max_depth: int = 6
    rate: float = 0.3


@arrow_batch_udf("array<array<double>>")
def boosted_forecast(
    train: pa.Array,
    test: pa.Array,
    *,
    settings: BoostingParams,
    stages: Sequence[int] = (),
) -> pa.Array:
    """Fit on each `train` list and predict its `test` list.

    Returns a list of predictions for each round in `stages`, followed by the final predictions.
    """
    results = []
    for chunk in chunk_slices(list_lengths(train), _ROWS_PER_CHUNK):
        train_rows, test_rows = read_examples(train[chunk]), read_examples(test[chunk])
        matrix = test_rows.matrix(train_rows.level.max())
        roots = test_rows.series
        predictions, staged_predictions = np.full(len(roots), BASE_SCORE), []
        for n_rounds, fit in enumerate(_boost(train_rows, settings), 1):
            predictions = predictions + fit.trees.predict(
                matrix, np.arange(len(roots)), roots
            )
            if n_rounds in stages:
                staged_predictions.append(predictions)
        results += zip(
            *(
                split_by_lengths(stage, test_rows.lengths)
                for stage in [*staged_predictions, predictions]
            )
        )
    return pa.array(results, pa.list_(pa.list_(pa.float64())))


@arrow_batch_udf("binary")
def boosted_model(train: pa.Array, *, settings: BoostingParams) -> pa.Array:
    """Fit on each `train` list and return the serialized model (see `NODE_DTYPE`)."""
    models = []
    for chunk in chunk_slices(list_lengths(train), _ROWS_PER_CHUNK):
        rounds = map(_serialize_nodes, _boost(read_examples(train[chunk]), settings))
        series, nodes = map(np.concatenate, zip(*rounds))
        nodes_by_series = split_by_lengths(
            nodes.take(series.argsort(kind="stable")), np.bincount(series)
        )
        models += [zlib.compress(model.tobytes(), 1) for model in nodes_by_series]
    return pa.array(models, pa.binary())


@arrow_batch_udf("array<double>")
def recursive_forecast(models: pa.Array, future: pa.Array, *, n_lags: int) -> pa.Array:
    """Recursively forecast consecutive `future` weeks from serialized models.

    All series must have the same horizon. The last `n_lags` features are lags, most recent first,
    and are read from the first week only. After that, each rounded and clipped prediction becomes
    the next week's most recent lag.
    """
    results = []
    for chunk in chunk_slices(np.ones(len(models), int), 64):
        trees, roots, series = load_trees(models[chunk])
        future_rows = read_examples(future[chunk])
        n_series = len(future_rows.lengths)
        n_numeric = future_rows.numeric.shape[1]
        matrix = future_rows.matrix(trees.column.max()).reshape(
            n_series, future_rows.lengths[0], -1
        )
        lag_cols = slice(n_numeric - n_lags, n_numeric)
        lag_history = matrix[:, 0, lag_cols]
        for week_features in matrix.transpose(1, 0, 2):
            week_features[:, lag_cols] = lag_history[:, :n_lags]
            raw_predictions = BASE_SCORE + np.bincount(
                series, trees.predict(week_features, series, roots)
            )
            lag_history = np.column_stack(
                [raw_predictions.round(2).clip(min=0), lag_history]
            )
        results.append(lag_history[:, :-n_lags][:, ::-1].ravel())
    return to_list_array(np.concatenate(results), list_lengths(future))


def read_examples(list_array: pa.Array) -> Examples:
    """Read examples for the tree learner, encoding missing values as negative infinity."""
    rows = Examples.of(list_array)
    return rows._replace(
        numeric=np.where(rows.numeric == MISSING_SENTINEL, -np.inf, rows.numeric)
    )


def _boost(train: Examples, settings: BoostingParams) -> Iterator[TreeFit]:
    """Yield each round's trees, one per series, with leaf values scaled by the learning rate."""
    cells, cell_of_row = train.cells()
    weight = np.bincount(cell_of_row)
    sample = Sample.of(cells.series, weight, cells.numeric, cells.level)
    fitted = np.full(len(weight), BASE_SCORE)
    for _ in range(settings.rounds):
        raise_malloc_trim_threshold()
        fit = grow_trees(
            sample, cells.sales - weight * fitted, settings.max_depth, L2_PENALTY
        )
        fit.trees.value[:] *= settings.rate
        fitted += fit.trees.value[fit.leaf]
        yield fit


def _serialize_nodes(fit: TreeFit) -> tuple[np.ndarray, np.ndarray]:
    """Return the series indices and node records for one round, grouped by tree."""
    trees = fit.trees
    order = fit.tree.argsort(kind="stable")
    positions = order.argsort()
    child_offsets = positions[trees.children] - positions[:, None]
    nodes = np.empty(len(order), NODE_DTYPE)
    nodes["is_root"] = np.arange(len(order)) <= fit.tree.max()
    nodes["missing_right"], nodes["column"] = trees.missing_right, trees.column
    nodes["children"] = child_offsets
    nodes["number"] = np.where(child_offsets[:, 0] == 0, trees.value, trees.threshold)
    return fit.tree[order], nodes.take(order)


def load_trees(models: pa.Array) -> tuple[Trees, np.ndarray, np.ndarray]:
    """Deserialize `models` and return their trees, root indices and each root's model index."""
    buffers = [zlib.decompress(model) for model in models.to_pylist()]
    nodes = np.frombuffer(b"".join(buffers), NODE_DTYPE)
    children = nodes["children"] + np.arange(len(nodes))[:, None]
    threshold_or_value = nodes["number"].copy()
    roots = nodes["is_root"].nonzero()[0]
    ends = np.cumsum([len(model) // NODE_DTYPE.itemsize for model in buffers])
    trees = Trees(
        children,
        nodes["column"].copy(),
        threshold_or_value,
        nodes["missing_right"].copy(),
        threshold_or_value,
    )
    return trees, roots, ends.searchsorted(roots, "right")
