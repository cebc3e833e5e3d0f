"""Naive regression trees with exhaustive split search, used as reference implementations."""

import math

import numpy as np

MISSING = -999


def candidate_splits(values):
    """Return every (threshold, missing_right) split for one column's values at a node."""
    distinct_values = np.unique(values[values != MISSING])
    thresholds = list((distinct_values[1:] + distinct_values[:-1]) / 2)
    if not (values == MISSING).any():
        return [(threshold, False) for threshold in thresholds]
    return [(-math.inf, False)] + [
        (t, missing_right) for t in thresholds for missing_right in (False, True)
    ]


def fit_boosted_tree(x, residual, depth):
    """Fit one tree with an L2 leaf penalty of 1 and return its prediction function."""

    def leaf_score(mask):
        return residual[mask].sum() ** 2 / (mask.sum() + 1)

    def goes_right(rows, column, threshold, missing_right):
        return np.where(
            rows[:, column] == MISSING, missing_right, rows[:, column] >= threshold
        )

    best_split, best_score = None, leaf_score(np.ones(len(x), bool))
    for column in range(x.shape[1] if depth else 0):
        for split in candidate_splits(x[:, column]):
            right = goes_right(x, column, *split)
            if leaf_score(right) + leaf_score(~right) > best_score * (1 + 1e-12):
                best_split, best_score = (column, *split), leaf_score(
                    right
                ) + leaf_score(~right)
    if best_split is None:
        return lambda rows: np.full(len(rows), residual.sum() / (len(x) + 1))
    right = goes_right(x, *best_split)
    left_tree, right_tree = (
        fit_boosted_tree(x[mask], residual[mask], depth - 1) for mask in (~right, right)
    )
    return lambda rows: np.where(
        goes_right(rows, *best_split), right_tree(rows), left_tree(rows)
    )


def predict_with_boosting(x, y, x_test, n_rounds, max_depth, learning_rate):
    fitted = np.full(len(x), 0.5)
    predicted = np.full(len(x_test), 0.5)
    for _ in range(n_rounds):
        tree = fit_boosted_tree(x, y - fitted, max_depth)
        fitted = fitted + learning_rate * tree(x)
        predicted = predicted + learning_rate * tree(x_test)
    return predicted


def fit_bagged_tree(x, y, weight, params, rng, gains, depth=0):
    """Fit a forest tree and return its prediction function, adding per-column gains to `gains`."""

    def squared_error(mask):
        return weight[mask] @ (y[mask] - np.average(y[mask], weights=weight[mask])) ** 2

    splits = []
    if depth < params.max_depth and len(x) >= params.min_split_rows:
        n_columns = x.shape[1]
        column_order = (
            range(n_columns) if params.all_columns else rng.permutation(n_columns)
        )
        sampled = column_order[
            : n_columns if params.all_columns else math.isqrt(n_columns)
        ]
        non_constant = [column for column in column_order if np.ptp(x[:, column]) > 0]
        for column in sorted(
            [column for column in non_constant if column in sampled] or non_constant[:1]
        ):
            values = np.unique(x[:, column])
            for threshold in (values[1:] + values[:-1]) / 2:
                right = x[:, column] > threshold
                if min(right.sum(), (~right).sum()) >= params.min_leaf_rows:
                    splits.append(
                        (
                            round(squared_error(right) + squared_error(~right), 7),
                            column,
                            threshold,
                        )
                    )
    if not splits:
        return lambda rows: np.full(len(rows), np.average(y, weights=weight))
    split_error, column, threshold = min(splits)
    gains[column] += squared_error(slice(None)) - split_error
    right = x[:, column] > threshold
    left_tree, right_tree = (
        fit_bagged_tree(x[mask], y[mask], weight[mask], params, rng, gains, depth + 1)
        for mask in (~right, right)
    )
    return lambda rows: np.where(
        rows[:, column] > threshold, right_tree(rows), left_tree(rows)
    )


def forest(x, y, x_test, params):
    """Fit a random forest and return its predictions for `x_test` and feature importances."""
    rng = np.random.default_rng(params.seed)
    predictions, importances = [], []
    for bootstrap_sample in rng.integers(len(x), size=(params.trees, len(x))):
        indices, weight = np.unique(bootstrap_sample, return_counts=True)
        gains = np.zeros(x.shape[1])
        predictions.append(
            fit_bagged_tree(x[indices], y[indices], weight, params, rng, gains)(x_test)
        )
        if gains.sum() > 1e-6:
            importances.append(gains / gains.sum())
    return np.mean(predictions, axis=0), np.mean(
        importances or [np.zeros(x.shape[1])], axis=0
    )
