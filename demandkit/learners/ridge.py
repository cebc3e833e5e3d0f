"""Ridge regression with an unpenalized intercept, one model per series."""

import numpy as np
import pyarrow as pa

from demandkit.functions.batches import (
    to_list_array,
    arrow_batch_udf,
    chunk_slices,
    list_lengths,
    split_by_lengths,
)
from demandkit.learners.examples import Examples


@arrow_batch_udf("array<double>")
def ridge_forecast(train: pa.Array, test: pa.Array, *, penalty: float) -> pa.Array:
    """Fit on each `train` list and predict its `test` list. Features aren't scaled."""
    results = []
    for chunk in chunk_slices(list_lengths(train), 50_000):
        train_rows = Examples.of(train[chunk])
        test_rows = Examples.of(test[chunk])
        n_levels = train_rows.level.max()
        for x_train, y_train, x_test in zip(
            split_by_lengths(train_rows.matrix(n_levels), train_rows.lengths),
            split_by_lengths(train_rows.sales, train_rows.lengths),
            split_by_lengths(test_rows.matrix(n_levels), test_rows.lengths),
        ):
            results.append(
                y_train.mean()
                + (x_test - x_train.mean(axis=0))
                @ _solve_coefficients(x_train, y_train, penalty)
            )
    return to_list_array(np.concatenate(results), list_lengths(test))


def _solve_coefficients(x: np.ndarray, y: np.ndarray, penalty: float) -> np.ndarray:
    """Solve for the ridge coefficients by QR decomposition, appending the penalty as extra rows.

    The normal equations would lose the penalty to rounding error when sales are large.
    """
    n_features = x.shape[1]
    centered = np.column_stack([x - x.mean(axis=0), y - y.mean()])
    augmented = np.vstack(
        [centered, np.sqrt(penalty) * np.eye(n_features, n_features + 1)]
    )
    r_factor = np.linalg.qr(augmented, mode="r")
    return np.linalg.solve(
        r_factor[:n_features, :n_features], r_factor[:n_features, n_features]
    )
