"""Training and prediction input for the learners, read from Spark's Arrow batches."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from demandkit.functions.batches import list_lengths

# Marks a missing feature value, such as a lag from before the launch.
MISSING_SENTINEL = -999


class Examples(NamedTuple):
    """Model input for multiple series, with each series' rows stored contiguously.

    A series' feature matrix is the `numeric` features followed by one one-hot column per season
    level. `level` encodes the one-hot columns: k if the k-th column is 1, and 0 if none is.
    """

    lengths: np.ndarray
    numeric: np.ndarray
    level: np.ndarray
    sales: np.ndarray

    @classmethod
    def of(cls, list_array: pa.Array, n_numeric: int | None = None) -> "Examples":
        """Read non-empty lists of struct<sales, season_code, numeric features...>.

        If `n_numeric` is set, only the first `n_numeric` features are used.
        """
        sales, level, *numeric = (
            field.to_numpy() for field in list_array.flatten().flatten()
        )
        return cls(
            list_lengths(list_array),
            np.column_stack(numeric[:n_numeric]) * 1.0,
            level,
            sales,
        )

    @property
    def series(self) -> np.ndarray:
        """The series index of each row."""
        return np.arange(len(self.lengths)).repeat(self.lengths)

    def matrix(self, n_levels: int) -> np.ndarray:
        """Build the feature matrix, one-hot encoding the first `n_levels` season levels."""
        return np.hstack(
            [self.numeric, self.level[:, None] == np.arange(1, n_levels + 1)]
        )

    def cells(self) -> tuple["Examples", np.ndarray]:
        """Group rows by series and feature values, summing sales.

        Returns the aggregated rows (cells) and the cell index of each input row.
        """
        keys = np.column_stack([self.numeric, self.level, self.series])
        order = np.lexsort(keys.T)
        is_group_start = np.append(
            True, (keys[order[1:]] != keys[order[:-1]]).any(axis=1)
        )
        cell_of_row = np.empty(len(order), np.intp)
        cell_of_row[order] = is_group_start.cumsum() - 1
        first_rows = order[is_group_start]
        lengths = np.bincount(self.series[first_rows])
        total_sales = np.bincount(cell_of_row, self.sales)
        return (
            Examples(
                lengths, self.numeric[first_rows], self.level[first_rows], total_sales
            ),
            cell_of_row,
        )
