"""Integer matrices in compressed sparse row (CSR) format, with Gustavson (1978) multiplication."""

from typing import NamedTuple

import numpy as np

from demandkit.functions.batches import concat_ranges


class SparseRows(NamedTuple):
    """A CSR matrix. Row r holds the entries in [starts[r], starts[r + 1]), sorted by column."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_columns: int

    @classmethod
    def tiling(cls, ends: np.ndarray) -> "SparseRows":
        """Build the range-by-position incidence matrix of consecutive ranges ending at `ends`."""
        starts = np.append(0, ends)
        return cls(
            starts,
            np.arange(starts[-1]),
            np.ones(starts[-1], np.int32),
            int(starts[-1]),
        )

    @classmethod
    def membership(cls, groups: np.ndarray, n_groups: int) -> "SparseRows":
        """Build the one-hot matrix that maps each item to its group."""
        return cls(
            np.arange(len(groups) + 1), groups, np.ones(len(groups), np.int32), n_groups
        )

    def rows(self) -> np.ndarray:
        """Return the row index of each entry."""
        return np.arange(len(self.starts) - 1).repeat(np.diff(self.starts))

    def transposed(self) -> "SparseRows":
        """Return the transpose."""
        order = self.columns.argsort(kind="stable")
        starts = _row_offsets(self.columns, self.n_columns)
        return SparseRows(
            starts, self.rows()[order], self.values[order], len(self.starts) - 1
        )

    def __matmul__(self, other: "SparseRows") -> "SparseRows":
        """Multiply row by row, computing each output row as a weighted sum of rows of `other`.

        A row's partial products are scattered into a dense accumulator, whose non-zeros are then
        gathered, so no sort is needed. The accumulators of all rows are concatenated, each spanning
        only its row's first to last column, which is efficient for banded products.
        """
        other_starts = other.starts[self.columns]
        lengths = other.starts[self.columns + 1] - other_starts
        entry_idx = concat_ranges(other_starts, lengths)
        columns = other.columns[entry_idx]
        products = self.values.repeat(lengths) * other.values[entry_idx]
        row_bounds = np.append(0, lengths.cumsum())[self.starts]
        nonempty_rows = np.diff(row_bounds).nonzero()[0]
        min_columns = np.minimum.reduceat(columns, row_bounds[nonempty_rows])
        widths = (
            np.maximum.reduceat(columns, row_bounds[nonempty_rows]) - min_columns + 1
        )
        shifts = widths.cumsum() - widths - min_columns
        sums = np.bincount(
            columns + shifts.repeat(np.diff(row_bounds)[nonempty_rows]), products
        ).astype(np.int64)
        nonzero_idx = sums.nonzero()[0]
        row_idx = np.arange(len(nonempty_rows)).repeat(widths)[nonzero_idx]
        starts = _row_offsets(nonempty_rows[row_idx], len(self.starts) - 1)
        return SparseRows(
            starts, nonzero_idx - shifts[row_idx], sums[nonzero_idx], other.n_columns
        )


def _row_offsets(rows: np.ndarray, n_rows: int) -> np.ndarray:
    return np.append(0, np.bincount(rows, minlength=n_rows).cumsum())
