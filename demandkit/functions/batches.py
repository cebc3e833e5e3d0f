"""Column functions backed by NumPy, for the recursions and solvers that Spark SQL can't express.

They take list columns with one whole series per row. Only those numbers cross to Python, in Arrow
batches; keys and all other columns stay in the JVM.
"""

import functools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_VALUES_PER_CHUNK = 50_000


def arrow_batch_udf(returns: str) -> Callable:
    """Turn a function of Arrow arrays into one of columns. Keyword arguments pass through."""

    def decorate(compute: Callable[..., pa.Array]) -> Callable[..., Column]:
        @functools.wraps(compute)
        def on_columns(*columns: Column | str, **settings) -> Column:
            return _apply_arrow_udf(
                functools.partial(compute, **settings),
                compute.__name__,
                returns,
                columns,
            )

        return on_columns

    return decorate


def map_series(
    compute: Callable, returns: str, *columns: Column | str, **settings
) -> Column:
    """Call `compute` once per row, with list columns as NumPy arrays and others as scalars."""
    arrow_type = to_arrow_type(DataType.fromDDL(returns))

    def each_row(*arrays: pa.Array) -> pa.Array:
        inputs = map(_entries, arrays)
        return pa.array([compute(*row, **settings) for row in zip(*inputs)], arrow_type)

    return _apply_arrow_udf(each_row, compute.__name__, returns, columns)


def map_chunks(
    compute: Callable, returns: str, *columns: Column | str, **settings
) -> Column:
    """Like `map_series`, for a `compute` that takes and gives lists with an entry per row.

    It can thus share NumPy calls between some hundred series. The first column must hold lists.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(returns))

    def each_chunk(*arrays: pa.Array) -> pa.Array:
        results = []
        for chunk in chunk_slices(list_lengths(arrays[0]), _VALUES_PER_CHUNK):
            results += compute(
                *(_entries(array[chunk]) for array in arrays), **settings
            )
        return pa.array(results, arrow_type)

    return _apply_arrow_udf(each_chunk, compute.__name__, returns, columns)


def _entries(array: pa.Array) -> list:
    return (
        to_numpy_views(array) if pa.types.is_nested(array.type) else array.to_pylist()
    )


def _apply_arrow_udf(
    compute: Callable, name: str, returns: str, columns: Sequence[Column | str]
) -> Column:
    def on_batch(*arrays: pa.Array) -> pa.Array:
        return compute(*arrays)

    on_batch.__name__ = name
    # The functions are repeatable. The flag only keeps the optimizer from copying a call into
    # the filters on its result, which would do the work twice.
    return arrow_udf(on_batch, returns).asNondeterministic()(*columns)


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Number of elements in each list."""
    return lists.value_lengths().to_numpy().astype(np.intp)


def split_by_lengths(values: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Cut `values` into consecutive views of the given lengths."""
    return np.split(values, np.cumsum(lengths))[:-1]


def to_numpy_views(lists: pa.Array) -> list[np.ndarray]:
    """The lists of a numeric list column, as views on its buffer."""
    return split_by_lengths(lists.flatten().to_numpy(), list_lengths(lists))


def stack_padded(series: Sequence[np.ndarray], width: int) -> np.ndarray:
    """A row for each series, filled up with zeros to at least `width` values."""
    rows = np.zeros((len(series), max(width, *map(len, series))))
    for row, values in zip(rows, series):
        row[: len(values)] = values
    return rows


def to_list_array(values: np.ndarray, lengths: Sequence[int]) -> pa.Array:
    """Cut flat `values` into a list column."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def chunk_slices(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Even, consecutive slices whose costs add up to about `budget`, to keep arrays in cache."""
    total = max(costs.sum(), 1)
    chunk = (costs.cumsum() - costs) * -(-total // budget) // total
    starts = np.flatnonzero(np.diff(chunk, prepend=-1))
    return map(slice, starts, [*starts[1:], len(costs)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of range(start, start + length) for each pair."""
    shift = (starts + lengths - lengths.cumsum()).repeat(lengths)
    return np.arange(len(shift)) + shift


def take_unchecked(values: np.ndarray, index: np.ndarray) -> np.ndarray:
    """`values[index]` for an index known to be in range. Checking that would triple the cost."""
    return values.take(index, 0, None, "wrap")


def raise_malloc_trim_threshold() -> None:
    """Free one large, untouched block, after which glibc keeps that much memory for reuse.

    Otherwise it hands a loop's working arrays back to the system, only to fault them in again.
    """
    np.empty(30 << 20, np.uint8)
