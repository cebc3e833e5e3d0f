"""Getting vocabularies and models to the Python workers, and keeping their memory bounded."""

import functools
import os
import posixpath
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from demandkit.functions.batches import chunk_slices

MAX_BROADCAST_BYTES = 256 << 20


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in `folder`, which defaults to the variable TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return posixpath.join(folder, name)


class _PickledPayload:
    """Unpickles to its content, code included, which a plain broadcast would leave behind."""

    def __init__(self, content: object):
        self.pickled = cloudpickle.dumps(content)

    def __reduce__(self):
        return cloudpickle.loads, (self.pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of checked size. A worker keeps its copy, caches and all, across tasks."""
    parcel = _PickledPayload(model)
    if len(parcel.pickled) > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"a model may take {MAX_BROADCAST_BYTES} bytes, not {len(parcel.pickled)}"
        )
    return spark.sparkContext.broadcast(parcel)


class BoundedCache(dict):
    """The results of `compute` by argument. When it holds `limit` of them, it starts afresh."""

    def __init__(self, compute: Callable, limit: int, longest_key: int = 64):
        self.compute = compute
        self.limit = limit
        self.longest_key = longest_key

    def __missing__(self, key: str | bytes):
        result = self.compute(key)
        if len(key) <= self.longest_key:
            if len(self) >= self.limit:
                self.clear()
            self[key] = result
        return result


def slice_by_bytes(texts: pa.Array, n_bytes: int = 1 << 20) -> Iterator[slice]:
    """Consecutive slices of a text or binary column that hold about `n_bytes`, or one long text."""
    return chunk_slices(pc.binary_length(texts).to_numpy().astype("int64") + 1, n_bytes)


def text_udf(returns: str) -> Callable:
    """Turn a function of an Arrow array of texts into one of a column. Keywords pass through.

    It gets `portions` of each batch, and each result is sent off at once, so a worker's memory
    does not depend on the session's batch size.
    """

    def decorate(compute: Callable[..., pa.Array]) -> Callable[..., Column]:
        @functools.wraps(compute)
        def on_column(column: Column | str, **settings) -> Column:
            def stream(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
                for texts in batches:
                    yield from (
                        compute(texts[part], **settings)
                        for part in slice_by_bytes(texts)
                    )

            stream.__name__ = compute.__name__
            # The flag only keeps the optimizer from copying the call into filters on its result.
            return arrow_udf(stream, returns).asNondeterministic()(column)

        return on_column

    return decorate


def rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], payload: str, n_bytes: int
) -> Iterator[pa.Table]:
    """Regroup rows that are sorted by `tile` into tables of whole tiles and about `n_bytes`."""
    held = None
    for batch in batches:
        held = pa.Table.from_batches([*(held.to_batches() if held else []), batch])
        starts = find_runs(held["tile"].to_numpy())[0]
        sizes = np.add.reduceat(
            pc.binary_length(held[payload]).to_numpy().astype("int64"), starts
        )
        cuts = [starts[part.start] for part in chunk_slices(sizes, n_bytes)]
        yield from (held[start:end] for start, end in pairwise(cuts))
        held = held[cuts[-1] :] if cuts else held
    if held:
        yield held


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal values."""
    is_edge = np.ones(len(values) + 1, bool)
    is_edge[1:-1] = values[1:] != values[:-1]
    edges = is_edge.nonzero()[0]
    return edges[:-1], edges[1:] - edges[:-1]
