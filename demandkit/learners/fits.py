"""Column expressions for per-series tree models: NumPy indexes each batch, Java UDFs grow the trees.

Growing a tree takes many small sequential steps, which run much faster on the JVM than in NumPy.
Sessions that cannot add JARs can set `JAVA_TREES_CONF` to false to fall back to the NumPy learners
of the same names, which produce the same results but are several times slower.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, concat, lit, struct

from demandkit.functions.batches import arrow_batch_udf, chunk_slices, list_lengths
from demandkit.functions.java import JavaFunctions
from demandkit.learners import boosting, forest
from demandkit.learners.boosting import (
    L2_PENALTY,
    BASE_SCORE,
    BoostingParams,
    read_examples,
)
from demandkit.learners.examples import Examples
from demandkit.learners.forest import PREDICTION_TABLE_SCHEMA, Forest
from demandkit.learners.trees import Sample

JAVA_TREES_CONF = "spark.demandkit.javaTrees"

_JAVA_UDFS = JavaFunctions("demandkit.learners", "TreeFunctions")
_ROWS_PER_CHUNK = 5_000


def boosted_forecast(
    spark: SparkSession,
    train: str,
    test: str,
    *trials: BoostingParams,
    stages: Sequence[int] = (),
) -> Column:
    """Concatenate the `boosting.boosted_forecast` results for each parameter set in `trials`."""
    if not _use_java_trees(spark):
        forecasts = (
            boosting.boosted_forecast(train, test, settings=t, stages=stages)
            for t in trials
        )
        return concat(*forecasts)
    options = struct(
        array(*map(_boosting_params_struct, trials)),
        lit(list(stages)).cast("array<int>"),
    )
    samples = _index(train, test, has_missing=True)
    return _JAVA_UDFS.call(
        spark, "BoostedForecast", "array<array<double>>", samples, options
    )


def boosted_model(spark: SparkSession, train: str, settings: BoostingParams) -> Column:
    """Fit and serialize a boosted model per series. See `boosting.boosted_model`."""
    if not _use_java_trees(spark):
        return boosting.boosted_model(train, settings=settings)
    samples = _index(train, has_missing=True)
    return _JAVA_UDFS.call(
        spark, "BoostedModel", "binary", samples, _boosting_params_struct(settings)
    )


def forest_forecast(
    spark: SparkSession,
    train: str,
    test: str,
    n_levels: Column,
    n_numeric: int,
    settings: Forest,
) -> Column:
    """Fit a random forest per series and predict `test`. See `forest.forest_forecast`."""
    if not _use_java_trees(spark):
        return forest.forest_forecast(
            train, test, n_levels, n_numeric=n_numeric, settings=settings
        )
    samples = _index(train, test, n_numeric=n_numeric)
    return _JAVA_UDFS.call(
        spark,
        "ForestForecast",
        "array<double>",
        samples,
        _forest_params_struct(settings, n_levels),
    )


def forest_table(
    spark: SparkSession, train: str, n_levels: Column, settings: Forest
) -> Column:
    """Fit a random forest per series and return it as a lookup table. See `forest.forest_table`."""
    if not _use_java_trees(spark):
        return forest.forest_table(train, n_levels, settings=settings)
    samples = _index(train, n_numeric=1)
    return _JAVA_UDFS.call(
        spark,
        "ForestTable",
        PREDICTION_TABLE_SCHEMA,
        samples,
        _forest_params_struct(settings, n_levels),
    )


def _use_java_trees(spark: SparkSession) -> bool:
    return spark.conf.get(JAVA_TREES_CONF, "true").lower() != "false"


@arrow_batch_udf(
    "width int, sales binary, cell_of_row binary, of_cell binary, value binary, asked binary"
)
def _index(
    train: pa.Array,
    test: pa.Array | None = None,
    *,
    n_numeric: int | None = None,
    has_missing: bool = False,
) -> pa.Array:
    """Return each series' slice of the batch's `Sample`, with its sales and test features."""

    def read_rows(list_array: pa.Array) -> Examples:
        return (
            read_examples(list_array)
            if has_missing
            else Examples.of(list_array, n_numeric)
        )

    results = []
    for chunk in chunk_slices(list_lengths(train), _ROWS_PER_CHUNK):
        rows = read_rows(train[chunk])
        cells, cell_of_row = rows.cells()
        sample = Sample.of(
            cells.series, np.bincount(cell_of_row), cells.numeric, cells.level
        )
        width = sample.of_cell.shape[1]
        value_offsets = sample.edges[::width]
        cell_offsets = cells.lengths.cumsum() - cells.lengths
        test_features = np.empty(0)
        test_lengths = 0 * rows.lengths
        if test is not None:
            test_rows = read_rows(test[chunk])
            test_features = np.column_stack([test_rows.numeric, test_rows.level])
            test_lengths = test_rows.lengths
        columns = {
            "width": np.full(len(rows.lengths), width, np.int32),
            "sales": _to_binary_array(rows.sales, "<f8", rows.lengths),
            "cell_of_row": _to_binary_array(
                cell_of_row - cell_offsets[rows.series], "<i4", rows.lengths
            ),
            "of_cell": _to_binary_array(
                sample.of_cell - value_offsets[sample.tree, None], "<i4", cells.lengths
            ),
            "value": _to_binary_array(sample.value, "<f8", np.diff(value_offsets)),
            "asked": _to_binary_array(test_features, "<f8", test_lengths),
        }
        results.append(pa.record_batch(columns).to_struct_array())
    return pa.concat_arrays(results)


def _to_binary_array(rows: np.ndarray, dtype: str, lengths: np.ndarray) -> pa.Array:
    """Split `rows` by `lengths` into a binary column. Unlike a list, this avoids boxing in Java."""
    rows = np.ascontiguousarray(rows, dtype)
    offsets = pa.array(np.append(0, lengths.cumsum()) * rows[:1].nbytes, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(rows)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _boosting_params_struct(settings: BoostingParams) -> Column:
    int_cols = (lit(int(value)) for value in (settings.rounds, settings.max_depth))
    return struct(*int_cols, *map(lit, (float(settings.rate), BASE_SCORE, L2_PENALTY)))


def _forest_params_struct(settings: Forest, n_levels: Column) -> Column:
    int_params = (
        settings.trees,
        settings.max_depth,
        settings.min_split_rows,
        settings.min_leaf_rows,
    )
    literal_cols = map(lit, (*map(int, int_params), bool(settings.all_columns)))
    return struct(
        *literal_cols,
        n_levels,
        _rng_state(settings.seed),
        _rng_state(settings.seed + 1),
    )


def _rng_state(seed: int) -> Column:
    """Return NumPy's PCG64 state and increment for `seed`, encoded as two longs each."""
    initial_state = np.random.PCG64(seed).state["state"]
    words = np.frombuffer(
        initial_state["state"].to_bytes(16) + initial_state["inc"].to_bytes(16), ">i8"
    )
    return lit(words.tolist()).cast("array<bigint>")
