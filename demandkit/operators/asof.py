"""As-of join: match each row to the latest preceding row of another table with the same key.

Both tables are unioned and sorted by time, and the last match is forward-filled, which takes one
shuffle and avoids a pairwise join. Skewed keys that are too large for one task are range-partitioned
into time slices at sampled boundaries, and each slice is seeded with the last match from the
preceding slices. A forward join uses the same algorithm with the time order reversed.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    bitwise_not,
    broadcast,
    call_function,
    col,
    collect_list,
    expr,
    get,
    last,
    lit,
    log2,
    max_by,
    sequence,
    size,
    sort_array,
    struct,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DataType, IntegralType, NumericType

from demandkit.session import task_count
from demandkit.sources.folders import materialize

# Skewed keys are split into slices of about a quarter of a task's rows, sampling 8 rows per slice.
_SLICES_PER_TASK, _DRAWS_PER_SLICE = 4, 8


def asof_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    time_col: str,
    tie_break_col: str,
    tolerance: timedelta | float | None = None,
    strict: bool = False,
    forward: bool = False,
) -> DataFrame:
    """Add a `match` struct to each row of `left` with its matching `right` row, or null if none.

    The match is the latest row with the same join keys `on` that is at or before the left row
    (strictly before if `strict`) and within `tolerance` of it. Both tables must have `time_col`.
    Ties go to the lowest value of the integer column `tie_break_col`. Null keys and times never
    match.

    With `forward`, the match is the earliest row at or after the left row (strictly after if
    `strict`) and within `tolerance` of it.
    """

    def to_sort_time(time_value: Column) -> Column:
        return (
            _reverse_time_order(time_value.cast(time_type), time_type)
            if forward
            else time_value
        )

    def to_events(
        df: DataFrame, struct_name: str, sorts_last: bool, rank: Column
    ) -> DataFrame:
        sort_key = struct(
            to_sort_time(col(time_col)).alias("time"),
            lit(sorts_last).alias("side"),
            rank,
        )
        return df.select(struct(*on), sort_key, struct("*")).toDF(
            "key", "place", struct_name
        )

    time_type = left.select(time_col).union(right.select(time_col)).schema[0].dataType
    # Rank left rows by hash so that even rows with the same time can be split across slices.
    left_events = to_events(left, "row", not strict, xxhash64("*").alias("rank"))
    tie_break_desc = bitwise_not(col(tie_break_col).cast("long")).alias("rank")
    right_events = to_events(
        right.dropna(subset=[*on, time_col]), "match", strict, tie_break_desc
    )
    all_events = left_events.unionByName(right_events, allowMissingColumns=True)
    n_tasks = task_count(all_events)
    boundaries = broadcast(
        materialize(_compute_slice_boundaries(all_events, n_tasks * _SLICES_PER_TASK))
    )
    seed_matches = _forward_fill_matches(
        _assign_slices(right_events, boundaries).filter("cuts IS NOT NULL")
    )
    slice_window = Window.partitionBy("key", "slice").orderBy(
        "place.time", "place.side", "place.rank"
    )
    latest_match = last("match", True).over(
        slice_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    match = col("match")
    if tolerance is not None:
        match = when(
            col("place.time") - to_sort_time(match[time_col]) <= lit(tolerance), match
        )
    return (
        _assign_slices(all_events, boundaries)
        .drop("cuts")
        .unionByName(seed_matches, allowMissingColumns=True)
        .repartition(n_tasks, "key", "slice")
        .withColumn("match", latest_match)
        .filter("row IS NOT NULL")
        .select("row.*", match.alias("match"))
    )


def _reverse_time_order(time_value: Column, time_type: DataType) -> Column:
    """Reverse the sort order of a numeric, date or timestamp column while preserving distances."""
    if isinstance(time_type, IntegralType):
        return bitwise_not(time_value)
    if isinstance(time_type, NumericType):
        return -time_value
    if time_type.typeName() == "timestamp":
        return -unix_micros(time_value) * lit(timedelta(microseconds=1))
    return lit("1970-01-01").cast(time_type) - time_value


def _compute_slice_boundaries(events: DataFrame, n_slices: int) -> DataFrame:
    """Return (key, cuts) for keys larger than one slice, with at most `n_slices` cuts in total."""
    sort_keys = events.select("key", "place")
    sample = sort_keys.orderBy(xxhash64("key", "place")).limit(
        n_slices * _DRAWS_PER_SLICE
    )
    sorted_sample = sort_array(collect_list("place"))
    boundaries = F.filter(sorted_sample, lambda _, i: (i + 1) % _DRAWS_PER_SLICE == 0)
    return sample.groupBy("key").agg(boundaries.alias("cuts")).filter("size(cuts) > 0")


def _assign_slices(events: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Add `slice`, the number of the key's boundaries at or before each event, by binary search."""

    def search_step(index: Column, bit: Column) -> Column:
        candidate = index + call_function("shiftleft", lit(1), bit)
        return when(get("cuts", candidate - 1) <= col("place"), candidate).otherwise(
            index
        )

    bits = sequence(log2(array_size("cuts") + 0.5).cast("int"), lit(0))
    slice_index = zeroifnull(aggregate(bits, lit(0), search_step))
    return events.join(boundaries, "key", "left").withColumn("slice", slice_index)


def _forward_fill_matches(right_events: DataFrame) -> DataFrame:
    """Copy each slice's last match to later slices, up to and including the next with a match."""
    last_matches = right_events.groupBy(
        "key", "slice", size("cuts").alias("last_slice")
    ).agg(F.max("place").alias("place"), max_by("match", "place").alias("match"))
    end_slice = expr(
        "coalesce(lead(slice) OVER (PARTITION BY key ORDER BY slice), last_slice)"
    )
    return (
        last_matches.withColumn("reach", end_slice)
        .filter("slice < reach")
        .selectExpr(
            "key", "place", "match", "explode(sequence(slice + 1, reach)) AS slice"
        )
    )
