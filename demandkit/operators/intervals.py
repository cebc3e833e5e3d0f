"""Point-in-interval and interval-overlap range joins, implemented as equi-joins on bins.

Spark would run the plain condition `start <= point < end` as a nested loop join. Instead, values
are binned at several widths. Each interval uses the finest width at which it spans few bins, and
each point is replicated to its bin at every width. An interval of any length therefore explodes to
a bounded number of rows and matches each of its points once. The only false candidates are the few
points near its bounds.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    shiftright,
    struct,
    try_subtract,
    when,
)

from demandkit.sources.folders import materialize

# Each bin width is 2**_STEP_BITS times the previous one.
_STEP_BITS = 5
_MAX_BINS = 1 << _STEP_BITS + 2
# When both sides are shuffled, an extra bin costs far more than filtering out a false candidate.
_MAX_SHUFFLED_BINS = 4
_BIN_SHIFTS = range(0, 64, _STEP_BITS)


def interval_join(
    intervals: DataFrame,
    points: DataFrame,
    start: str,
    end: str,
    point: str,
    on: Sequence[str] = (),
) -> DataFrame:
    """Join intervals to points where `start` <= `point` < `end` and the join keys `on` match.

    The three columns hold integers, such as weeks, days or microseconds. A null `end` makes the
    interval open-ended. Empty intervals, and rows with any other null among these columns, match
    nothing. A hint on `points`, such as broadcast, applies to the join.
    """
    return _binned_range_join(
        _drop_empty_intervals(intervals, start, end), points, start, end, point, on
    )


def overlap_join(
    left: DataFrame, right: DataFrame, start: str, end: str, on: Sequence[str] = ()
) -> DataFrame:
    """Join left and right intervals that overlap and match on the join keys `on`.

    Both sides have the columns `start` and `end`, interpreted as in `interval_join`, so adjacent
    intervals don't overlap. Adds `match` (the right row as a struct), shared_start and shared_end
    (null if both intervals are open-ended). These replace left columns of the same names.

    When two intervals overlap, one starts inside the other; ties count as the right starting inside
    the left. Two joins on start points therefore find each pair once, with no need to deduplicate.

    Neither side is ever broadcast. Spark would estimate its size from the compressed files, which
    don't reflect the memory needed once it is exploded into bins.
    """
    keys = {f"key_{i}": col(name) for i, name in enumerate(on)}

    def materialize_side(df: DataFrame, side: str) -> DataFrame:
        columns = keys | {f"{side}_start": col(start), f"{side}_end": col(end)}
        aliased = (column.alias(name) for name, column in columns.items())
        return materialize(
            _drop_empty_intervals(df, start, end).select(
                struct("*").alias(side), *aliased
            )
        )

    def join_start_points(outer: str, inner: str) -> DataFrame:
        bounds = f"{outer}_start", f"{outer}_end"
        # Collect one row per bin width in use, so points aren't shuffled to bins of unused widths.
        used_shifts = (
            sides[outer]
            .select(_compute_bin_range(*bounds, _MAX_SHUFFLED_BINS)[0])
            .distinct()
            .collect()
        )
        shifts = sorted(shift for (shift,) in used_shifts) or [0]
        points = sides[inner].hint("merge")
        point = f"{inner}_start"
        return _binned_range_join(
            sides[outer], points, *bounds, point, list(keys), shifts, _MAX_SHUFFLED_BINS
        )

    sides = {
        "own": materialize_side(left, "own"),
        "match": materialize_side(right, "match"),
    }
    left_starts_later = join_start_points("match", "own").filter(
        "own_start > match_start"
    )
    added_cols = {
        "match": col("match"),
        "shared_start": greatest("own_start", "match_start"),
        "shared_end": least("own_end", "match_end"),
    }
    left_cols = {
        name: col("own")[name]
        for name in left.columns
        if name.lower() not in added_cols
    }
    pairs = join_start_points("own", "match").unionByName(left_starts_later)
    return pairs.select(
        *(column.alias(name) for name, column in (left_cols | added_cols).items())
    )


def _binned_range_join(
    intervals: DataFrame,
    points: DataFrame,
    start: str,
    end: str,
    point: str,
    on: Sequence[str],
    shifts: Sequence[int] = _BIN_SHIFTS,
    max_bins: int = _MAX_BINS,
) -> DataFrame:
    point_value = col(point).cast("long")
    binned_intervals = intervals.withColumn(
        "_bins", _compute_bin_range(start, end, max_bins)
    ).selectExpr(
        "*", "_bins[0] AS _shift", "explode(sequence(_bins[1], _bins[2])) AS _bin"
    )
    point_bins = (
        struct(lit(shift).alias("_shift"), shiftright(point_value, shift).alias("_bin"))
        for shift in shifts
    )
    binned_points = points.select("*", inline(array(*point_bins)))
    joined = binned_intervals.join(binned_points, [*on, "_shift", "_bin"])
    return joined.filter(point_value.between(*_inclusive_bounds(start, end))).drop(
        "_bins", "_shift", "_bin"
    )


def _drop_empty_intervals(intervals: DataFrame, start: str, end: str) -> DataFrame:
    return intervals.filter(
        isnotnull(start) & coalesce(col(start) < col(end), lit(True))
    )


def _inclusive_bounds(start: str, end: str) -> tuple[Column, Column]:
    last = coalesce(try_subtract(col(end).cast("long"), lit(1)), lit(2**63 - 1))
    return col(start).cast("long"), last


def _compute_bin_range(start: str, end: str, max_bins: int) -> Column:
    """Return an interval's [shift, first bin, last bin], where the bin width is 2**shift."""

    def bin_range_if_fits(shift: int) -> Column:
        low, high = (
            shiftright(bound, shift) for bound in _inclusive_bounds(start, end)
        )
        bins = array(lit(shift), low, high)
        fits = try_subtract(high, low) < max_bins
        return bins if shift == _BIN_SHIFTS[-1] else when(fits, bins)

    return coalesce(*map(bin_range_if_fits, _BIN_SHIFTS))
