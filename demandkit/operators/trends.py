"""Trend estimation, seasonal decomposition and level shift detection for each series."""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    col,
    expr,
    lag,
    lead,
    regr_slope,
)

from demandkit.functions.batches import map_series
from demandkit.functions.numbers import TOLERANCE, array_sum
from demandkit.operators.series import sku_time_window, collect_ordered

# Up to this series length, enumerating all pairwise slopes in memory is faster than bisection.
PAIR_ENUMERATION_LIMIT = 1500


def decompose(panel: DataFrame, period: int = 52) -> DataFrame:
    """Decompose each series of at least two periods into trend, seasonal component and remainder.

    `period` must be even. The trend is a centred moving average, so it and the remainder are null
    at both ends of the series.
    """
    if period % 2:
        raise ValueError(f"the period must be even, not {period}")
    half_period = period // 2
    window = sku_time_window()
    endpoint_sum = lag("sales", half_period).over(window) + lead(
        "sales", half_period
    ).over(window)
    trend = (
        F.sum("sales").over(window.rowsBetween(1 - half_period, half_period - 1))
        + endpoint_sum / 2
    ) / period
    phase_mean = avg(expr("sales - trend")).over(Window.partitionBy("sku", "phase"))
    offset = f"avg(IF(t < {period}, phase_mean, NULL)) OVER (PARTITION BY sku)"
    return (
        panel.filter(f"n >= {2 * period}")
        .withColumns({"trend": trend, "phase": expr(f"t % {period}")})
        .withColumn("phase_mean", phase_mean)
        .selectExpr(
            "sku", "iso_week", "sales", "trend", f"phase_mean - {offset} AS seasonal"
        )
        .withColumn("remainder", expr("sales - trend - seasonal"))
    )


def trend_slopes(panel: DataFrame) -> DataFrame:
    """Compute each SKU's least-squares slope, Theil-Sen slope and Kendall's tau against time."""
    return_type = "struct<robust_slope double, concordance double>"
    return (
        panel.groupBy("sku", "n")
        .agg(
            avg("sales").alias("mean_sales"),
            regr_slope("sales", "t").alias("slope"),
            collect_ordered("sales").sales.alias("sales"),
        )
        .withColumn("ranks", map_series(rank_trend, return_type, "sales"))
        .select("sku", "n", "mean_sales", "slope", "ranks.*")
    )


def rank_trend(sales: np.ndarray, listing_limit: int = PAIR_ENUMERATION_LIMIT) -> tuple:
    """Return the Theil-Sen slope (median pairwise slope) and Kendall's tau-a against time.

    Above `listing_limit` rows, the median is found by bisection instead of enumerating pairs: those
    with a slope below s are the inversions of sales - s * t, which can be counted by merging.
    """
    size = len(sales)
    if size < 2:
        return None, None
    n_pairs = size * (size - 1) // 2
    median_ranks = list({(n_pairs - 1) // 2, n_pairs // 2})
    if size <= listing_limit:
        slopes = np.sort(
            _circular_differences(sales, n_pairs)
            / _circular_differences(np.arange(size, dtype=float), n_pairs)
        )
        kendall_s = n_pairs - slopes.searchsorted(0, "right") - slopes.searchsorted(0)
        return slopes[median_ranks].mean() + 0.0, kendall_s / n_pairs

    def find_slope_at_rank(rank: int) -> float:
        low = np.diff(sales).min()
        high = np.diff(sales).max()
        for _ in range(80):
            mid = low / 2 + high / 2
            is_too_high = _count_inversions(sales - mid * np.arange(size)) > rank
            low, high = (low, mid) if is_too_high else (mid, high)
        return low

    median = np.mean([find_slope_at_rank(rank) for rank in median_ranks])
    return median, (_count_inversions(-sales) - _count_inversions(sales)) / n_pairs


def _circular_differences(values: np.ndarray, n_pairs: int) -> np.ndarray:
    """Return differences at circular lags 1, 2, ..., covering each pair of rows exactly once."""
    rotations = sliding_window_view(np.append(values, values), len(values))
    return (rotations[1 : len(values) // 2 + 1] - values).ravel()[:n_pairs]


def _count_inversions(values: np.ndarray) -> int:
    """Count pairs whose later value is lower, comparing block halves as in bottom-up merge sort."""
    size, count = len(values), 0
    rank = np.unique(values, return_inverse=True)[1]
    position = np.arange(size)
    for bit in range((size - 1).bit_length()):
        block = position >> (bit + 1)
        is_right_half = (position >> bit) % 2 == 1
        keys = block * size + rank
        left_keys = np.sort(keys[~is_right_half])
        block_ends = (block[is_right_half] + 1) << bit
        count += (
            block_ends - left_keys.searchsorted(keys[is_right_half], "right")
        ).sum()
    return count


def segment_by_level(
    panel: DataFrame, min_weeks: int = 13, penalty: float = 3
) -> DataFrame:
    """Split each series at change points in its mean, using binary segmentation.

    A split must leave `min_weeks` on both sides and reduce the squared error by more than
    `penalty` * ln(n) times the series' variance. Returns one row per segment.
    """
    boundaries = map_series(
        _segment_edges,
        "array<int>",
        "weeks.sales",
        min_weeks=min_weeks,
        penalty=penalty,
    )
    return (
        panel.groupBy("sku")
        .agg(collect_ordered("iso_week", "sales").alias("weeks"))
        .withColumn("edges", boundaries)
        .selectExpr("*", "explode(sequence(1, size(edges) - 1)) AS segment_no")
        .selectExpr("*", "edges[segment_no] - edges[segment_no - 1] AS n_weeks")
        .selectExpr("*", "slice(weeks, edges[segment_no - 1] + 1, n_weeks) AS segment")
        .select(
            "sku",
            "segment_no",
            array_min("segment.iso_week").alias("start_week"),
            array_max("segment.iso_week").alias("end_week"),
            "n_weeks",
            (array_sum(col("segment.sales")) / col("n_weeks")).alias("mean_sales"),
        )
    )


def _segment_edges(sales: np.ndarray, min_weeks: int, penalty: float) -> list[int]:
    min_gain = penalty * math.log(len(sales)) * sales.var() + 1e-6
    boundaries = [0, len(sales)]
    pending = [(0, len(sales))]
    while pending:
        start, stop = pending.pop()
        size = stop - start
        if size < 2 * min_weeks:
            continue
        left_sizes = np.arange(min_weeks, size - min_weeks + 1)
        cusum = np.cumsum(sales[start:stop] - sales[start:stop].mean())[left_sizes - 1]
        gains = cusum**2 * size / (left_sizes * (size - left_sizes))
        best_idx = np.argmax(gains >= gains.max() * (1 - TOLERANCE))
        if gains[best_idx] > min_gain:
            change_point = start + int(left_sizes[best_idx])
            boundaries.append(change_point)
            pending += [(start, change_point), (change_point, stop)]
    return sorted(boundaries)
