"""Outlier detection and capping, using per-season box plots and standard deviation limits."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    expr,
    sort_array,
    stddev_samp,
    struct,
)

from demandkit.functions.batches import map_series
from demandkit.functions.numbers import TOLERANCE, clamp, sorted_quantile
from demandkit.operators.series import pack_sales, full_series_window

CAPS = {"capped_3sd": 3, "capped_2sd": 2}
# Tukey fences lie this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = 1.5


def with_capped_sales(
    panel: DataFrame, deviations: Mapping[str, float] = CAPS, measured_on: str = "true"
) -> DataFrame:
    """Add a column per `deviations` entry: sales capped at mean +/- that many standard deviations.

    The mean and sample standard deviation are computed once per SKU, from the rows that satisfy
    `measured_on`. With fewer than two such rows nothing is capped.
    """
    measured_sales = f"IF({measured_on}, sales, NULL)"
    aggregates = {"mean": avg, "deviation": stddev_samp, "lowest": F.min}
    # Floating-point error can make the mean of identical values differ slightly from them.
    centre = expr("IF(deviation > 0, mean, lowest)")
    capped_cols = {
        name: clamp(col("sales"), centre, n_sigma * col("deviation"))
        for name, n_sigma in deviations.items()
    }
    return (
        panel.selectExpr("*", f"{measured_sales} AS measured")
        .withColumns(
            {
                name: agg("measured").over(full_series_window())
                for name, agg in aggregates.items()
            }
        )
        .withColumns(capped_cols)
        .drop("measured", *aggregates)
    )


def season_boxes(panel: DataFrame) -> DataFrame:
    """Compute exact box plot statistics per SKU and non-null season."""
    return _compute_boxplot_stats(panel).selectExpr(
        "sku",
        "season",
        "size(points) AS n_rows",
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        "size(points) - size(inside) AS n_fliers",
    )


def find_season_outliers(panel: DataFrame) -> DataFrame:
    """Return rows outside their SKU and season's fences, with the side and that side's whisker."""
    return (
        _compute_boxplot_stats(panel, "iso_week", "promo_flag")
        .selectExpr(
            "*", "inline(filter(points, p -> p.sales NOT BETWEEN low AND high))"
        )
        .selectExpr(
            "sku",
            "iso_week",
            "season",
            "sales",
            "promo_flag",
            "IF(sales > high, 'high', 'low') AS side",
            "IF(sales > high, whisker_high, whisker_low) AS whisker",
        )
    )


def _compute_boxplot_stats(panel: DataFrame, *extra_cols: str) -> DataFrame:
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    sorted_sales = col("ascending")
    return (
        panel.filter("season IS NOT NULL")
        .groupBy("sku", "season")
        .agg(sort_array(collect_list(struct("sales", *extra_cols))).alias("points"))
        .withColumn("ascending", col("points.sales"))
        .withColumns(
            {name: sorted_quantile(sorted_sales, q) for name, q in quartiles.items()}
        )
        .selectExpr(
            "*",
            f"q1 - {IQR_MULTIPLIER} * (q3 - q1) - {TOLERANCE} AS low",
            f"q3 + {IQR_MULTIPLIER} * (q3 - q1) + {TOLERANCE} AS high",
        )
        .selectExpr("*", "filter(ascending, x -> x >= low AND x <= high) AS inside")
        .selectExpr(
            "*",
            "least(array_min(inside), q1) AS whisker_low",
            "greatest(array_max(inside), q3) AS whisker_high",
        )
    )


def sigma_clipped_limits(panel: DataFrame, deviations: float = 3) -> DataFrame:
    """Compute each SKU's mean and standard deviation after sigma clipping to convergence.

    One large spike inflates the standard deviation enough to mask smaller ones, so outliers are
    removed iteratively. capped_total is the SKU's total sales after capping at the final limits.
    """
    result_schema = "struct<rounds int, removed int, clean_mean double, clean_sd double, capped_total double>"
    limits = map_series(
        _clip_until_stable, result_schema, "sales", deviations=deviations
    )
    return pack_sales(panel).withColumn("limits", limits).select("sku", "n", "limits.*")


def _clip_until_stable(sales: np.ndarray, deviations: float) -> tuple:
    inliers, iterations = sales, 0
    while True:
        mean = inliers.mean()
        std = inliers.std(ddof=1) if len(inliers) > 1 else 0.0
        threshold = deviations * std
        is_outlier = np.abs(inliers - mean) > threshold + 1e-6
        if not is_outlier.any():
            capped_total = sales.clip(mean - threshold, mean + threshold).sum()
            return iterations, len(sales) - len(inliers), mean, std, capped_total
        inliers = inliers[~is_outlier]
        iterations = iterations + 1
