"""Hierarchical reconciliation: minimally adjust product and group forecasts so they are coherent.

The adjustment minimises the squared changes, each divided by its row's number of products, subject
to non-negative forecasts. At the optimum every group has one correction, and a product's forecast
is its base minus its groups' corrections, clipped at zero. So only the corrections are solved for,
from sums per cell (a combination of groups). Product rows stay on the executors.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, stack, struct

from demandkit.operators.smoothing import croston_forecasts, decay_factor
from demandkit.session import cached
from demandkit.sources.folders import materialize

# Cells should be categories, not products. Above this limit, fail rather than collect to the driver.
MAX_CELLS = 1_000_000
_MAX_PASSES, _BOLD_PASSES = 200, 8


def reconcile_forecasts(
    panel: DataFrame, groups: DataFrame, levels: Sequence[str], span: int = 13
) -> DataFrame:
    """Return (level, member, n_products, base_forecast, reconciled) for products, groups and total.

    `groups` has one row per sku and a string column for each of `levels`. Nulls and missing rows
    form their own group. Base forecasts are Croston's for products and smoothed totals for groups.
    """
    decay = decay_factor(span)
    weighted_sum = expr(
        f"sum(pow({decay!r}D, n - 1 - t) * {1 - decay!r}D * sales) AS weighted"
    )
    with cached(panel):
        products = materialize(
            croston_forecasts(panel)
            .join(panel.groupBy("sku", "n").agg(weighted_sum), "sku")
            .join(groups, "sku", "left")
            .select("sku", "n", "weighted", "forecast", struct(*levels).alias("cell"))
        )
    members = [(level, col("cell")[level]) for level in levels] + [("total", lit(None))]
    stack_args = (
        arg for level, member in members for arg in (lit(level), member.cast("string"))
    )
    membership = stack(lit(len(members)), *stack_args).alias("level", "member")

    def aggregate_by_group(df: DataFrame) -> DataFrame:
        return (
            df.select("*", membership)
            .groupBy("level", "member")
            .agg(
                expr("count(*) AS n_products"),
                expr(
                    f"greatest(sum(weighted) / (1 - pow({decay!r}D, max(n))), 0) AS base_forecast"
                ),
                expr("sum(reconciled) AS reconciled"),
            )
        )

    cells = products.select("cell").distinct().limit(MAX_CELLS + 1).toArrow()
    if len(cells) > MAX_CELLS:
        raise ValueError(
            f"{list(levels)} form over {MAX_CELLS} combinations; expected categories"
        )
    group_forecasts = aggregate_by_group(
        products.withColumn("reconciled", col("forecast"))
    ).collect()
    reconciled = _solve_reconciliation(products, cells, group_forecasts, levels)
    return reconciled.selectExpr(
        "'product' AS level",
        "sku AS member",
        "1L AS n_products",
        "forecast AS base_forecast",
        "reconciled",
    ).union(aggregate_by_group(reconciled))


def _solve_reconciliation(
    products: DataFrame, cells: pa.Table, group_forecasts: list, levels: Sequence[str]
) -> DataFrame:
    """Add `reconciled`. Each pass finds the active set: the products with a positive forecast.

    One damped step per pass always converges. The first passes take many steps on the same active
    set, which amounts to Newton's method and is usually enough to converge.
    """
    group_to_idx = {
        (group.level, group.member): i for i, group in enumerate(group_forecasts)
    }
    memberships = (cell | {"total": None} for cell in cells["cell"].to_pylist())
    group_keys = (key for membership in memberships for key in membership.items())
    group_indices = np.array([group_to_idx[key] for key in group_keys], int).reshape(
        -1, len(levels) + 1
    )
    sizes = np.array([group.n_products for group in group_forecasts])
    targets = np.array([group.base_forecast for group in group_forecasts])
    corrections, cells = np.zeros(len(group_forecasts)), cells.append_column(
        "at", [np.arange(len(cells))]
    )

    def compute_residuals() -> np.ndarray:
        cell_sums = positive_sums - n_positive * corrections[group_indices].sum(1)
        group_sums = np.bincount(
            group_indices.ravel(),
            cell_sums.repeat(group_indices.shape[1]),
            len(group_forecasts),
        )
        return (group_sums - targets) / sizes - corrections

    for iteration in range(_MAX_PASSES):
        shifts = cells.append_column("shift", [corrections[group_indices].sum(1)])
        reconciled = products.join(
            broadcast(products.sparkSession.createDataFrame(shifts)), "cell"
        ).withColumn("reconciled", expr("greatest(forecast - shift, 0)"))
        active_totals = (
            reconciled.filter("reconciled > 0")
            .groupBy("at")
            .agg(F.count("*"), F.sum("forecast"))
        )
        n_positive, positive_sums = np.zeros((2, len(cells)))
        for cell_idx, count, total in active_totals.collect():
            n_positive[cell_idx], positive_sums[cell_idx] = count, total
        scale = 1 + (targets / sizes + np.abs(corrections)).max(initial=0)
        # The comparison is negated so that NaNs from overflowed sums also end the loop.
        if not np.abs(compute_residuals()).max(initial=0) > 1e-12 * scale:
            return reconciled
        for _ in range(100 if iteration < _BOLD_PASSES else 1):
            corrections += compute_residuals() * 2 / (len(levels) + 3)
    raise ArithmeticError(f"the forecasts did not add up after {_MAX_PASSES} passes")
