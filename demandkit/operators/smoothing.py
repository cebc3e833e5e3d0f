"""Exponential smoothing of each series, and the forecasts and stock levels derived from it."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    expr,
    inline,
    lead,
    struct,
)

from demandkit.functions.batches import arrow_batch_udf, list_lengths
from demandkit.functions.numbers import error_metrics, non_negative
from demandkit.operators.series import sku_time_window, collect_ordered, pack_sales

SPANS = (2, 4, 8, 13)
HORIZONS = (1, 4, 13)

# Within a block of rows, weights differ by at most this many orders of magnitude.
_BLOCK_DIGITS = 100


def decay_factor(span: float) -> float:
    """Return the per-row decay factor of the EWMA weights for `span`."""
    if span < 1:
        raise ValueError(f"a span must be at least 1, not {span}")
    return 1 - 2 / (span + 1)


def with_ewma(panel: DataFrame, spans: Sequence[int] = SPANS) -> DataFrame:
    """Add ewma_<span>: the SKU's running mean sales, weighting row t - i by decay_factor(span)^i."""
    return with_ewma_columns(
        panel, {f"ewma_{span}": (col("sales"), span) for span in spans}
    )


def with_ewma_columns(
    panel: DataFrame, columns: dict[str, tuple[Column, float]]
) -> DataFrame:
    """Add an EWMA column for each (value, span). Nulls have no weight but still advance the decay.

    The mean is a ratio of two running sums over the full history. To avoid overflow and underflow,
    weights are relative to the end of a block of a few hundred rows, and each block carries over
    the decayed final sums of all earlier blocks. The result is clamped to the running min and max,
    so rounding errors never take it out of range.
    """
    panel = panel.withColumns({name: value for name, (value, _) in columns.items()})
    decays = {
        name: decay_factor(span) for name, (_, span) in columns.items() if span != 1
    }
    if not decays:
        return panel
    block_size = max(1, math.floor(_BLOCK_DIGITS / -math.log10(min(decays.values()))))
    block_window = "OVER (PARTITION BY sku, block ORDER BY t ROWS UNBOUNDED PRECEDING)"
    running_window = (
        "OVER (PARTITION BY sku ORDER BY block, t ROWS UNBOUNDED PRECEDING)"
    )

    def block_sums(name: str) -> Column:
        decay = decays[name]
        weight = f"{1 - decay!r}D * exp(({block_size - 1} - t % {block_size}) * {math.log(decay)!r}D)"
        return expr(
            f"""struct(sum(coalesce({weight} * {name}, 0)) {block_window} AS total,
                       sum(IF({name} IS NULL, 0, {weight})) {block_window} AS weight)"""
        )

    def running_bounds(name: str) -> Column:
        return expr(
            f"struct(min({name}) {running_window} AS lowest, max({name}) {running_window} AS highest)"
        )

    # collect_list and aggregate are interpreted rather than code-generated. So all columns share
    # one list, and the second block, which has only one preceding block, skips the aggregate call.
    all_sums = ", ".join(f"{name}_sums" for name in decays)
    block_totals = f"collect_list(IF(t % {block_size} = {block_size - 1}, struct({all_sums}), NULL)) {running_window}"
    history_cols = {f"{name}_past": running_bounds(name) for name in decays} | {
        "block_closings": expr(block_totals)
    }

    def weighted_mean(name: str) -> Column:
        block_decay = f"{decays[name] ** block_size!r}D"
        total, weight = (
            f"""{field} + CASE block WHEN 0 THEN 0
                    WHEN 1 THEN coalesce((0 + get(block_closings, 0).{field}) * {block_decay}, 0)
                    ELSE aggregate(slice(block_closings, 1, block), 0D,
                                   (carried, ended) -> (carried + ended.{field}) * {block_decay}) END"""
            for field in (f"{name}_sums.total", f"{name}_sums.weight")
        )
        # If all weights underflow to 0 after a very long run of nulls, the result is the running min.
        ratio = f"try_divide({total}, {weight})"
        return expr(
            f"least(greatest({ratio}, {name}_past.lowest), {name}_past.highest)"
        )

    return (
        panel.withColumn("block", expr(f"int(t DIV {block_size})"))
        .withColumns({f"{name}_sums": block_sums(name) for name in decays})
        .withColumns(history_cols)
        .withColumns({name: weighted_mean(name) for name in decays})
        .select(panel.columns)
    )


def backtest_spans(
    panel: DataFrame, spans: Sequence[int] = SPANS, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Return error metrics per SKU, span and horizon, using each row's EWMA as the forecast."""
    lead_cols = {
        f"ahead_{h}": lead("sales", h).over(sku_time_window()) for h in horizons
    }
    metric_structs = [
        struct(
            expr(f"{span} AS span"),
            expr(f"{horizon} AS horizon"),
            expr(f"n - {horizon} AS origins"),
            *error_metrics(non_negative(col(f"ewma_{span}")), col(f"ahead_{horizon}")),
        )
        for span in spans
        for horizon in horizons
    ]
    return (
        with_ewma(panel.withColumns(lead_cols), spans)
        .groupBy("sku", "n")
        .agg(array(*metric_structs).alias("trials"))
        .select("sku", inline("trials"))
        .filter("origins > 0")
    )


def select_best_spans(panel: DataFrame, longest: float = 52) -> DataFrame:
    """Return the span with the lowest one-step RMSE, and its forecast, for each SKU with 3+ rows."""
    return (
        pack_sales(panel.filter("n >= 3"))
        .select("sku", _best_span("sales", longest=longest).alias("fit"))
        .selectExpr(
            "sku", "fit.span", "fit.rmse", "greatest(fit.level, 0) AS next_forecast"
        )
    )


@arrow_batch_udf("struct<span double, rmse double, level double>")
def _best_span(sales: pa.Array, *, longest: float) -> pa.Array:
    """Grid-search spans 2% apart. The error is smooth in log(span), so this is within 0.1% of optimal."""
    spans = np.geomspace(1, longest, 2 + int(math.log(longest) / 0.02))
    values = sales.flatten().to_numpy()
    lengths = list_lengths(sales)
    offsets = lengths.cumsum() - lengths
    fits = np.empty((3, len(lengths)))
    # Sort by descending length, so that the series still active at any step form a prefix.
    for indices in np.array_split(np.argsort(-lengths), math.ceil(len(lengths) / 100)):
        level = values[offsets[indices], None].repeat(len(spans), axis=1)
        sse, weight = np.zeros_like(level), 1.0
        for t in range(1, lengths[indices[0]]):
            n_active = np.count_nonzero(lengths[indices] > t)
            error = values[offsets[indices[:n_active]] + t, None] - level[:n_active]
            weight = 1 + weight * (1 - 2 / (spans + 1))
            sse[:n_active] += error * error
            level[:n_active] += error / weight
        best_idx = sse.argmin(axis=1)
        rmse = np.sqrt(sse.min(axis=1) / (lengths[indices] - 1))
        fits[:, indices] = (
            spans[best_idx],
            rmse,
            level[np.arange(len(indices)), best_idx],
        )
    return pa.StructArray.from_arrays(list(fits), ["span", "rmse", "level"])


def croston_forecasts(panel: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Forecast with Croston's method, smoothing demand size and inter-demand interval separately.

    Returns one row per SKU with any positive sales. The weekly forecast is size divided by interval.
    """

    def update_state(state: Column, demand: Column) -> Column:
        def smooth(previous: Column, observed: Column) -> Column:
            return coalesce(previous + alpha * (observed - previous), observed)

        return struct(
            smooth(state.size, demand.sales).alias("size"),
            smooth(state.interval, demand.t - state.t).alias("interval"),
            demand.t.alias("t"),
        )

    initial_state = expr(
        "struct(double(NULL) AS size, double(NULL) AS interval, -1 AS t)"
    )
    return (
        panel.filter("sales > 0")
        .groupBy("sku", "n")
        .agg(collect_ordered("sales").alias("demands"))
        .withColumn("state", aggregate("demands", initial_state, update_state))
        .selectExpr(
            "sku",
            "size(demands) AS demand_weeks",
            "state.size AS demand_size",
            "state.interval AS demand_interval",
            "try_divide(state.size, state.interval) AS forecast",
            "n - 1 - state.t AS idle_weeks",
        )
    )
