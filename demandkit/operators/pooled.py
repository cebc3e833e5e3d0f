"""Pooled models trained on all SKUs, so that short and new series borrow strength from the rest.

SKUs are made comparable by modelling log sales with features from each SKU's own recent history.
History features use only earlier rows, so forecasts are one step ahead.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    expm1,
    greatest,
    lag,
    least,
    lit,
    when,
)

from demandkit.functions.numbers import (
    TOLERANCE,
    finalize_prediction,
    finite_or_null,
    non_negative,
)
from demandkit.operators.series import sku_time_window, full_series_window
from demandkit.operators.smoothing import with_ewma_columns

_REGRESSORS = {
    "x_constant": "1",
    "x_previous": "previous",
    "x_recent": "recent",
    "x_selling": "selling",
    "x_level": "selling * level",
    "x_level_if_sold": "sign(previous) * level",
    "x_promoted": "selling * promoted",
    "x_own_lift": "selling * promoted * lift",
    "x_after_promo": "selling * was_promoted",
    "x_last_year": "selling * last_year",
    "x_launch": "int(t = 0)",
}

# Expressions that define the prediction interval regimes, coarse to fine, with their cardinalities.
_REGIMES = {
    "int(previous > 0)": 2,
    "width_bucket(selling, 0.1, 0.9, 3)": 5,
    "promoted": 2,
    "width_bucket(spread, 0.1, 0.4, 4)": 6,
}
# Each regime shrinks towards its parent, which acts as a prior worth this many rows.
_SHRINKAGE_PRIOR_ROWS = 20
# Residual histogram bins, in multiples of the SKU's spread. The first is for weeks without sales.
_RESIDUAL_GRID = np.append(-np.inf, np.linspace(-20, 20, 801))
# Cap on log sales, to avoid overflow when converting back to sales.
_LOG_LIMIT = 690


def pooled_forecasts(panel: DataFrame, holdout_weeks: int = 13) -> DataFrame:
    """Fit one regression on all rows before the last `holdout_weeks`, and predict those weeks."""
    features = _with_history_features(panel).selectExpr(
        "sku",
        "iso_week",
        "sales",
        "promo_flag",
        "naive",
        "y",
        f"n - t <= {holdout_weeks} AS held_out",
        *(
            f"double(coalesce({expr}, 0)) AS {name}"
            for name, expr in _REGRESSORS.items()
        ),
    )
    weights = _fit_ridge(features.filter("NOT held_out"), list(_REGRESSORS), "y")
    terms = " + ".join(f"{weight!r}D * {name}" for name, weight in weights.items())
    log_prediction = F.expr(f"least({terms}, {_LOG_LIMIT})")
    return features.filter("held_out").select(
        "sku",
        "iso_week",
        "sales",
        "promo_flag",
        "naive",
        finalize_prediction(expm1(log_prediction)).alias("predicted"),
    )


def _fit_ridge(df: DataFrame, regressors: list[str], target: str) -> dict[str, float]:
    """Fit ridge weights from a Gram matrix built in one aggregation; all 0 if `df` is empty."""
    columns = [*regressors, target]
    row_idx, col_idx = np.triu_indices(len(columns))
    sum_exprs = (
        f"coalesce(sum({columns[i]} * {columns[j]}), 0)"
        for i, j in zip(row_idx, col_idx)
    )
    gram = np.zeros((len(columns), len(columns)))
    gram[row_idx, col_idx] = gram[col_idx, row_idx] = df.selectExpr(*sum_exprs).first()
    weights = np.linalg.solve(gram[:-1, :-1] + np.eye(len(regressors)), gram[:-1, -1])
    return dict(zip(regressors, weights.tolist()))


def quantile_forecasts(
    split_panel: DataFrame, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Forecast quantiles p<percentile> for the non-training rows of a `with_split` panel.

    The distribution of residuals from `_with_expected_sales`, scaled by each SKU's spread, is
    learned from all SKUs' training rows, grouped into regimes by sales frequency, promotion and
    noise. That forecast is blended with the SKU's own training quantiles, with weights based on
    their pinball losses on the SKU's training rows.
    """
    levels = [percentile / 100 for percentile in percentiles]
    regime = "0"
    for expr, cardinality in _REGIMES.items():
        regime = f"({regime}) * {cardinality} + {expr}"
    features = _with_expected_sales(_with_history_features(split_panel))
    features = features.withColumn("regime", F.expr(regime).cast("int"))
    bin_width = _RESIDUAL_GRID[2] - _RESIDUAL_GRID[1]
    last_bin = len(_RESIDUAL_GRID) - 1
    nearest_bin = (
        f"1 + round(((y - expected) / spread - {_RESIDUAL_GRID[1]}) / {bin_width})"
    )
    bin_index = f"least(greatest({nearest_bin}, 1), {last_bin})"
    training = features.filter("is_train AND t > 0")
    counts = (
        training.groupBy("regime", F.expr(f"int(IF(y > 0, {bin_index}, 0))"))
        .count()
        .collect()
    )
    residual_quantiles = _compute_residual_quantiles(counts, levels)

    def pooled_quantile(residual_by_regime: np.ndarray) -> Column:
        residual = lit(residual_by_regime.tolist())[col("regime")]
        log_sales = least(col("expected") + col("spread") * residual, lit(_LOG_LIMIT))
        return non_negative(expm1(log_sales))

    def training_loss(forecast_col: str) -> Column:
        errors = (
            (col("sales") - col(forecast_col)[i], q) for i, q in enumerate(levels)
        )
        loss = sum(greatest(q * error, (q - 1) * error) for error, q in errors)
        return F.sum(when(F.expr("is_train AND t > 0"), loss)).over(
            full_series_window()
        )

    sku_quantiles = F.percentile(when(col("is_train"), col("sales")), levels).over(
        full_series_window()
    )
    # A forecast with 10% lower loss gets about five times the weight.
    odds = F.pow(
        (training_loss("pooled") + TOLERANCE) / (training_loss("own") + TOLERANCE), 16
    )
    blends = (
        F.expr(
            f"share * pooled[{i}] + (1 - share) * least(greatest(own[{i}], 0), 1e300)"
        )
        for i in range(len(levels))
    )
    return (
        features.withColumns(
            {
                "pooled": array(*map(pooled_quantile, residual_quantiles)),
                "own": sku_quantiles,
            }
        )
        .withColumn("share", coalesce(finite_or_null(1 / (1 + odds)), lit(1.0)))
        .filter("NOT is_train")
        .select(
            "sku",
            "iso_week",
            "sales",
            *(
                finalize_prediction(blend).alias(f"p{p}")
                for p, blend in zip(percentiles, blends)
            ),
        )
    )


def _compute_residual_quantiles(
    counts: Sequence[tuple], levels: Sequence[float]
) -> list[np.ndarray]:
    """Return every regime's residual quantile for each level, from (regime, bin, count) rows.

    Each regime shrinks towards its parent according to its row count, and the root towards a
    logistic distribution. A regime with few or no rows thus inherits its parent's intervals.
    """
    histograms = np.zeros((math.prod(_REGIMES.values()), len(_RESIDUAL_GRID)))
    for regime, bin_index, count in counts:
        histograms[regime, bin_index] = count
    probs = np.cosh(_RESIDUAL_GRID[None] * math.log(2)) ** -2
    probs /= probs.sum()
    for cardinality in (1, *_REGIMES.values()):
        observed = histograms.reshape(
            len(probs) * cardinality, -1, len(_RESIDUAL_GRID)
        ).sum(axis=1)
        smoothed = observed + _SHRINKAGE_PRIOR_ROWS * probs.repeat(cardinality, axis=0)
        probs = smoothed / smoothed.sum(axis=1, keepdims=True)
    return [
        _RESIDUAL_GRID[(probs.cumsum(axis=1) < level).sum(axis=1)] for level in levels
    ]


def _with_expected_sales(features: DataFrame) -> DataFrame:
    """Add `expected` (the expected y) and `spread` (the mean absolute error in earlier weeks).

    Expects the output of `_with_history_features`. The estimate starts from the SKU's expanding
    mean and moves towards the recent level to the extent that this has been predictive before.
    The promotion lift is shrunk towards zero when it is small relative to the noise.
    """
    over_preceding = "OVER (PARTITION BY sku ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

    def prior_agg(aggregate: str, value: str, promoted: int = 0) -> str:
        return f"{aggregate}(IF(y > 0 AND promoted = {promoted}, {value}, NULL)) {over_preceding}"

    level_slope = f"""try_divide({prior_agg("sum", "(y - steady) * (level - steady)")},
                            {prior_agg("sum", "pow(level - steady, 2)")})"""
    # Seed the spread with one pseudo-observation whose error is 0.2 (about 20%).
    total_abs_error = f"0.2 + coalesce({prior_agg('sum', 'abs(y - base)')}, 0)"
    spread = f"({total_abs_error}) / (1 + {prior_agg('count', 'base')})"
    shrinkage = "try_divide(6 * spread * spread, n_promoted * lift * lift)"
    return (
        features.withColumn(
            "steady", F.expr(f"coalesce({prior_agg('avg', 'y')}, level)")
        )
        .withColumn(
            "pull",
            F.expr(f"least(greatest(1.5 * coalesce({level_slope}, 1) - 0.4, 0), 1)"),
        )
        .withColumn("base", F.expr("steady + pull * (level - steady)"))
        .withColumns(
            {"spread": F.expr(spread), "n_promoted": F.expr(prior_agg("count", "y", 1))}
        )
        .withColumn(
            "trusted_lift", F.expr(f"coalesce(lift * greatest(1 - {shrinkage}, 0), 0)")
        )
        .withColumn("expected", F.expr("base + promoted * trusted_lift"))
    )


def _with_history_features(panel: DataFrame) -> DataFrame:
    """Add y (log sales), promoted, and features computed from the SKU's earlier weeks:

    previous, recent   last week's y, and its short-span EWMA
    selling            EWMA of the fraction of weeks with a sale
    level              EWMA of y over unpromoted weeks with a sale
    lift               EWMA of y - level over promoted weeks with a sale
    last_year          mean of y - level around the same week last year
    """
    window = sku_time_window()
    lagged = panel.selectExpr(
        "*", "log1p(greatest(sales, 0)) AS y", "int(promo_flag != 0) AS promoted"
    ).withColumns(
        {
            "previous": lag("y").over(window),
            "was_promoted": lag("promoted").over(window),
            "naive": greatest(lag("sales").over(window), lit(0.0)),
        }
    )
    had_regular_sale = "previous > 0 AND was_promoted = 0"
    had_promo_sale = "previous > 0 AND was_promoted = 1"
    smoothed = with_ewma_columns(
        lagged,
        {
            "recent": (F.expr("previous"), 4),
            "selling": (F.expr("sign(previous)"), 13),
            "level": (F.expr(f"IF({had_regular_sale}, previous, NULL)"), 6),
        },
    ).withColumn("level", coalesce("level", "recent"))
    regular_residual = F.expr("IF(y > 0 AND promoted = 0, y - level, NULL)")
    with_residuals = smoothed.withColumns(
        {
            "surprise": lag(F.expr("y - level")).over(window),
            "last_year": avg(regular_residual).over(window.rowsBetween(-53, -51)),
        }
    )
    return with_ewma_columns(
        with_residuals, {"lift": (F.expr(f"IF({had_promo_sale}, surprise, NULL)"), 104)}
    )
