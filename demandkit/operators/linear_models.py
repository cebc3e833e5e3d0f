"""Interpretable alternatives to the tree models: ridge autoregression and ARIMA, fitted per SKU."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr, size

from demandkit.functions.batches import map_chunks
from demandkit.functions.numbers import finalize_prediction, non_negative
from demandkit.learners.arima import ARIMA_FIT_SCHEMA, MAX_ORDER, fit_arimas
from demandkit.learners.ridge import ridge_forecast
from demandkit.operators.features import LAG_COLUMNS, numeric_features
from demandkit.operators.forecasts import pack_train_test_series
from demandkit.operators.series import collect_ordered


def ridge_forecasts(feature_matrix: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Predict test rows from promotion, season and lags, fitted on training rows with all lags."""
    return (
        pack_train_test_series(feature_matrix, numeric_features("xgb"))
        .filter(f"n_train > {len(LAG_COLUMNS)} AND n_test > 0")
        .withColumn("train", expr(f"slice(train, {len(LAG_COLUMNS) + 1}, n_train)"))
        .withColumn("path", ridge_forecast("train", "test", penalty=penalty))
        .selectExpr("*", "posexplode(weeks) AS (place, week)")
        .select(
            "sku",
            "week.iso_week",
            "week.sales",
            size("train").alias("train_rows"),
            non_negative(expr("path[place]")).alias("predicted"),
        )
    )


def arima_forecasts(
    split_panel: DataFrame, max_order: Sequence[int] = MAX_ORDER
) -> DataFrame:
    """Forecast test rows one step ahead, using a promotion effect with ARIMA(p, d, q) errors.

    Expects the output of `with_split`. The orders (up to `max_order`) and promo_effect (the extra
    units sold in a promoted week) are estimated from the SKU's training rows only.
    """
    input_cols = ("weeks.sales", "weeks.promoted", "train_rows")
    fit = map_chunks(fit_arimas, ARIMA_FIT_SCHEMA, *input_cols, max_order=max_order)
    return (
        split_panel.filter("cut < n")
        .groupBy("sku", "cut")
        .agg(
            collect_ordered(
                "iso_week", "sales", "double(promo_flag != 0) AS promoted"
            ).alias("weeks"),
            count_if("is_train").alias("train_rows"),
        )
        .withColumn("fit", fit)
        .selectExpr("sku", "fit", "inline(slice(weeks, cut + 1, size(weeks)))")
        .select(
            "sku",
            "iso_week",
            "sales",
            "fit.p",
            "fit.d",
            "fit.q",
            "fit.promo_effect",
            finalize_prediction(expr("fit.one_step[t]")).alias("predicted"),
        )
    )
