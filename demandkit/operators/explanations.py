"""Exact Shapley values (Lundberg et al., 2020) for forest forecasts, without refitting.

A feature coalition's value is the mean prediction over the training rows, with those features taken
from the explained row. Shapley values are linear, so they can be computed against each training row
and averaged. Two rows differ in at most three features: the promotion flag and each row's season
dummy. Eight predictions per pair of rows thus give an exact result for any number of seasons.
"""

from contextlib import AbstractContextManager
from itertools import product
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    size,
    struct,
    transform,
    when,
)

from demandkit.functions.batches import to_list_array, arrow_batch_udf, list_lengths
from demandkit.learners.examples import Examples
from demandkit.learners.forest import Forest, forest_nodes, predict_stored_forest
from demandkit.operators.features import feature_names, numeric_features, season_code
from demandkit.operators.forecasts import pack_train_test_series
from demandkit.session import settings_applied

_BATCH_SETTINGS = (
    "spark.sql.execution.arrow.maxRecordsPerBatch",
    "spark.sql.parquet.columnarReaderBatchSize",
)


def use_small_batches(spark: SparkSession) -> AbstractContextManager:
    """Temporarily reduce batch sizes to read or write forests; default batches take gigabytes."""
    return settings_applied(spark, dict.fromkeys(_BATCH_SETTINGS, "256"))


def fit_forests(matrix: DataFrame, params: Forest = Forest()) -> DataFrame:
    """Return one row per SKU: its fitted forest, feature names, training rows and holdout weeks."""
    return pack_train_test_series(matrix, numeric_features("rf")).select(
        "sku",
        "season_levels",
        "train",
        "weeks",
        feature_names("rf").alias("features"),
        forest_nodes(
            "train", size("season_levels"), n_numeric=1, settings=params
        ).alias("forest"),
    )


def explain_forecasts(forests: DataFrame, weeks: DataFrame | None = None) -> DataFrame:
    """Compute each feature's contribution in each holdout week, without a shuffle.

    base_value plus a week's contributions is its raw_prediction. Other `weeks` (sku, iso_week,
    promo_flag, season), such as planned ones, can be explained instead, if their SKU has a forest.
    """

    def to_example(week: Column) -> Column:
        return struct(lit(0.0), season_code(week.season).alias("code"), week.promo_flag)

    if weeks is not None:
        weeks_agg = collect_list(struct("iso_week", "promo_flag", "season")).alias(
            "weeks"
        )
        forests = forests.drop("weeks").join(weeks.groupBy("sku").agg(weeks_agg), "sku")
    explanations = _explain(
        "forest", "train", transform("weeks", to_example), size("features")
    )
    in_season = (season_code(col("weeks.season")) == col("feature")).cast("int")
    feature_value = when(col("feature") > 0, in_season).otherwise(
        col("weeks.promo_flag")
    )
    return (
        forests.filter("size(weeks) > 0")
        .withColumn("parts", explanations)
        .selectExpr(
            "sku", "season_levels", "features", "inline(arrays_zip(weeks, parts))"
        )
        .selectExpr("*", "posexplode(features) AS (feature, variable)")
        .select(
            "sku",
            "weeks.iso_week",
            "variable",
            feature_value.alias("feature_value"),
            expr("parts.contributions[feature] AS contribution"),
            "parts.base_value",
            "parts.raw_prediction",
        )
    )


@arrow_batch_udf(
    "array<struct<base_value: double, raw_prediction: double, contributions: array<double>>>"
)
def _explain(
    forests: pa.Array, train: pa.Array, asked: pa.Array, widths: pa.Array
) -> pa.Array:
    base_values = []
    predictions = []
    contributions = []
    for i, n_features in enumerate(widths.to_pylist()):
        background, train_cell_idx = Examples.of(train[i : i + 1]).cells()
        foreground, week_cell_idx = Examples.of(asked[i : i + 1]).cells()
        weights = np.bincount(train_cell_idx) / len(train_cell_idx)
        coalition_values = _predict_coalitions(
            forests[i], foreground, background, n_features
        )
        shap_values = np.zeros((len(foreground.level), n_features + 1))
        # The reference season has no dummy column, so its zero contribution goes to a padding one.
        fg_col, bg_col = (
            np.where(rows.level, rows.level, n_features)
            for rows in (foreground, background)
        )
        for player, column in enumerate([0 * bg_col, fg_col[:, None], bg_col]):
            indices = np.broadcast_arrays(
                np.arange(len(fg_col))[:, None], column, bg_col
            )[:2]
            np.add.at(
                shap_values, indices, _shapley_value(coalition_values, player) * weights
            )
        base_values.append(
            np.full(len(week_cell_idx), coalition_values[0, 0, 0, 0] @ weights)
        )
        predictions.append(coalition_values[1, 1, 1, week_cell_idx, 0])
        contributions.append(shap_values[week_cell_idx, :n_features].ravel())
    n_weeks = list_lengths(asked)
    columns = {
        "base_value": np.concatenate(base_values),
        "raw_prediction": np.concatenate(predictions),
        "contributions": to_list_array(
            np.concatenate(contributions), widths.to_numpy().repeat(n_weeks)
        ),
    }
    return to_list_array(pa.record_batch(columns).to_struct_array(), n_weeks)


def _predict_coalitions(
    forest: pa.StructScalar, foreground: Examples, background: Examples, n_features: int
) -> np.ndarray:
    """Predict every hybrid of a foreground (explained) cell and a background cell.

    The first three axes say whether the foreground cell supplies the promotion flag, its own season
    dummy, and the background's season dummy. A hybrid may thus be in two seasons or in none. The
    fourth and fifth axes index the foreground and background cells.
    """
    use_flag, use_fg_dummy, use_bg_dummy, fg_idx, bg_idx = np.indices(
        (2, 2, 2, len(foreground.level), len(background.level))
    )
    fg_level = foreground.level[fg_idx]
    bg_level = background.level[bg_idx]
    hybrids = np.stack(
        [
            np.where(
                use_flag, foreground.numeric[fg_idx, 0], background.numeric[bg_idx, 0]
            ),
            np.where(use_fg_dummy | (fg_level == bg_level), fg_level, 0),
            np.where(use_bg_dummy, 0, bg_level),
        ],
        axis=-1,
    )
    distinct, inverse = np.unique(hybrids.reshape(-1, 3), axis=0, return_inverse=True)
    season_dummies = (distinct[:, 1:, None] == np.arange(1, n_features)).any(1)
    predicted = predict_stored_forest(
        forest, np.hstack([distinct[:, :1], season_dummies])
    )
    return predicted[inverse].reshape(fg_idx.shape)


def _shapley_value(coalition_values: np.ndarray, player: int) -> np.ndarray:
    """Average a player's marginal contribution over all orderings of the three players."""
    marginal = coalition_values.take(1, player) - coalition_values.take(0, player)
    return sum(
        marginal[coalition] / (3 * comb(2, sum(coalition)))
        for coalition in product((0, 1), repeat=2)
    )
