"""Test the batched tree learners against naive reference implementations and check invariants."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import settings as limits
from hypothesis import strategies as st
from pyspark.sql.functions import expr, rand

from demandkit.learners import trees
from demandkit.learners.boosting import BoostingParams
from demandkit.learners.forest import Forest
from demandkit.learners.trees import Sample, grow_trees
from demandkit.operators import forecasts
from demandkit.operators.features import (
    LAG_COLUMNS,
    build_features,
    with_season_dummies,
)
from demandkit.operators.linear_models import ridge_forecasts
from tests import plain_trees
from tests.support import assert_tables_equal, to_sorted_pandas, recorded

# Published predictions are rounded to two decimal places.
ROUNDING_TOLERANCE = 0.00501
SEASONS = np.array(["AUTUMN", "SPRING", "WINTER", "Winter", None])
# Rows hold two numeric features, a season code and a target. Low cardinality makes ties common.
FEATURE_STRATEGY = st.sampled_from([plain_trees.MISSING, -1000, 0, 1, 2])
ROW_STRATEGY = st.tuples(
    FEATURE_STRATEGY, FEATURE_STRATEGY, st.integers(0, 2), st.integers(-3, 9)
)
SCHEMA = "sku string, iso_week int, sales double, promo_flag int, season string, price double"


@pytest.fixture(scope="module")
def panel(spark):
    rng, rows = np.random.default_rng(7), []
    for n in (1, 2, 3, 6, 17, 45, 70):
        for t in range(n):
            promo_flag = int(rng.choice([0, 0, 0, 1, 2]))
            season = SEASONS[t // 4 % 5]
            price = None if rng.random() < 0.3 else round(rng.uniform(1, 3), 1)
            sales = rng.normal(
                20 + 15 * promo_flag + 10 * (season == "SPRING") - 6 * (price or 4), 4
            )
            rows.append((f"n{n}", 100 - n + t, sales, promo_flag, season, price, t, n))
    return spark.createDataFrame(rows, f"{SCHEMA}, t int, n int").coalesce(1).cache()


def build_design_matrix(rows, numeric_cols, levels=None):
    levels = rows.season_levels.iloc[0] if levels is None else levels
    return (
        np.column_stack(
            [rows[numeric_cols], *(rows.season == level for level in levels)]
        )
        * 1.0
    )


def split_by_sku(features):
    rows = with_season_dummies(features).toArrow().to_pandas().sort_values(["sku", "t"])
    return [series for _, series in rows.groupby("sku")]


def reference_holdout_predictions(features, numeric_cols, fit_predict):
    predicted = []
    for rows in split_by_sku(features):
        x = build_design_matrix(rows, numeric_cols)
        y = rows.sales.to_numpy()
        predicted.append(
            fit_predict(x[rows.is_train], y[rows.is_train], x[rows.is_test])
        )
    return np.concatenate(predicted).clip(min=0)


@pytest.mark.parametrize("extras", [[], ["price"]])
@pytest.mark.parametrize(
    "settings", [BoostingParams(1, 1, 1.0), BoostingParams(25, 2), BoostingParams(8, 6)]
)
def test_boosting_matches_exhaustive_search(panel, settings, extras):
    features = build_features(panel, extras=extras)
    actual = to_sorted_pandas(
        forecasts.holdout_forecasts(features, ["xgb"], extras, boosting=settings)
    )
    numeric_cols = ["promo_flag", *extras, *LAG_COLUMNS]
    expected = reference_holdout_predictions(
        features,
        numeric_cols,
        lambda *data: plain_trees.predict_with_boosting(*data, *settings),
    )
    np.testing.assert_allclose(actual.predicted_xgb, expected, atol=ROUNDING_TOLERANCE)


@limits(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(ROW_STRATEGY, min_size=1, max_size=12), min_size=1, max_size=3)
)
def test_predictions_match_training_leaves_and_stumps_are_optimal(datasets):
    sizes = [len(rows) for rows in datasets]
    rows = np.concatenate(datasets) * 1.0
    tree_ids = np.arange(len(sizes)).repeat(sizes)
    reference_x = np.column_stack([rows[:, :2], rows[:, 2] == 1, rows[:, 2] == 2])
    x = np.where(reference_x == plain_trees.MISSING, -np.inf, reference_x)
    y = rows[:, 3]
    sample = Sample.of(tree_ids, np.ones_like(tree_ids), x[:, :2], rows[:, 2])
    for depth in (4, 1):
        fit = grow_trees(sample, y, depth, penalty=1.0)
        fitted = fit.trees.predict(x, np.arange(len(x)), tree_ids)
        np.testing.assert_array_equal(fitted, fit.trees.value[fit.leaf])
    for mask in (tree_ids == k for k in range(len(sizes))):
        reference_fitted = plain_trees.fit_boosted_tree(reference_x[mask], y[mask], 1)(
            reference_x[mask]
        )
        assert fitted[mask] @ y[mask] == pytest.approx(reference_fitted @ y[mask])


def test_split_updates_histograms_only_for_separated_cells():
    x = np.arange(1000.0)[:, None]
    tree_ids = np.zeros(1000, int)
    y = np.concatenate([[900.0] * 3, np.zeros(995), [-300.0] * 2])
    with recorded(trees._Histograms, "move") as move_calls:
        fit = grow_trees(
            Sample.of(tree_ids, tree_ids + 1, x, tree_ids), y, 6, penalty=1.0
        )
    assert [list(cells) for _, cells, *_ in move_calls] == [[0, 1, 2], [998, 999]]
    assert list(fit.trees.value[fit.leaf]) == [675] * 3 + [0] * 995 + [-200] * 2


@pytest.mark.parametrize("extras", [[], ["price"]])
def test_forest_without_feature_subsampling_matches_exhaustive_search(panel, extras):
    features = build_features(panel, extras=extras)
    settings = Forest(trees=20, all_columns=True)
    actual = to_sorted_pandas(
        forecasts.holdout_forecasts(features, ["rf"], extras, forest=settings)
    )
    expected = reference_holdout_predictions(
        features,
        ["promo_flag", *extras],
        lambda *data: plain_trees.forest(*data, settings)[0],
    )
    np.testing.assert_allclose(actual.predicted_rf, expected, atol=ROUNDING_TOLERANCE)


def test_forest_feature_subsampling_approximates_reference(panel):
    features = build_features(panel.where("n = 70"))
    stumps = Forest(trees=2000, max_depth=1)
    actual = to_sorted_pandas(
        forecasts.holdout_forecasts(features, ["rf"], forest=stumps)
    ).predicted_rf

    def mae_vs_reference(settings):
        expected = reference_holdout_predictions(
            features,
            ["promo_flag"],
            lambda *data: plain_trees.forest(*data, settings)[0],
        )
        return np.abs(actual - expected).mean()

    assert mae_vs_reference(stumps) < 0.1 * mae_vs_reference(
        stumps._replace(trees=200, all_columns=True)
    )


def test_feature_importance_matches_exhaustive_search(panel):
    features = build_features(panel)
    settings = forecasts.IMPORTANCE_FOREST._replace(trees=25)
    actual = to_sorted_pandas(forecasts.rank_features(features, settings))
    for rows in split_by_sku(features):
        train = rows[rows.is_train]
        x = build_design_matrix(train, ["promo_flag"])
        expected_importances = plain_trees.forest(
            x, train.sales.to_numpy(), x, settings
        )[1]
        ranked = actual[actual.sku == rows.sku.iloc[0]]
        feature_names = [
            "promo_flag",
            *(f"season_{level}" for level in rows.season_levels.iloc[0]),
        ]
        assert list(ranked.variable) == feature_names
        np.testing.assert_allclose(
            ranked.importance, expected_importances, atol=ROUNDING_TOLERANCE
        )
        by_importance = ranked.sort_values(
            ["importance", "variable"], ascending=[False, True]
        )
        assert list(by_importance.place) == list(range(1, len(feature_names) + 1))


def test_forecasts_do_not_depend_on_other_skus_or_on_partitioning(panel):
    expected = to_sorted_pandas(forecasts.holdout_forecasts(build_features(panel)))
    repartitioned = panel.orderBy(rand(1)).repartition(16, "sku")
    assert_tables_equal(
        forecasts.holdout_forecasts(build_features(repartitioned)),
        expected,
        tolerance=0,
    )


def test_holdout_sales_affect_only_later_lag_features(panel):
    modified_panel = panel.withColumn(
        "sales", expr("IF(t >= n - 3, 1e4, sales)")
    ).where("n >= 17")
    before, after = (
        to_sorted_pandas(
            forecasts.holdout_forecasts(build_features(df), keep=["t", "n"])
        )
        for df in (panel.where("n >= 17"), modified_panel)
    )
    unaffected = before.t <= before.n - 3
    assert before.predicted_rf.equals(after.predicted_rf)
    assert before.predicted_xgb[unaffected].equals(after.predicted_xgb[unaffected])
    assert not before.predicted_xgb.equals(after.predicted_xgb)


def test_grid_search_scores_match_independent_fits(panel):
    features = build_features(panel)
    actual = to_sorted_pandas(
        forecasts.grid_search_boosting(features, (1, 3), (10, 30), (2, 5))
    )
    assert "n1" not in set(actual.sku)
    for rows in split_by_sku(features.where("is_train AND n > 1")):
        x = build_design_matrix(rows, ["promo_flag", *LAG_COLUMNS])
        y = rows.sales.values
        n_fit = len(rows) * 7 // 10
        trials = actual[actual.sku == rows.sku.iloc[0]]
        for trial in trials.itertuples():
            settings = (trial.rounds, trial.max_depth, trial.rate_pct / 100)
            predicted = (
                plain_trees.predict_with_boosting(
                    x[:n_fit], y[:n_fit], x[n_fit:], *settings
                )
                .round(2)
                .clip(min=0)
            )
            assert (trial.fit_rows, trial.check_rows) == (n_fit, len(y) - n_fit)
            assert trial.rmse == pytest.approx(
                np.sqrt(np.mean((predicted - y[n_fit:]) ** 2))
            )
            assert trial.naive_rmse == pytest.approx(
                np.sqrt(np.mean(np.diff(y)[n_fit - 1 :] ** 2))
            )
        ranked = trials.sort_values(["rmse", "rounds", "max_depth", "rate_pct"])
        assert list(ranked.is_best) == [True] + [False] * 7


def test_ridge_matches_normal_equations_solution(panel):
    features = build_features(panel)
    actual = to_sorted_pandas(ridge_forecasts(features))

    def fit_predict_ridge(x, y, x_test):
        x, x_test = (
            np.column_stack([np.ones(len(rows)), rows]) for rows in (x[4:], x_test)
        )
        penalty = np.diag([0] + [1] * (x.shape[1] - 1))
        return x_test @ np.linalg.solve(x.T @ x + penalty, x.T @ y[4:])

    expected = reference_holdout_predictions(
        features.where("n >= 6"), ["promo_flag", *LAG_COLUMNS], fit_predict_ridge
    )
    np.testing.assert_allclose(actual.predicted, expected, atol=1e-8)
    assert dict(zip(actual.sku, actual.train_rows)) == {
        "n6": 1,
        "n17": 9,
        "n45": 29,
        "n70": 46,
    }
