"""Test Shapley values against subset enumeration and cross-SKU trees against exhaustive search."""

import functools
import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from demandkit.learners.forest import Forest
from demandkit.operators import explanations, tree_rules
from demandkit.plans import forecasting, inputs
from demandkit.sources.runs import Run
from tests.support import (
    assert_tables_equal,
    to_sorted_pandas,
    get_physical_plan,
    make_series_tables,
    run_reference_sql,
    write_tables,
)


def make_reference_predictor(forest):
    @functools.cache
    def predict(row):
        def get_leaf_value(node):
            while forest.left[node] != node:
                is_right = row[forest.feature[node]] >= forest.threshold[node]
                node = (forest.right if is_right else forest.left)[node]
            return forest.value[node]

        return forest.offset + np.mean(list(map(get_leaf_value, range(forest.n_trees))))

    return predict


def reference_shapley(predict, row, background):
    @functools.cache
    def coalition_value(coalition):
        samples = np.where([i in coalition for i in range(len(row))], row, background)
        return np.mean([predict(tuple(sample)) for sample in samples.tolist()])

    return [
        sum(
            (
                coalition_value(frozenset({*subset, i}))
                - coalition_value(frozenset(subset))
            )
            / math.comb(len(row) - 1, size)
            for size in range(len(row))
            for subset in combinations(set(range(len(row))) - {i}, size)
        )
        / len(row)
        for i in range(len(row))
    ]


def test_contributions_match_subset_enumeration_and_have_zero_mean(spark, tmp_path):
    rng = np.random.default_rng(0)
    promo_flags = rng.choice([0, 0, 1, 2], 90).tolist()
    seasons = [
        ["AUTUMN", "SPRING", "SUMMER", "WINTER", None][k]
        for k in rng.integers(5, size=90)
    ]
    effects = (
        flag * (9 if season == "WINTER" else 2)
        for flag, season in zip(promo_flags, seasons)
    )
    sales = [5 + effect + rng.random() for effect in effects]
    tables = make_series_tables(
        {"a": sales, "never promoted": sales}, {"a": promo_flags}, seasons
    )
    features_df = inputs.load_model_input(spark, write_tables(tmp_path, **tables))
    forests_df = explanations.fit_forests(features_df, Forest(trees=40))
    rows = to_sorted_pandas(
        explanations.explain_forecasts(forests_df, features_df.where("is_train"))
    )
    for model in forests_df.collect():
        wide = rows[rows.sku == model.sku].pivot(index="iso_week", columns="variable")
        values = wide.feature_value[model.features].values
        contributions = wide.contribution[model.features]
        predict = make_reference_predictor(model.forest)
        for row, idx in zip(*np.unique(values, axis=0, return_index=True)):
            assert list(contributions.iloc[idx]) == pytest.approx(
                reference_shapley(predict, row, values)
            )
        assert list(contributions.mean()) == pytest.approx([0] * 4, abs=1e-9)
        assert contributions.promo_flag.any() == (model.sku == "a")


def test_explanations_sum_to_published_forecasts(spark, awkward_dir, tmp_path):
    rows = to_sorted_pandas(
        forecasting.explain_forest_forecasts(spark, awkward_dir, str(tmp_path))
    )
    assert (
        rows.notna().all(axis=None)
        and rows.groupby("sku").base_value.nunique().max() == 1
    )
    by_sku_week = rows.groupby(["sku", "iso_week"])
    raw_predictions = by_sku_week.raw_prediction.first()
    np.testing.assert_allclose(
        by_sku_week.base_value.first() + by_sku_week.contribution.sum(),
        raw_predictions,
        atol=1e-9,
    )
    published_df = forecasting.forecast_random_forest(spark, awkward_dir).drop("sales")
    assert_tables_equal(
        raw_predictions.round(2).clip(lower=0).reset_index(name="predicted_rf"),
        published_df,
        tolerance=0,
    )
    stored_forests_df = Run.latest(
        spark, str(tmp_path), "explain_forest_forecasts"
    ).read("forests")
    plan = get_physical_plan(explanations.explain_forecasts(stored_forests_df))
    assert "Exchange" not in plan and "forest_nodes" not in plan


def reference_tree_rules(features, target, rounds, max_depth, learning_rate):
    """Fit boosted trees by exhaustive split search and return all nodes and final predictions."""

    def score(mask):
        return residual[mask].sum() ** 2 / (mask.sum() + 1)

    def grow_tree(node, mask):
        splits = [
            (
                score(mask & (values <= threshold))
                + score(mask & (values > threshold)),
                name,
                threshold,
            )
            for name, values in features.items()
            for threshold in np.unique(values[mask])[:-1]
        ]
        best_score = max((split[0] for split in splits), default=0)
        value, name, threshold = (
            learning_rate * residual[mask].sum() / (mask.sum() + 1),
            None,
            None,
        )
        if node < 2**max_depth and best_score - score(mask) > 1e-6:
            _, name, threshold = next(
                split for split in splits if split[0] >= best_score * (1 - 1e-9)
            )
            yield from grow_tree(2 * node, mask & (features[name] <= threshold))
            yield from grow_tree(2 * node + 1, mask & (features[name] > threshold))
        else:
            predicted[mask] += value
        yield node, name, threshold, mask.sum(), value

    predicted, rules = np.full(len(target), 0.5), []
    for tree in range(1, rounds + 1):
        residual = target - predicted
        rules += [(tree, *rule) for rule in grow_tree(1, np.ones(len(target), bool))]
    return pd.DataFrame(rules, columns=tree_rules.Rule._fields), predicted


@pytest.mark.parametrize("seasonal", [False, True])
def test_splits_match_exhaustive_search(spark, awkward_dir, tmp_path, seasonal):
    folder, hyperparams = awkward_dir, (3, 5, 0.3)
    if seasonal:
        # The promotion coincides with one season, so the two features tie on split gain.
        seasons = (
            np.random.default_rng(0)
            .choice(["it's {hot}", "É", "b", None], 120)
            .tolist()
        )
        promo_flags = [int(season == "b") for season in seasons]
        sales = [
            {"it's {hot}": 900.0, "É": 0.01, "b": 40.0, None: 2.0}[name]
            for name in seasons
        ]
        folder = write_tables(
            tmp_path, **make_series_tables({"a": sales}, {"a": promo_flags}, seasons)
        )
        hyperparams = (2, 3, 0.9)
    panel = run_reference_sql("prepare_panel", folder)
    train = run_reference_sql("feature_matrix", folder).merge(panel).query("is_train")
    features = {"promo_flag": train.promo_flag.values}
    for season in sorted(panel.season.dropna().unique()):
        features[f"season_{season}"] = (train.season == season).values * 1
    for lag in ("lag_1", "lag_2", "lag_3", "lag_4"):
        bins = np.floor(8 * np.log(1 + train[lag].clip(lower=0)))
        features[lag] = np.where(train[lag] == -999, -1, bins)
    expected, predicted = reference_tree_rules(
        features, np.log1p(train.sales.clip(0).values), *hyperparams
    )
    rules_df = forecasting.assortment_tree_rules(
        spark, folder, str(tmp_path), *hyperparams
    )
    assert_tables_equal(rules_df, expected)
    assert not seasonal or {"promo_flag", "season_it's {hot}"} <= set(expected.feature)
    binned_df = tree_rules.with_binned_lags(
        inputs.load_model_input(spark, folder).where("is_train")
    )
    forecast_col = tree_rules.predict_from_rules(rules_df.collect()).alias("sales")
    actual = to_sorted_pandas(binned_df.select("sku", "iso_week", forecast_col))
    np.testing.assert_allclose(actual.sales, np.expm1(predicted))
