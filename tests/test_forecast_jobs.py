"""Test forecasting jobs with full settings: synthetic effects, accuracy and derived tables."""

from functools import cache

import numpy as np
import pandas as pd
import pytest

from demandkit.operators.evaluation import rank_models
from demandkit.plans import backtests, forecasting, live
from demandkit.sources.runs import Run
from tests.support import (
    assert_tables_equal,
    to_sorted_pandas,
    make_series_tables,
    run_reference_sql,
    write_tables,
)

KEY_COLUMNS = ["sku", "iso_week"]
PREDICTION_COLUMNS = ["predicted_rf", "predicted_xgb"]


@cache
def panel_of(folder):
    panel = run_reference_sql("prepare_panel", folder)
    naive = panel.groupby("sku").sales.shift().clip(lower=0).fillna(0)
    return panel.assign(cut=np.rint(panel.n * 70 / 100), naive=naive)


def assert_publishable(values):
    values = values.to_numpy()
    assert np.isfinite(values).all() and (values >= 0).all()
    np.testing.assert_array_equal(values, values.round(2))


def assert_forest_uses_features(rows, train, series_keys=("sku",)):
    """Assert forecasts are much closer to the promo/season training means than the series mean is."""
    group_keys = [*series_keys, "promo_flag", "season"]
    group_means = (
        train.groupby(group_keys)
        .sales.agg(target="mean", size="size")
        .query("size >= 10")
    )
    series_means = train.groupby(list(series_keys)).sales.agg(flat="mean")
    rows = rows.merge(group_means.reset_index(), on=group_keys).merge(
        series_means.reset_index(), on=list(series_keys)
    )
    forest_error, baseline_error = (
        rows[["predicted_rf", "flat"]].sub(rows.target, axis=0).abs().sum()
    )
    assert (
        len(rows) >= 100
        and forest_error <= 0.7 * baseline_error + 0.01 * rows.target.sum()
    )


def compute_interval_scores(rows, panel):
    """Return the fractions of sales below p10 and above p90, and the relative pinball loss.

    The loss is relative to a baseline that predicts each SKU's training quantiles.
    """
    model_loss = baseline_loss = 0
    for percentile, quantile in [(10, 0.1), (50, 0.5), (90, 0.9)]:
        baseline = (
            panel.query("t <= cut")
            .groupby("sku")
            .sales.quantile(quantile)
            .clip(lower=0)
        )
        errors = np.array(
            [rows.sales - rows[f"p{percentile}"], rows.sales - rows.sku.map(baseline)]
        )
        model_loss, baseline_loss = (model_loss, baseline_loss) + np.maximum(
            quantile * errors, (quantile - 1) * errors
        ).sum(1)
    return (
        rows.eval("sales < p10").mean(),
        rows.eval("sales > p90").mean(),
        model_loss / baseline_loss,
    )


@pytest.fixture(scope="module")
def awkward_forecasts(spark, awkward_dir):
    return to_sorted_pandas(forecasting.forecast_demand(spark, awkward_dir))


@pytest.fixture(scope="module")
def unseen(awkward_forecasts, awkward_dir):
    return awkward_forecasts.merge(panel_of(awkward_dir)).query("t > cut")


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    promo_flags = [int(t % 5 == 0) for t in range(120)]
    sales = {
        "lifted": [100.0 + 50 * flag for flag in promo_flags],
        "steady": [1234.5] * 40,
    }
    sales["spiked"] = [900.0 if t in (20, 110) else 10.0 + t % 3 for t in range(120)]
    tables = make_series_tables(sales, {"lifted": promo_flags}, ["WINTER"] * 125)
    tables["weekly_promos"].append(
        (999, "lifted", tables["season_calendar"][121][1], 1)
    )
    return write_tables(tmp_path_factory.mktemp("planted"), **tables)


def test_forecasts_cover_exactly_the_test_rows(awkward_forecasts, awkward_dir):
    panel = panel_of(awkward_dir)
    assert_tables_equal(
        awkward_forecasts[[*KEY_COLUMNS, "sales"]],
        panel.query("t >= cut")[[*KEY_COLUMNS, "sales"]],
        0,
    )
    assert_publishable(awkward_forecasts[PREDICTION_COLUMNS])
    train_range = (
        panel.query("t <= cut").groupby("sku").sales.agg(["min", "max"]).clip(lower=0)
    )
    low, high = train_range.loc[awkward_forecasts.sku].values.T
    assert awkward_forecasts.predicted_rf.between(low - 0.005, high + 0.005).all()


def test_single_model_jobs_match_combined_job(spark, awkward_forecasts, awkward_dir):
    forest = to_sorted_pandas(forecasting.forecast_random_forest(spark, awkward_dir))
    boosted = to_sorted_pandas(forecasting.forecast_boosted_trees(spark, awkward_dir))
    assert_tables_equal(forest.merge(boosted), awkward_forecasts, tolerance=0)


def test_models_fit_realistic_series(spark, larger_dir):
    panel = panel_of(larger_dir)
    rows = to_sorted_pandas(forecasting.forecast_demand(spark, larger_dir)).merge(panel)
    in_sample = rows.query("t == cut")
    abs_errors = (in_sample.predicted_xgb - in_sample.sales).abs()
    assert (abs_errors <= 0.05 * in_sample.sales.abs() + 0.5).mean() > 0.85

    assert_forest_uses_features(rows, panel.query("t <= cut"))
    grouped_sales = (
        panel.query("t <= cut").groupby(["sku", "promo_flag", "season"]).sales
    )
    rows = rows.merge(
        grouped_sales.agg(["mean", "size"]).query("size >= 10").reset_index()
    )
    assert (rows.predicted_rf - rows["mean"]).abs().sum() < 0.06 * rows["mean"].sum()


def test_models_recover_synthetic_promo_lift_and_constant_sales(spark, planted_dir):
    rows = to_sorted_pandas(
        forecasting.forecast_demand(spark, planted_dir, train_percent=50)
    )
    assert rows.groupby("sku").size().to_dict() == {
        "lifted": 60,
        "spiked": 60,
        "steady": 20,
    }
    rows = rows.query("sku != 'spiked'")
    for column in PREDICTION_COLUMNS:
        np.testing.assert_allclose(rows[column], rows.sales, atol=0.01)


def test_future_forecasts_reflect_planned_promotions(spark, planted_dir, tmp_path):
    rows = to_sorted_pandas(
        forecasting.forecast_future_weeks(spark, planted_dir, str(tmp_path))
    )
    for column in PREDICTION_COLUMNS:
        assert list(rows.query("sku == 'lifted'")[column]) == [100, 150, 100, 100, 100]
        assert list(rows.query("sku == 'steady'")[column]) == [1234.5] * 5
    run = Run.latest(spark, str(tmp_path), "forecast_future_weeks")
    model = run.read("models", "lifted").first()
    assert model.xgb_features == ["promo_flag", "lag_1", "lag_2", "lag_3", "lag_4"]


def test_future_features_use_same_rules_as_panel(spark, awkward_dir):
    rows = to_sorted_pandas(forecasting.forecast_future_weeks(spark, awkward_dir))
    panel = panel_of(awkward_dir)
    seasons = run_reference_sql("week_seasons", awkward_dir)
    future_weeks = (
        seasons[seasons.iso_week > panel.iso_week.max()]
        .head(13)
        .assign(horizon=range(1, 14))
    )
    expected = panel[["sku"]].drop_duplicates().merge(future_weeks, "cross")
    expected = expected.merge(
        run_reference_sql("first_promos", awkward_dir), "left"
    ).fillna({"promo_flag": 0})
    columns = [*KEY_COLUMNS, "horizon", "promo_flag", "season"]
    assert_tables_equal(
        rows[columns], expected[columns].astype({"iso_week": int, "promo_flag": int})
    )
    assert_publishable(rows[PREDICTION_COLUMNS])


def test_promo_scenarios_report_week_counts_and_lift(spark, planted_dir, awkward_dir):
    scenarios = to_sorted_pandas(
        forecasting.promo_scenario_forecast(spark, planted_dir)
    ).set_index("sku")
    assert list(scenarios.loc["lifted"]) == ["WINTER", 96, 24, 100, 150]
    assert list(scenarios.loc["steady"]) == ["WINTER", 40, 0, 1234.5, 1234.5]

    rows = to_sorted_pandas(forecasting.promo_scenario_forecast(spark, awkward_dir))
    promo_flags = panel_of(awkward_dir).groupby(["sku", "season"]).promo_flag
    counts = promo_flags.agg(
        base_weeks=lambda f: (f == 0).sum(), promo_weeks=lambda f: (f == 1).sum()
    )
    assert_tables_equal(rows.iloc[:, :4], counts.reset_index())
    assert_publishable(rows.iloc[:, 4:])


def test_capping_uses_training_stats_and_only_affects_series_with_outliers(
    spark, planted_dir
):
    rows = to_sorted_pandas(forecasting.forecast_capped_history(spark, planted_dir))
    train_sales = panel_of(planted_dir).query("sku == 'spiked' and t <= cut").sales
    spiked = rows.query("sku == 'spiked'")
    upper_bound = train_sales.mean() + 3 * train_sales.std()
    np.testing.assert_allclose(
        spiked.capped_sales, spiked.sales.clip(upper=upper_bound)
    )
    assert spiked.sales.max() == 900
    uncapped = to_sorted_pandas(forecasting.forecast_demand(spark, planted_dir)).query(
        "sku != 'spiked'"
    )
    assert_tables_equal(
        rows.query("sku != 'spiked'").drop(columns="capped_sales"),
        uncapped,
        tolerance=0,
    )


def test_extra_features_come_from_rows_kept_by_deduplication(spark, tmp_path):
    sales = [
        (1, "a", 1, 0.0, 9.0, 9),
        (2, "a", 1, 5.0, 1.5, None),
        (3, "a", 1, 6.0, 2.0, 4),
    ]
    sales += [
        (4, "a", 2, 7.0, float("nan"), 3),
        (5, "a", 2, 7.0, 2.0, 8),
        (6, "b", 3, 0.0),
    ]
    promos = [(2, "a", 2, 1, 30.0), (1, "a", 2, 1, None), (3, "a", 3, 0, 15.0)]
    folder = write_tables(tmp_path, weekly_sales=sales, weekly_promos=promos)
    rows = to_sorted_pandas(
        forecasting.forecast_extra_features(spark, folder, train_percent=0)
    )
    assert rows.iloc[:, 1:6].to_dict("list") == {
        "iso_week": [1, 2, 3],
        "sales": [5, 7, 0],
        "unit_price": [1.5, -999, -999],
        "store_count": [-999, 3, -999],
        "discount_pct": [-999, -999, 15],
    }
    with pytest.raises(ValueError, match="loaded_at"):
        forecasting.forecast_extra_features(spark, folder, extras=["loaded_at"])


def test_models_use_predictive_extra_feature(spark, tmp_path):
    prices = np.random.default_rng(0).choice([1.0, 2.0], 80)
    sales = [(t, "a", t, 100 / price, price) for t, price in enumerate(prices)]
    folder = write_tables(tmp_path, weekly_sales=sales)
    rows = to_sorted_pandas(
        forecasting.forecast_extra_features(spark, folder, extras=["unit_price"])
    )
    for column in PREDICTION_COLUMNS:
        np.testing.assert_allclose(rows[column], rows.sales, atol=0.01)


def test_accuracy_metrics_match_holdout_forecasts(spark, unseen, awkward_dir, tmp_path):
    actual = to_sorted_pandas(
        backtests.forecast_accuracy(spark, awkward_dir, str(tmp_path))
    )
    assert len(actual) == 2 * unseen.sku.nunique()
    for sku, model, *metrics in actual.values:
        rows = unseen[unseen.sku == sku]
        error = rows[f"predicted_{model}"] - rows.sales
        volume = rows.sales.abs().sum()
        expected = [
            len(rows),
            volume,
            (rows.naive - rows.sales).abs().mean(),
            error.abs().mean(),
        ]
        wape = error.abs().sum() / (volume or np.nan)
        expected += [np.sqrt((error**2).mean()), error.mean(), wape]
        np.testing.assert_allclose(metrics, expected, atol=1e-9)
    scored = Run.latest(spark, str(tmp_path), "forecast_accuracy").read(
        "scored_forecasts"
    )
    assert_tables_equal(
        scored.select(*KEY_COLUMNS, "sales", *PREDICTION_COLUMNS),
        unseen[[*KEY_COLUMNS, "sales", *PREDICTION_COLUMNS]],
    )


def test_exceptions_flag_sales_outside_forecast_tolerance(
    spark, unseen, awkward_dir, tmp_path
):
    actual = to_sorted_pandas(
        backtests.forecast_exceptions(spark, awkward_dir, str(tmp_path))
    )
    train_std = panel_of(awkward_dir).query("t <= cut").groupby("sku").sales.std()
    tolerance = (2 * unseen.sku.map(train_std)).clip(lower=0.01)
    above = unseen.sales - unseen[PREDICTION_COLUMNS].max(axis=1) - tolerance
    below = unseen[PREDICTION_COLUMNS].min(axis=1) - unseen.sales - tolerance
    expected = unseen.assign(
        allowance=tolerance,
        verdict=np.select([above > 0, below > 0], ["above", "below"], "normal"),
        excess=np.maximum(above, below).clip(lower=0),
    )
    assert_tables_equal(actual, expected[actual.columns])
    exceptions = Run.latest(spark, str(tmp_path), "forecast_exceptions").read(
        "exceptions"
    )
    assert_tables_equal(exceptions, actual.query("verdict != 'normal'"))
    assert set(actual.verdict) == {"above", "below", "normal"}


def test_champion_has_lowest_cumulative_error(spark, unseen, awkward_dir):
    actual = to_sorted_pandas(backtests.champion_forecast(spark, awkward_dir))
    assert_tables_equal(actual.iloc[:, :6], unseen[actual.columns[:6]])
    for _, rows in actual.groupby("sku"):
        total_errors = {"xgb": 0, "rf": 0, "naive": 0}
        for row in rows.itertuples():
            predictions = {
                "xgb": row.predicted_xgb,
                "rf": row.predicted_rf,
                "naive": row.naive,
            }
            best_model = next(
                name
                for name in total_errors
                if total_errors[name] <= min(total_errors.values()) + 1e-6
            )
            assert (row.champion, row.forecast) == (best_model, predictions[best_model])
            total_errors = {
                name: total_errors[name] + abs(predictions[name] - row.sales)
                for name in total_errors
            }


def test_leaderboard_scores_all_models_on_common_weeks(spark, unseen, awkward_dir):
    rows = unseen.rename(columns={"predicted_rf": "rf", "predicted_xgb": "xgb"})
    for model, job in [("ridge", "forecast_linear_lags"), ("arima", "forecast_arima")]:
        predicted = to_sorted_pandas(getattr(forecasting, job)(spark, awkward_dir))
        rows = rows.merge(predicted[KEY_COLUMNS].assign(**{model: predicted.predicted}))
    rows = rows.merge(run_reference_sql("demand_pattern_classes", awkward_dir))
    actual = to_sorted_pandas(backtests.model_leaderboard(spark, awkward_dir))
    assert actual.query("place == 1").unscored_weeks.sum() == len(unseen) - len(rows)
    actual = actual[actual.n_weeks > 0]
    assert set(actual.demand_class) == set(rows.demand_class)
    for demand_class, ranked in actual.sort_values("place").groupby("demand_class"):
        weeks = rows[rows.demand_class == demand_class]
        errors = weeks[list(ranked.model)].sub(weeks.sales, axis=0)
        assert (
            list(ranked.n_weeks) == [len(weeks)] * 5
            and ranked.mae.is_monotonic_increasing
        )
        np.testing.assert_allclose(ranked.mae, errors.abs().mean(), atol=1e-9)
        np.testing.assert_allclose(ranked.bias, errors.mean(), atol=1e-9)


def test_weeks_with_any_null_prediction_count_as_unscored(spark):
    weeks = [("x", 1.0, 2.0, 4.0), ("x", 1.0, 90.0, None), ("y", 1.0, None, 1.0)]
    forecasts = spark.createDataFrame(
        weeks, "kind string, sales double, a double, b double"
    )
    ranked = rank_models(forecasts, ["a", "b"], "kind").where("model = 'a'")
    actual = ranked.select("kind", "n_weeks", "unscored_weeks", "mae").collect()
    assert sorted(actual) == [("x", 1, 1, 1.0), ("y", 0, 1, None)]


def test_rolling_backtest_never_trains_on_test_fold(spark, tmp_path):
    sales = {
        "step": [10.0] * 34 + [50.0] * 26,
        "young": [3.0] * 14,
        "too young": [3.0] * 13,
    }
    folder = write_tables(tmp_path, **make_series_tables(sales))
    rows = to_sorted_pandas(backtests.rolling_model_backtest(spark, folder))
    fold_sizes = rows.groupby(["sku", "fold", "train_rows"]).size().to_dict()
    assert fold_sizes == {("step", k, 60 - 13 * k): 13 for k in (1, 2, 3, 4)} | {
        ("young", 1, 1): 13
    }
    assert (rows.query("sku == 'step' and fold >= 2")[PREDICTION_COLUMNS] == 10).all(
        axis=None
    )
    assert (rows.query("sku == 'step' and fold == 1").predicted_xgb == 50).all()


def test_pooled_model_beats_the_naive_forecast(spark, larger_dir):
    rows = to_sorted_pandas(forecasting.forecast_pooled_model(spark, larger_dir))
    assert_tables_equal(
        rows.iloc[:, :5], panel_of(larger_dir).query("n - t <= 13")[rows.columns[:5]]
    )
    assert_publishable(rows.predicted)
    log_values = np.log1p(rows[["sales", "naive", "predicted"]].clip(lower=0))
    errors = log_values.sub(log_values.sales, axis=0).pow(2).sum()
    assert errors.predicted < 0.75 * errors.naive


def test_pooled_model_predicts_zero_without_history(spark, tmp_path):
    folder = write_tables(tmp_path, **make_series_tables({"new": [4.0, 5.0]}))
    assert list(
        to_sorted_pandas(forecasting.forecast_pooled_model(spark, folder)).predicted
    ) == [0, 0]


def test_intervals_are_calibrated_and_beat_fixed_quantiles(spark, larger_dir):
    rows = to_sorted_pandas(forecasting.forecast_intervals(spark, larger_dir))
    panel = panel_of(larger_dir)
    assert_tables_equal(
        rows.iloc[:, :3], panel.query("t > cut")[[*KEY_COLUMNS, "sales"]]
    )
    assert rows.eval("0 <= p10 <= p50 <= p90").all()
    assert (
        rows.eval("sales < p10").mean() < 0.12
        and rows.eval("sales > p90").mean() < 0.12
    )

    def pinball_loss(forecast, quantile):
        residuals = rows.sales - forecast
        return np.maximum(quantile * residuals, (quantile - 1) * residuals).sum()

    for percentile in (10, 50, 90):
        baseline = (
            panel.query("t <= cut")
            .groupby("sku")
            .sales.quantile(percentile / 100)
            .clip(lower=0)
        )
        model_loss = pinball_loss(rows[f"p{percentile}"], percentile / 100)
        assert model_loss < 0.8 * pinball_loss(rows.sku.map(baseline), percentile / 100)


@pytest.mark.parametrize(
    "job", ["forecast_pooled_model", "forecast_intervals", "forecast_arima"]
)
def test_one_step_forecasts_ignore_current_and_later_sales(spark, tmp_path, job):
    rng = np.random.default_rng(3)
    sales = {f"sku {k}": list(100 + rng.normal(0, 3, 80).cumsum()) for k in range(4)}
    sales["short"] = [2.0, 3.0]
    modified_sales = sales | {"sku 0": sales["sku 0"][:-4] + [0.0, 5000.0, -8.0, 70.0]}
    folders = (
        write_tables(tmp_path / name, **make_series_tables(rows))
        for name, rows in [("before", sales), ("after", modified_sales)]
    )
    before, after = (
        to_sorted_pandas(getattr(forecasting, job)(spark, folder)) for folder in folders
    )
    is_changed = (before != after).drop(columns="sales").any(axis=1)
    assert list(before[is_changed].index) == list(
        before.query("sku == 'sku 0'").index[-3:]
    )


@pytest.mark.parametrize(
    "job", ["forecast_pooled_model", "forecast_intervals", "forecast_arima"]
)
def test_degenerate_series_still_get_forecasts(spark, awkward_dir, job):
    rows = to_sorted_pandas(getattr(forecasting, job)(spark, awkward_dir))
    assert {"constant", "linear", "only returns", "stopped", "last 8"} <= set(rows.sku)
    assert_publishable(rows.iloc[:, -1])


def test_arima_identifies_simulated_processes(spark, tmp_path):
    rng = np.random.default_rng(5)
    shocks = rng.normal(0, 2, 400)
    promo_flags = (rng.random(400) < 0.2).astype(int)
    ar1_series = np.convolve(shocks, 0.7 ** np.arange(80))[:400]
    sales = {
        "autoregression": 100 + 30 * promo_flags + ar1_series,
        "moving average": 100 + np.convolve(shocks, [1, 0.8])[:400],
        "random walk": 500 + shocks.cumsum(),
    }
    tables = make_series_tables(sales, {"autoregression": promo_flags})
    rows = to_sorted_pandas(
        forecasting.forecast_arima(spark, write_tables(tmp_path, **tables))
    )
    fits = rows.groupby("sku").first()
    assert fits[["p", "d", "q"]].values.tolist() == [[1, 0, 0], [0, 0, 1], [0, 1, 0]]
    assert list(fits.promo_effect) == [pytest.approx(30, abs=1), 0, 0]
    error_std = (rows.predicted - rows.sales).groupby(rows.sku).std()
    assert (error_std < 1.1 * shocks[280:].std()).all()


def test_arima_differences_short_trends_and_respects_max_order(spark, tmp_path):
    trend = 10 * np.arange(1, 28) + np.random.default_rng(0).normal(0, 1, 27)
    folder = write_tables(
        tmp_path, **make_series_tables({"26 weeks": trend[:26], "27 weeks": trend})
    )
    rows = to_sorted_pandas(forecasting.forecast_arima(spark, folder))
    mae = (rows.predicted - rows.sales).abs().groupby(rows.sku).mean()
    assert (rows.d > 0).all() and (mae < 3).all()
    constrained = to_sorted_pandas(
        forecasting.forecast_arima(spark, folder, max_order=(0, 1, 0))
    )
    assert set(zip(constrained.p, constrained.d, constrained.q)) == {(0, 1, 0)}


def test_arima_beats_the_naive_forecast(spark, larger_dir):
    rows = to_sorted_pandas(forecasting.forecast_arima(spark, larger_dir)).merge(
        panel_of(larger_dir)
    )
    assert (rows.predicted - rows.sales).abs().sum() < 0.95 * (
        rows.naive - rows.sales
    ).abs().sum()


@pytest.mark.parametrize(
    "n_skus, n_weeks, promoted", [(1, 60, 0), (200, 100, 25), (200, 150, 0)]
)
def test_intervals_stay_calibrated_on_stationary_sales_and_unseen_regimes(
    spark, tmp_path, n_skus, n_weeks, promoted
):
    rng = np.random.default_rng(0)
    sales = {str(k): rng.poisson(100, n_weeks).astype(float) for k in range(n_skus)}
    promos = {sku: (rng.random(promoted) < 0.25).astype(int) for sku in sales}
    folder = write_tables(tmp_path, **make_series_tables(sales, promos))
    rows = to_sorted_pandas(forecasting.forecast_intervals(spark, folder))
    if n_skus == 1:
        # Three of the 17 holdout weeks exceed even the true p90, so evaluate on many new samples.
        rows = pd.concat([rows] * 1000).assign(sales=rng.poisson(100, 1000 * len(rows)))
    below, above, relative_loss = compute_interval_scores(rows, panel_of(folder))
    assert (rows.p90 - rows.p10 > 10).all()
    assert below <= 0.15 and above <= 0.15 and relative_loss <= 1


def test_forests_trained_on_capped_and_rolling_history_use_features(spark, sample_dir):
    panel = panel_of(sample_dir)
    train = panel.query("t <= cut")
    features = panel[[*KEY_COLUMNS, "promo_flag", "season"]]
    mean, std = (train.groupby("sku").sales.transform(stat) for stat in ("mean", "std"))
    capped = train.assign(sales=train.sales.clip(mean - 3 * std, mean + 3 * std))
    rows = to_sorted_pandas(
        forecasting.forecast_capped_history(spark, sample_dir)
    ).merge(features)
    assert_forest_uses_features(rows, capped)
    rows = to_sorted_pandas(backtests.rolling_model_backtest(spark, sample_dir)).merge(
        features
    )
    folds = rows[["sku", "fold", "train_rows"]].drop_duplicates().merge(panel)
    assert_forest_uses_features(rows, folds.query("t < train_rows"), ["sku", "fold"])


def test_forests_trained_on_full_history_use_features(spark, larger_dir):
    scenarios = to_sorted_pandas(forecasting.promo_scenario_forecast(spark, larger_dir))
    predictions_by_flag = enumerate(
        [scenarios.predicted_base, scenarios.predicted_promo]
    )
    for rows in (
        pd.concat(
            scenarios.assign(promo_flag=flag, predicted_rf=values)
            for flag, values in predictions_by_flag
        ),
        to_sorted_pandas(forecasting.forecast_future_weeks(spark, larger_dir)),
        to_sorted_pandas(live.stream_promo_forecasts(spark, larger_dir)),
    ):
        assert_forest_uses_features(rows, panel_of(larger_dir))
