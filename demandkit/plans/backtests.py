"""Jobs that evaluate forecasts against actual sales."""

from pyspark.sql import DataFrame, SparkSession

from demandkit.operators import (
    evaluation,
    forecasts,
    hindsight,
    linear_models,
    patterns,
    smoothing,
    stock,
)
from demandkit.operators.features import build_features, with_split
from demandkit.plans.inputs import load_full_panel, load_model_input, load_sales_panel
from demandkit.session import cached
from demandkit.sources.runs import Run
from demandkit.sources.tables import RESTATEMENTS, SALES


def baseline_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five baseline forecasts for each hold-out week, as benchmarks for the models."""
    return evaluation.simple_forecasts(with_split(load_full_panel(spark, data_dir)))


def smoothing_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the four smoothing spans from every past week, at three horizons."""
    return smoothing.backtest_spans(load_sales_panel(spark, data_dir))


def forecast_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score both models per SKU on the hold-out weeks. Writes scored_forecasts."""
    holdout_df = evaluation.out_of_sample_forecasts(load_model_input(spark, data_dir))
    with Run.start(spark, output_dir, "forecast_accuracy") as run:
        return evaluation.score_models(
            run.write_by_sku("scored_forecasts", holdout_df, ["iso_week"])
        )


def forecast_exceptions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag the hold-out weeks whose sales are far above or below both forecasts.

    Writes verdicts (all rows) and exceptions (only the flagged rows, for planners to review).
    """
    holdout_df = evaluation.out_of_sample_forecasts(
        load_model_input(spark, data_dir), ["promo_flag", "train_sd"]
    )
    flagged_df = evaluation.flag_anomalies(holdout_df)
    with Run.start(spark, output_dir, "forecast_exceptions") as run:
        verdicts_df = run.write("verdicts", flagged_df)
        run.write_by_sku(
            "exceptions", verdicts_df.filter("verdict != 'normal'"), ["iso_week"]
        )
    return verdicts_df


def champion_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one forecast per hold-out week, from the most accurate model up to that week."""
    holdout_df = evaluation.out_of_sample_forecasts(
        load_model_input(spark, data_dir), keep=["t", "naive"]
    )
    return evaluation.select_champion_models(holdout_df)


def model_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the model families on the same hold-out weeks, separately for each demand class.

    Writes forecasts, with one row per SKU and hold-out week and one column per model family.
    """
    panel = load_full_panel(spark, data_dir)
    features_df = build_features(panel)
    trees_df = evaluation.out_of_sample_forecasts(
        features_df, keep=["naive"]
    ).selectExpr(
        "sku",
        "iso_week",
        "sales",
        "naive",
        "predicted_rf AS rf",
        "predicted_xgb AS xgb",
    )
    ridge_df = linear_models.ridge_forecasts(features_df).selectExpr(
        "sku", "iso_week", "predicted ridge"
    )
    arima_df = linear_models.arima_forecasts(features_df).selectExpr(
        "sku", "iso_week", "predicted arima"
    )
    classes_df = patterns.classify_demand(panel).select("sku", "demand_class")
    joined_df = evaluation.join_forecasts(trees_df, ridge_df, arima_df).join(
        classes_df, "sku"
    )
    with Run.start(spark, output_dir, "model_leaderboard") as run, cached(panel):
        forecasts_df = run.write("forecasts", joined_df)
    return evaluation.rank_models(
        forecasts_df, ["naive", "rf", "xgb", "ridge", "arima"], "demand_class"
    )


def rolling_model_backtest(
    spark: SparkSession, data_dir: str, folds: int = 4
) -> DataFrame:
    """Backtest both models over the latest quarters, refitting before each."""
    return forecasts.rolling_backtest(load_model_input(spark, data_dir), folds)


def tune_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search eight boosting configurations on each SKU's training weeks, and flag the best."""
    return forecasts.grid_search_boosting(load_model_input(spark, data_dir))


def point_in_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each past week from the data as of its start, and again from the latest data."""
    sales_df = SALES.plus(loaded_at="timestamp_ntz").read(spark, data_dir)
    restatements_df = RESTATEMENTS.read(spark, data_dir)
    return hindsight.point_in_time_forecasts(
        load_sales_panel(spark, data_dir), sales_df, restatements_df
    )


def replenishment_backtest(
    spark: SparkSession, data_dir: str, lead_weeks: int = 4, service_level: float = 0.95
) -> DataFrame:
    """Simulate replenishment over each SKU's hold-out weeks, and report service and stock levels."""
    return stock.simulate_replenishment(
        with_split(load_sales_panel(spark, data_dir)), lead_weeks, service_level
    )
