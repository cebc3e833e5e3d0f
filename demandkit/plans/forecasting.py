"""Model training and forecasting jobs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from demandkit.learners.arima import MAX_ORDER
from demandkit.learners.boosting import BoostingParams
from demandkit.operators import (
    boosted_explanations,
    explanations,
    forecasts,
    linear_models,
    pooled,
    smoothing,
    stored_models,
    tree_rules,
)
from demandkit.operators.features import TRAIN_PERCENT, build_features, with_split
from demandkit.operators.outliers import with_capped_sales
from demandkit.operators.panel import build_panel
from demandkit.operators.reports import SKU_WEEK
from demandkit.operators.state_space import (
    fit_levels,
    level_forecasts,
    build_reported_panel,
)
from demandkit.operators.week_axis import week_axis
from demandkit.plans.inputs import (
    load_full_panel,
    load_model_input,
    load_promo_panel,
    read_feeds,
    load_sales_panel,
)
from demandkit.sources.runs import Run
from demandkit.sources.tables import CALENDAR, PROMOS, SALES


def forecast_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_percent: float = TRAIN_PERCENT,
    overlap: bool = True,
) -> DataFrame:
    """Fit a random forest and boosted trees per SKU and write their holdout forecasts as CSV.

    The first holdout week is also the last training week, unless `overlap` is False.
    """
    features_df = build_features(
        load_full_panel(spark, data_dir), train_percent, overlap=overlap
    )
    with Run.start(spark, output_dir, "forecast_demand") as run:
        return write_forecasts(run, features_df)


def publish_current_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    backfill: Sequence[str] = ("2024-10-01",),
) -> DataFrame:
    """Publish forecasts to the job's stable location and compare them with the previous run.

    First backfills one run per timestamp in `backfill`, using only the rows loaded before it.
    Returns the current forecasts joined with the previously published values, where available.
    """
    job = "publish_current_forecasts"
    timestamped_tables = (
        table.plus(loaded_at="timestamp_ntz") for table in (SALES, PROMOS)
    )
    sales, promos = (table.read(spark, data_dir) for table in timestamped_tables)
    calendar = CALENDAR.read(spark, data_dir)

    def publish(predicate: str) -> None:
        panel = build_panel(sales.filter(predicate), promos.filter(predicate), calendar)
        with Run.start(spark, output_dir, job) as run:
            write_forecasts(run, build_features(panel))

    def read_current_forecasts() -> DataFrame:
        return Run.latest(spark, output_dir, job).read("forecasts")

    for cutoff in sorted(map(datetime.fromisoformat, backfill)):
        publish(f"loaded_at < TIMESTAMP_NTZ '{cutoff}'")
    try:
        previous_df = read_current_forecasts()
    except FileNotFoundError:
        previous_df = None
    publish("true")
    previous_values_df = (previous_df or read_current_forecasts().limit(0)).selectExpr(
        *SKU_WEEK,
        "sales previous_sales",
        "predicted_rf previous_rf",
        "predicted_xgb previous_xgb",
    )
    return read_current_forecasts().join(previous_values_df, SKU_WEEK, "left")


def write_forecasts(
    run: Run, features_df: DataFrame, extras: Sequence[str] = ()
) -> DataFrame:
    """Write both models' holdout forecasts to the CSV table `forecasts` and return it."""
    forecasts_df = forecasts.holdout_forecasts(features_df, extras=extras)
    return run.write_by_sku("forecasts", forecasts_df, ["iso_week"], "csv")


def forecast_random_forest(
    spark: SparkSession, data_dir: str, train_percent: float = TRAIN_PERCENT
) -> DataFrame:
    """Forecast holdout weeks with a per-SKU random forest on promotion and season features."""
    return forecasts.holdout_forecasts(
        load_model_input(spark, data_dir, train_percent), ["rf"]
    )


def forecast_boosted_trees(
    spark: SparkSession, data_dir: str, train_percent: float = TRAIN_PERCENT
) -> DataFrame:
    """Forecast holdout weeks one step ahead with per-SKU boosted trees that also use lags."""
    return forecasts.holdout_forecasts(
        load_model_input(spark, data_dir, train_percent), ["xgb"]
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the promotion and season features by importance for each SKU."""
    return forecasts.rank_features(load_model_input(spark, data_dir))


def explain_forest_forecasts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decompose random forest forecasts into a base value plus promotion and season contributions.

    Writes `forests`, then computes `explanations` from the persisted models.
    """
    forests = explanations.fit_forests(with_split(load_full_panel(spark, data_dir)))
    job = "explain_forest_forecasts"
    with Run.start(spark, output_dir, job) as run, explanations.use_small_batches(
        spark
    ):
        explanations_df = explanations.explain_forecasts(
            run.write_models("forests", forests)
        )
        return run.write_by_sku(
            "explanations", explanations_df, ["iso_week", "variable"]
        )


def explain_boosted_forecasts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decompose boosted forecasts into a base value plus promotion, lag and season contributions.

    Writes `models`, then computes `explanations` from the persisted models.
    """
    models = boosted_explanations.fit_models(load_model_input(spark, data_dir))
    job = "explain_boosted_forecasts"
    with Run.start(spark, output_dir, job) as run, explanations.use_small_batches(
        spark
    ):
        explanations_df = boosted_explanations.explain_forecasts(
            run.write_models("models", models)
        )
        return run.write_by_sku("explanations", explanations_df, ["iso_week"])


def assortment_tree_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rounds: int = 10,
    depth: int = 5,
    rate: float = 0.3,
) -> DataFrame:
    """Train one boosted tree model on all SKUs and write its splits as human-readable rules."""
    rules = tree_rules.fit_rules(
        load_model_input(spark, data_dir), BoostingParams(rounds, depth, rate)
    )
    with Run.start(spark, output_dir, "assortment_tree_rules") as run:
        return run.write("rules", rules)


def forecast_extra_features(
    spark: SparkSession,
    data_dir: str,
    extras: Sequence[str] | None = None,
    train_percent: float = TRAIN_PERCENT,
) -> DataFrame:
    """Run both models with the feeds' extra numeric columns as additional features.

    `extras` selects a subset of those columns; by default all are used.
    """
    feeds = read_feeds(spark, data_dir)
    tables = (SALES, PROMOS, CALENDAR)
    numeric_cols = [
        name
        for table, feed in zip(tables, feeds)
        for name in table.further_numbers(feed)
    ]
    extras = numeric_cols if extras is None else list(extras)
    if invalid_cols := [name for name in extras if numeric_cols.count(name) != 1]:
        raise ValueError(
            f"{invalid_cols} must each be a further numeric column of exactly one feed"
        )

    # Alias the extra columns to avoid name collisions with internal columns.
    aliases = {name: f"extra_{index}" for index, name in enumerate(extras)}
    renamed_feeds = (feed.withColumnsRenamed(aliases) for feed in feeds)
    alias_cols = list(aliases.values())
    features_df = build_features(
        build_panel(*renamed_feeds, alias_cols), train_percent, alias_cols
    )
    forecasts_df = forecasts.holdout_forecasts(
        features_df, extras=alias_cols, keep=alias_cols
    )
    return forecasts_df.withColumnsRenamed(dict(zip(alias_cols, aliases)))


def forecast_capped_history(
    spark: SparkSession, data_dir: str, deviations: float = 3
) -> DataFrame:
    """Cap each series' outliers based on its training-set dispersion, then run both models."""
    panel = with_split(load_full_panel(spark, data_dir)).selectExpr("*", "sales AS raw")
    capped_df = with_capped_sales(panel, {"sales": deviations}, measured_on="is_train")
    return forecasts.holdout_forecasts(
        build_features(capped_df), keep=["raw"]
    ).selectExpr(
        "sku",
        "iso_week",
        "raw AS sales",
        "sales AS capped_sales",
        "predicted_rf",
        "predicted_xgb",
    )


def forecast_future_weeks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, horizon: int = 13
) -> DataFrame:
    """Fit both models on each SKU's full history and forecast the next `horizon` weeks.

    Writes `models`, then computes `forecasts` from the persisted models and planned promotions.
    """
    sales, promos, calendar = read_feeds(spark, data_dir)
    models = stored_models.fit_models(
        build_features(build_panel(sales, promos, calendar))
    )
    weeks = stored_models.future_weeks(calendar, week_axis(sales), horizon)
    with Run.start(spark, output_dir, "forecast_future_weeks") as run:
        forecasts_df = stored_models.forecast_ahead(
            run.write("models", models), weeks, promos
        )
        return run.write_by_sku("forecasts", forecasts_df, ["iso_week"])


def promo_scenario_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each SKU's weekly sales per season, with and without a promotion."""
    return stored_models.promo_scenarios(load_model_input(spark, data_dir))


def forecast_pooled_model(
    spark: SparkSession, data_dir: str, holdout_weeks: int = 13
) -> DataFrame:
    """Train one model across all SKUs and forecast the latest weeks one step ahead."""
    return pooled.pooled_forecasts(load_promo_panel(spark, data_dir), holdout_weeks)


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast lower, middle and upper demand quantiles for each holdout week."""
    return pooled.quantile_forecasts(with_split(load_promo_panel(spark, data_dir)))


def forecast_linear_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the holdout weeks with a ridge autoregression per SKU."""
    return linear_models.ridge_forecasts(load_model_input(spark, data_dir))


def forecast_arima(
    spark: SparkSession, data_dir: str, max_order: Sequence[int] = MAX_ORDER
) -> DataFrame:
    """Forecast with ARIMA and a promotion regressor, using each SKU's diagnostics for the order."""
    return linear_models.arima_forecasts(
        with_split(load_promo_panel(spark, data_dir)), max_order
    )


def fit_smoothing_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best smoothing span per SKU and use it to forecast the next week."""
    return smoothing.select_best_spans(load_sales_panel(spark, data_dir))


def forecast_level_bands(
    spark: SparkSession, data_dir: str, weeks: int = 13, coverage: float = 0.8
) -> DataFrame:
    """Forecast from reported weeks only, with intervals that widen since each SKU's last report."""
    return level_forecasts(
        fit_levels(build_reported_panel(SALES.read(spark, data_dir))), weeks, coverage
    )


def intermittent_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast intermittent demand with Croston's method (smooth sizes and intervals separately)."""
    return smoothing.croston_forecasts(load_sales_panel(spark, data_dir))
