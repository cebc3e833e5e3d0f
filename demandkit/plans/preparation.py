"""Data preparation jobs that build the panel and model input from the three feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub, expr, rint, weekday

from demandkit.functions.numbers import finite_or_null
from demandkit.operators import continuous, features
from demandkit.operators.audits import find_null_key_rows
from demandkit.operators.features import LAG_COLUMNS, TRAIN_PERCENT
from demandkit.operators.forecasts import pack_series
from demandkit.operators.panel import build_panel, build_aggregated_panel
from demandkit.plans.inputs import (
    load_model_input,
    read_order_lines,
    read_feeds,
    load_season_panel,
)
from demandkit.session import run_concurrently
from demandkit.sources.runs import Run
from demandkit.sources.tables import PROMOS, RESTATEMENTS, SALES


def densify_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand sales to a dense SKU-by-week grid for tools that need equal-length series."""
    return continuous.dense_sales(SALES.read(spark, data_dir))


def distinct_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key the promotion feed by SKU and deduplicate it, preserving rows with conflicting flags."""
    return continuous.distinct_promotions(PROMOS.read(spark, data_dir))


def continuous_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each SKU to all reported weeks since its first sale, zero-filling the gaps."""
    return continuous.number_duplicates(SALES.read(spark, data_dir))


def merge_promo_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join promotions and seasons to gap-filled sales, keeping every conflicting combination."""
    sales, promos, calendar = read_feeds(spark, data_dir)
    return continuous.join_promos_and_seasons(
        continuous.fill_missing_weeks(sales), promos, calendar
    )


def prepare_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the panel: one row per SKU and week since launch, with sales, promotion and season.

    Writes `panel` and `rejected_rows`, which holds the input rows with a null SKU or week.
    """
    sales, promos, calendar = read_feeds(spark, data_dir)
    with Run.start(spark, output_dir, "prepare_panel") as run:
        panel, _ = run_concurrently(
            spark,
            lambda: run.write_by_sku(
                "panel", build_panel(sales, promos, calendar), ["t"]
            ),
            lambda: run.write(
                "rejected_rows", find_null_key_rows(sales, promos, calendar)
            ),
        )
    return panel


def select_series(
    spark: SparkSession, data_dir: str, skus: DataFrame | None = None
) -> DataFrame:
    """Return the full panel series for `skus`, which defaults to all restated SKUs."""
    skus = RESTATEMENTS.read(spark, data_dir) if skus is None else skus
    return build_panel(*read_feeds(spark, data_dir), skus=skus)


def native_key_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a panel of order lines with native product keys, week start dates and integer units."""
    lines = read_order_lines(spark, data_dir).select(
        col("sku").alias("l_partkey"),
        date_sub("day", weekday("day")).alias("week_start"),
        rint(finite_or_null(col("quantity"))).try_cast("long").alias("units"),
    )
    return build_aggregated_panel(
        lines, key="l_partkey", week="week_start", sales="units"
    )


def feature_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_percent: float = TRAIN_PERCENT,
) -> DataFrame:
    """Build the model input: promotion flag, season dummies, four lags and the train/test split.

    Writes `matrix`, whose `season_dummies` column has a 0/1 indicator per season level of the SKU,
    and `model_features`, which lists each model's features in order.
    """
    base_columns = [
        "sku",
        "iso_week",
        "sales",
        "promo_flag",
        "season_level",
        "n_levels",
    ]
    columns = [*base_columns, *LAG_COLUMNS, "is_train", "is_test"]
    features_df = features.with_season_dummies(
        load_model_input(spark, data_dir, train_percent)
    )
    with Run.start(spark, output_dir, "feature_matrix") as run:
        stored_df = run.write_by_sku(
            "matrix", features_df.select(*columns, "t", "season_dummies"), ["t"]
        )
        levels_agg = expr("sort_array(collect_set(season_level)) AS season_levels")
        sku_levels_df = stored_df.select("sku", "season_level").distinct()
        run.write(
            "model_features",
            features.model_features(sku_levels_df.groupBy("sku").agg(levels_agg)),
        )
    return stored_df.select(columns)


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ordered feature columns of each SKU's random forest and boosted tree models."""
    return (
        features.model_features(pack_series(load_season_panel(spark, data_dir)))
        .selectExpr("sku", "model", "posexplode(features) AS (index, feature)")
        .selectExpr("sku", "model", "index + 1 AS place", "feature")
    )
