"""Forecast evaluation: baselines, error metrics, anomaly detection and model selection."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lag,
    least,
    lit,
    row_number,
    stddev_samp,
    when,
    zeroifnull,
)

from demandkit.functions.numbers import error_metrics, non_negative
from demandkit.operators.forecasts import holdout_forecasts
from demandkit.operators.reports import SKU_WEEK
from demandkit.operators.series import (
    sku_time_window,
    preceding_window,
    full_series_window,
)
from demandkit.operators.smoothing import with_ewma


def simple_forecasts(split_panel: DataFrame) -> DataFrame:
    """Compute five baseline forecasts for each test row of a panel split by `with_split`.

    They are last week, the same week last year, the mean of the last four weeks, the smoothed
    level, and the training mean for the same promotion flag and season.
    """
    window = sku_time_window()
    train_sales = expr("IF(is_train, sales, NULL)")
    cell_window = Window.partitionBy("sku", "promo_flag", "season")
    forecasts = {
        "naive": lag("sales").over(window),
        "seasonal_naive": lag("sales", 52).over(window),
        "lag_mean": avg("sales").over(preceding_window(4)),
        "smoothed": lag("ewma_13").over(window),
        "cell_mean": coalesce(
            avg(train_sales).over(cell_window),
            avg(train_sales).over(full_series_window()),
        ),
    }
    return (
        with_ewma(split_panel, [13])
        .withColumns(forecasts)
        .filter("is_test")
        .select("sku", "iso_week", "sales", *forecasts)
        .withColumns({name: non_negative(col(name)) for name in forecasts})
    )


def out_of_sample_forecasts(
    matrix: DataFrame, keep: Sequence[str] = ("t", "promo_flag", "naive", "train_sd")
) -> DataFrame:
    """Return both models' forecasts for the rows excluded from training, ready for evaluation.

    Besides t and promo_flag they include naive (last week's sales, clipped at 0) and train_sd (the
    sample standard deviation of the SKU's training sales). Spark can't prune these columns once
    they are packed for fitting, so a caller that needs only some should list them in `keep`.
    """
    enriched = matrix.withColumns(
        {
            "naive": non_negative(col("lag_1")),
            "train_sd": stddev_samp(expr("IF(is_train, sales, NULL)")).over(
                full_series_window()
            ),
            "is_test": expr("NOT is_train"),
        }
    )
    return holdout_forecasts(enriched, keep=keep)


def score_models(forecasts: DataFrame) -> DataFrame:
    """Compute error metrics and the naive MAE per SKU and model from `out_of_sample_forecasts`."""
    return (
        forecasts.selectExpr(
            "*",
            "stack(2, 'rf', predicted_rf, 'xgb', predicted_xgb) AS (model, predicted)",
        )
        .groupBy("sku", "model")
        .agg(
            expr("int(count(*)) AS n_weeks"),
            expr("sum(abs(sales)) AS abs_sales"),
            expr("avg(abs(naive - sales)) AS naive_mae"),
            *error_metrics(col("predicted"), col("sales")),
        )
    )


def flag_anomalies(forecasts: DataFrame, n_std: float = 2) -> DataFrame:
    """Flag `out_of_sample_forecasts` rows whose sales are far above or below both predictions."""
    return (
        forecasts.selectExpr("*", f"greatest({n_std} * train_sd, 0.01) AS allowance")
        .selectExpr(
            "*",
            "sales - greatest(predicted_rf, predicted_xgb) - allowance AS above",
            "least(predicted_rf, predicted_xgb) - sales - allowance AS below",
        )
        .selectExpr(
            "sku",
            "iso_week",
            "sales",
            "promo_flag",
            "allowance",
            "predicted_rf",
            "predicted_xgb",
            "IF(above > 0, 'above', IF(below > 0, 'below', 'normal')) AS verdict",
            "greatest(above, below, 0) AS excess",
        )
    )


def select_champion_models(forecasts: DataFrame) -> DataFrame:
    """For each `out_of_sample_forecasts` row, select the model with the lowest error on prior rows.

    Ties go to the boosted trees, then the forest, then the naive forecast.
    """
    candidates = {"xgb": "predicted_xgb", "rf": "predicted_rf", "naive": "naive"}
    cumulative_errors = {
        f"{name}_errors": zeroifnull(
            F.sum(expr(f"abs({column} - sales)")).over(preceding_window())
        )
        for name, column in candidates.items()
    }
    is_best = [
        col(error_col) <= least(*cumulative_errors) + 1e-6
        for error_col in cumulative_errors
    ]

    def select_best(values: Iterable[Column]) -> Column:
        first, *others = zip(is_best, values)
        return reduce(lambda acc, case: acc.when(*case), others, when(*first))

    return forecasts.withColumns(cumulative_errors).select(
        "sku",
        "iso_week",
        "sales",
        "naive",
        "predicted_rf",
        "predicted_xgb",
        select_best(map(lit, candidates)).alias("champion"),
        select_best(map(col, candidates.values())).alias("forecast"),
    )


def join_forecasts(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Left-join forecast tables to the first on SKU and week, adding only their new columns."""
    for other in others:
        new_columns = [
            column for column in other.columns if column not in first.columns
        ]
        first = first.join(other.select(*SKU_WEEK, *new_columns), SKU_WEEK, "left")
    return first


def rank_models(forecasts: DataFrame, models: Sequence[str], by: str) -> DataFrame:
    """Score the forecast columns `models` within each value of `by`, and rank them by MAE.

    Only weeks that all models forecast are scored, so that none gains by skipping hard ones.
    unscored_weeks counts the others.
    """
    all_not_null = " AND ".join(f"{model} IS NOT NULL" for model in models)
    return (
        forecasts.withColumn("sales", expr(f"IF({all_not_null}, sales, NULL)"))
        .unpivot([by, "sales"], list(models), "model", "predicted")
        .groupBy(by, "model")
        .agg(
            count("sales").alias("n_weeks"),
            count_if(isnull("sales")).alias("unscored_weeks"),
            *error_metrics(col("predicted"), col("sales")),
        )
        .withColumn(
            "place", row_number().over(Window.partitionBy(by).orderBy("mae", "model"))
        )
    )
