"""Per-SKU random forest and gradient boosting fits, and their holdout forecasts.

Spark builds the features and packs each SKU's rows into arrays; the learners then fit a whole batch
of SKUs per call. Everything runs in the panel's existing partitions, without another shuffle.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    posexplode,
    rint,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    zeroifnull,
    zip_with,
)

from demandkit.functions.numbers import array_sum, finalize_prediction
from demandkit.learners.boosting import BoostingParams
from demandkit.learners.fits import boosted_forecast, forest_forecast
from demandkit.learners.forest import Forest, forest_importance
from demandkit.operators.features import (
    feature_names,
    season_code_map,
    get_season_levels,
    numeric_features,
)

MODELS = ("rf", "xgb")
IMPORTANCE_FOREST = Forest(trees=200, min_split_rows=2, all_columns=True)


def pack_series(
    matrix: DataFrame,
    features: Sequence[str] = (),
    keep: Sequence[str] = (),
    **figures: Column,
) -> DataFrame:
    """Return one row per SKU: season_levels, the aggregates in `figures` and two arrays sorted by t.

    `weeks` holds iso_week, sales, season and the columns in `features` and `keep`. `history` holds
    the same rows in the learners' input format: sales, the season code and the `features`.
    """
    fields = dict.fromkeys(["t", "iso_week", "sales", "season", *features, *keep])
    # Spark interprets a struct inside collect_list or transform, but uses codegen for explode and zip.
    week = explode(array(struct(*(f"`{name}`" for name in fields))))
    figures |= {
        "weeks": sort_array(collect_list("packed_week")),
        "season_levels": get_season_levels(collect_set("season")),
    }
    weeks = col("weeks")
    # In a lambda, a map lookup is much faster than an array search. The map comes from an explode,
    # since Spark would inline a plain expression into the lambda and re-evaluate it for every week.
    codes = transform(
        weeks.season, lambda season: zeroifnull(col("level_codes")[season])
    )
    history = arrays_zip(
        weeks.sales.alias("sales"),
        codes.alias("season_code"),
        *(
            weeks[name].cast("array<double>").alias(f"x{i}")
            for i, name in enumerate(features)
        ),
    )
    return (
        matrix.withColumn("packed_week", week)
        .groupBy("sku")
        .agg(*(agg_expr.alias(name) for name, agg_expr in figures.items()))
        .withColumn("level_codes", explode(array(season_code_map())))
        .withColumn("history", history)
        .drop("level_codes")
    )


def pack_train_test_series(
    matrix: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Run `pack_series`, split `history` into `train` and `test`, and slice `weeks` like `test`."""
    sizes = {
        f"n_{split}": expr(f"int(count_if(is_{split}))") for split in ("train", "test")
    }
    return pack_series(matrix, features, keep, **sizes).selectExpr(
        "sku",
        "season_levels",
        "n_train",
        "n_test",
        "slice(history, 1, n_train) AS train",
        "slice(history, -greatest(n_test, 1), n_test) AS test",
        "slice(weeks, -greatest(n_test, 1), n_test) AS weeks",
    )


def holdout_forecasts(
    matrix: DataFrame,
    models: Sequence[str] = MODELS,
    extras: Sequence[str] = (),
    keep: Sequence[str] = (),
    forest: Forest = Forest(),
    boosting: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Fit `models` on each SKU's training rows and predict its test rows, one column per model.

    The forest ('rf') uses promotion, season and `extras`. The boosted trees ('xgb') also use the
    actual lags, so their forecast is one step ahead. Returns sku, iso_week, sales, the matrix
    columns in `keep`, and predicted_<model>.
    """
    features = numeric_features("xgb" if "xgb" in models else "rf", extras)
    series = pack_train_test_series(matrix, features, keep).filter("n_test > 0")
    predicted = _fit_and_predict(series, models, extras, forest, boosting)
    return predicted.select(
        "sku", "iso_week", "sales", *keep, *(f"predicted_{m}" for m in models)
    )


def rolling_backtest(
    matrix: DataFrame, n_folds: int = 4, fold_weeks: int = 13
) -> DataFrame:
    """Refit both models before each of the last `n_folds` blocks of weeks and predict the block.

    Fold 1 is the latest. All series end in the same week, so folds are counted back from the end.
    """
    splits = (
        pack_series(matrix, numeric_features("xgb"))
        .withColumn("fold", expr(f"explode(sequence(1, {n_folds}))"))
        .withColumn("train_rows", expr(f"size(history) - fold * {fold_weeks}"))
        .filter("train_rows > 0")
        .withColumns(
            {
                "train": expr("slice(history, 1, train_rows)"),
                "test": expr(f"slice(history, train_rows + 1, {fold_weeks})"),
                "weeks": expr(f"slice(weeks, train_rows + 1, {fold_weeks})"),
            }
        )
    )
    return _fit_and_predict(splits, MODELS, (), Forest(), BoostingParams()).select(
        "sku",
        "iso_week",
        "fold",
        "train_rows",
        "sales",
        "predicted_rf",
        "predicted_xgb",
    )


def _fit_and_predict(
    splits: DataFrame,
    models: Sequence[str],
    extras: Sequence[str],
    forest: Forest,
    boosting: BoostingParams,
) -> DataFrame:
    """Fit on each row's train array, predict its test array, and explode to one row per week."""
    n_numeric = len(numeric_features("rf", extras))
    n_levels = size("season_levels")
    raw_predictions = {
        "rf": forest_forecast(
            splits.sparkSession, "train", "test", n_levels, n_numeric, forest
        ),
        "xgb": boosted_forecast(splits.sparkSession, "train", "test", boosting)[0],
    }
    final_predictions = {
        f"predicted_{m}": finalize_prediction(expr(f"{m}[place]")) for m in models
    }
    return (
        splits.withColumns({model: raw_predictions[model] for model in models})
        .selectExpr("*", "posexplode(weeks) AS (place, week)")
        .select("*", "week.*")
        .withColumns(final_predictions)
    )


def rank_features(matrix: DataFrame, params: Forest = IMPORTANCE_FOREST) -> DataFrame:
    """Rank promotion and each season level by forest feature importance per SKU, highest first."""
    importances = forest_importance(
        "train", size("season_levels"), n_numeric=1, settings=params
    )
    scored = zip_with(
        "shares",
        feature_names("rf"),
        lambda importance, name: struct(
            (-rint(importance * 100)).alias("points"), name.alias("name")
        ),
    )
    return (
        pack_train_test_series(matrix, numeric_features("rf"))
        .withColumn("shares", importances)
        .select("sku", posexplode(sort_array(scored)).alias("index", "feature"))
        .selectExpr(
            "sku",
            "feature.name AS variable",
            "abs(feature.points) / 100 AS importance",
            "index + 1 AS place",
        )
    )


def grid_search_boosting(
    matrix: DataFrame,
    depths: Sequence[int] = (5, 6),
    rate_percents: Sequence[int] = (10, 30),
    rounds: Sequence[int] = (10, 100),
) -> DataFrame:
    """Validate each parameter combination on the last 30% of a SKU's training rows; flag the best.

    Ties go to fewer rounds, then lower depth, then the lower learning rate. Combinations that
    differ only in their number of rounds share one fit.
    """
    rounds = sorted(set(rounds))

    def rmse(forecasts: Column) -> Column:
        squared_errors = zip_with(
            forecasts, "test.sales", lambda x, actual: (x - actual) ** 2
        )
        return sqrt(array_sum(squared_errors) / size("test"))

    param_grid, trials = [], []
    for depth, rate in product(depths, rate_percents):
        param_grid.append(BoostingParams(rounds[-1], depth, rate / 100))
        for n_rounds in rounds:
            predictions = col("paths")[len(trials)]
            error = rmse(transform(predictions, finalize_prediction)).alias("rmse")
            param_exprs = (
                f"{depth} AS max_depth",
                f"{rate} AS rate_pct",
                f"{n_rounds} AS rounds",
            )
            trials.append(struct(*map(expr, param_exprs), error))

    staged_predictions = boosted_forecast(
        matrix.sparkSession, "train", "test", *param_grid, stages=rounds[:-1]
    )
    rank_window = Window.partitionBy("sku").orderBy(
        "rmse", "rounds", "max_depth", "rate_pct"
    )
    return (
        pack_train_test_series(matrix, numeric_features("xgb"))
        .filter("n_train >= 2")
        .selectExpr(
            "*",
            "int(n_train * 7 DIV 10) AS fit_rows",
            "n_train - fit_rows AS check_rows",
        )
        .selectExpr(
            "sku",
            "fit_rows",
            "check_rows",
            "slice(train.sales, fit_rows, check_rows) AS previous",
            "slice(train, fit_rows + 1, check_rows) AS test",
            "slice(train, 1, fit_rows) AS train",
        )
        .withColumn("paths", staged_predictions)
        .withColumn("naive_rmse", rmse(col("previous")))
        .select("*", inline(array(*trials)))
        .select(
            "sku",
            "max_depth",
            "rate_pct",
            "rounds",
            "fit_rows",
            "check_rows",
            "naive_rmse",
            "rmse",
            (row_number().over(rank_window) == 1).alias("is_best"),
        )
    )
