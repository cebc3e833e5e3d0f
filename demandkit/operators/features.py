"""Feature engineering: season dummies, lags, missing values and the chronological split."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    lag,
    lit,
    size,
    sort_array,
    stack,
    zeroifnull,
)

from demandkit.functions.numbers import finite_or_null
from demandkit.learners.examples import MISSING_SENTINEL
from demandkit.operators.series import sku_time_window, full_series_window

TRAIN_PERCENT = 70
LAG_COLUMNS = ["lag_1", "lag_2", "lag_3", "lag_4"]


def build_features(
    panel: DataFrame,
    train_percent: float = TRAIN_PERCENT,
    extras: Sequence[str] = (),
    overlap: bool = True,
) -> DataFrame:
    """Add lags and the train/test split, and fill missing lags and `extras` with the sentinel."""
    matrix = with_split(with_lags(panel), train_percent, overlap)
    return fill_missing_with_sentinel(matrix, [*LAG_COLUMNS, *extras])


def with_split(
    panel: DataFrame, train_percent: float = TRAIN_PERCENT, overlap: bool = True
) -> DataFrame:
    """Add cut (`train_percent` of n, rounded half to even) and the flags is_train and is_test.

    Test rows start at row cut. By default that row is also a training row, so scoring should exclude
    it. With `overlap=False` it is only a test row, and each SKU keeps at least one training row.
    """
    if not 0 <= train_percent <= 100:
        raise ValueError(
            f"train_percent must lie between 0 and 100, not {train_percent}"
        )
    cut_expr = f"int(rint(n * double({train_percent}) / 100))"
    if not overlap:
        cut_expr = f"greatest({cut_expr}, 1)"
    return panel.withColumn("cut", expr(cut_expr)).withColumns(
        {
            "is_train": expr("t <= cut" if overlap else "t < cut"),
            "is_test": expr("t >= cut"),
        }
    )


def with_lags(panel: DataFrame) -> DataFrame:
    """Add lag_1 to lag_4: the SKU's sales that many rows earlier, null before its launch."""
    window = sku_time_window()
    lags = {name: lag("sales", k).over(window) for k, name in enumerate(LAG_COLUMNS, 1)}
    return panel.withColumns(lags)


def fill_missing_with_sentinel(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace null, NaN and infinite values in `columns` with the sentinel -999."""
    sentinel = lit(MISSING_SENTINEL)
    return df.withColumns(
        {name: coalesce(finite_or_null(col(name)), sentinel) for name in columns}
    )


def get_season_levels(seasons: Column) -> Column:
    """Sort a SKU's set of `seasons` and drop the first, which is the reference level.

    Each SKU has its own levels, so seasons never need to be collected across all SKUs.
    """
    return F.slice(sort_array(seasons), 2, size(seasons))


def season_code(season: Column) -> Column:
    """Return the 1-based index of `season` in the row's season_levels, or 0 if it is absent."""
    return zeroifnull(array_position("season_levels", season)).cast("int")


def season_code_map() -> Column:
    """Return a map from each of the row's season_levels to its `season_code`."""
    return expr(
        "map_from_arrays(season_levels, transform(season_levels, (_, at) -> at + 1))"
    )


def with_season_dummies(matrix: DataFrame) -> DataFrame:
    """Add season_levels, n_levels, the dummy-encoded season_dummies and the row's season_level."""
    return (
        matrix.withColumn("seasons", collect_set("season").over(full_series_window()))
        .withColumn("season_levels", get_season_levels(col("seasons")))
        .withColumns(
            {"code": season_code(col("season")), "n_levels": size("season_levels")}
        )
        .selectExpr(
            "* EXCEPT (seasons, code)",
            "IF(code > 0, season, NULL) AS season_level",
            """IF(code > 0, array_repeat(0, code - 1) || array(1), array())
               || array_repeat(0, n_levels - code) AS season_dummies""",
        )
    )


def numeric_features(model: str, extras: Sequence[str] = ()) -> list[str]:
    """Return the numeric features of 'rf' or 'xgb'. The 'rf' list is a prefix of the 'xgb' list."""
    return ["promo_flag", *extras, *(LAG_COLUMNS if model == "xgb" else [])]


def feature_names(model: str, extras: Sequence[str] = ()) -> Column:
    """Return a model's feature names for the row's SKU, in the order that the model uses."""
    numeric = lit(numeric_features(model, extras))
    return concat(
        numeric, expr("transform(season_levels, level -> 'season_' || level)")
    )


def model_features(series: DataFrame, extras: Sequence[str] = ()) -> DataFrame:
    """Expand (sku, season_levels) to one row per SKU and model, with its feature names."""
    stack_args = (
        arg for m in ("rf", "xgb") for arg in (lit(m), feature_names(m, extras))
    )
    stacked = stack(lit(2), *stack_args).alias("model", "features")
    return series.select("sku", stacked)
