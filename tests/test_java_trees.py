"""Test that jobs train trees in Java and that results are bit-identical to the NumPy backend."""

import inspect
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from demandkit.learners import fits
from demandkit.learners.boosting import BoostingParams
from demandkit.learners.forest import Forest
from demandkit.operators.forecasts import pack_series
from demandkit.plans.catalog import discover_jobs
from demandkit.session import settings_applied
from tests.support import get_physical_plan, recorded, make_series_tables, write_tables

ROWS_SCHEMA = (
    "array<struct<sales double, season_code int, x0 double, x1 double, x2 double>>"
)
BOTH_FORECASTERS = {"BoostedForecast", "ForestForecast"}
EXPECTED_JAVA_CALLS = {
    "publish_current_forecasts": BOTH_FORECASTERS,
    "tune_boosted_trees": {"BoostedForecast"},
    "forecast_extra_features": BOTH_FORECASTERS,
    "refresh_changed_forecasts": BOTH_FORECASTERS,
    "forecast_future_weeks": {"BoostedModel", "ForestTable"},
    "model_leaderboard": BOTH_FORECASTERS,
    "champion_forecast": BOTH_FORECASTERS,
    "forecast_demand": BOTH_FORECASTERS,
    "shared_panel_jobs": BOTH_FORECASTERS,
    "forecast_accuracy": BOTH_FORECASTERS,
    "forecast_capped_history": BOTH_FORECASTERS,
    "forecast_boosted_trees": {"BoostedForecast"},
    "forecast_exceptions": BOTH_FORECASTERS,
}


@pytest.fixture(scope="module")
def series(spark):
    """Build series of 1 to 300 training rows, with ties, missing values and extreme scales."""
    rng, rows = np.random.default_rng(3), []
    for n in (1, 2, 3, 5, 9, 20, 70, 300):
        for scale in (0, 1, 0.37, 1e-310, 1e150):
            sales = (rng.poisson(6, n + 9) - 2.0) * scale
            features = [
                rng.choice([0, 0, 1, 3], n + 9),
                np.roll(sales, 1),
                rng.random(n + 9),
            ]
            features = np.where(
                rng.random((3, n + 9)) < [[0], [0.1], [0.4]], -999.0, features
            )
            features[0, -2:] = 2
            n_levels = int(rng.integers(5))
            season_codes = rng.integers(n_levels + 1, size=n + 9).tolist()
            weeks = list(zip(sales.tolist(), season_codes, *features.tolist()))
            rows.append((weeks[:n], weeks[n - 1 :], n_levels))
    return spark.createDataFrame(
        rows, f"train {ROWS_SCHEMA}, test {ROWS_SCHEMA}, levels int"
    ).coalesce(1)


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    sales = {"a": [3.0, 5.0, 4.0, 8.0, 2.0, 6.0, 7.0, 1.0, 9.0, 4.0]}
    return write_tables(tmp_path_factory.mktemp("tiny"), **make_series_tables(sales))


def run_java_and_numpy(df, learner, *args, **kwargs):
    spark = df.sparkSession
    java_col = learner(spark, *args, **kwargs)
    with settings_applied(spark, {fits.JAVA_TREES_CONF: "false"}):
        numpy_col = learner(spark, *args, **kwargs)
    return zip(*df.select(java_col.alias("java"), numpy_col.alias("numpy")).collect())


@pytest.mark.parametrize("name", EXPECTED_JAVA_CALLS)
def test_jobs_train_trees_with_java_udfs(spark, tiny_dir, tmp_path, name):
    job = discover_jobs()[name]
    output_args = (
        [str(tmp_path)] if "output_dir" in inspect.signature(job).parameters else []
    )
    with recorded(fits._JAVA_UDFS, "call") as calls:
        job(spark, tiny_dir, *output_args)
    assert EXPECTED_JAVA_CALLS[name] <= {udf_name for _, udf_name, *_ in calls}


def test_boosted_forecasts_match_across_backends(series):
    trials = BoostingParams(), BoostingParams(12, 1, 1.0), BoostingParams(5, 12, 0.1)
    java, numpy = run_java_and_numpy(
        series, fits.boosted_forecast, "train", "test", *trials, stages=[1, 10]
    )
    assert java == numpy


def test_forest_forecasts_match_across_backends(series):
    inputs = "train", "test", col("levels")
    java, numpy = run_java_and_numpy(series, fits.forest_forecast, *inputs, 1, Forest())
    assert java == numpy


def test_tuning_indexes_each_series_once_for_all_trials(spark, tiny_dir):
    plan = get_physical_plan(discover_jobs()["tune_boosted_trees"](spark, tiny_dir))
    assert (
        len(set(re.findall(r"pythonUDF\d+#\d+", plan)))
        == plan.count("BoostedForecast(")
        == 1
    )


@pytest.mark.parametrize(
    "settings", [Forest(), Forest(7, 8, 2, 1, all_columns=True, seed=5)]
)
def test_forest_forecasts_with_extra_features_match_across_backends(series, settings):
    inputs = "train", "test", col("levels")
    java, numpy = run_java_and_numpy(series, fits.forest_forecast, *inputs, 3, settings)
    assert java == numpy


def test_serialized_models_match_across_backends(series):
    java, numpy = run_java_and_numpy(
        series, fits.boosted_model, "train", BoostingParams(rounds=20)
    )
    assert list(map(zlib.decompress, java)) == list(map(zlib.decompress, numpy))
    java, numpy = run_java_and_numpy(
        series, fits.forest_table, "train", col("levels"), Forest()
    )
    assert java == numpy


def test_pack_series_builds_no_structs_in_interpreted_expressions(spark):
    rows = [
        ("a", 1, 8, 5.0, "WINTER", 1),
        ("a", 2, 9, 6.0, None, 0),
        ("a", 0, 7, 4.0, "AUTUMN", 0),
    ]
    schema = "sku string, t int, iso_week int, sales double, season string, `a.b` int"
    packed = pack_series(spark.createDataFrame(rows, schema), ["a.b"])
    assert not re.search(
        r"(collect_list|lambdafunction)\((named_)?struct", get_physical_plan(packed)
    )
    assert packed.first().history == [(4.0, 0, 0.0), (5.0, 1, 1.0), (6.0, 0, 0.0)]


def test_forest_splits_only_nodes_reached_by_prediction_rows(spark, series):
    settings = Forest(trees=1, max_depth=6, all_columns=True)
    fits.forest_forecast(spark, "train", "test", col("levels"), 3, settings)
    loader = spark._jsparkSession.sharedState().jarClassLoader()

    def new_java_instance(class_name, *args):
        constructors = loader.loadClass(
            f"demandkit.TreeFunctions${class_name}"
        ).getDeclaredConstructors()
        constructors[0].setAccessible(True)
        return constructors[0].newInstance(
            spark._jvm.java.util.ArrayList(list(args)).toArray()
        )

    def get_java_field(obj, name):
        field = obj.getClass().getDeclaredField(name)
        field.setAccessible(True)
        return field.get(obj)

    def count_nodes(prediction_rows):
        columns = fits._index(
            "train", prediction_rows, n_numeric=3
        ), fits._forest_params_struct(settings, col("levels"))
        non_constant_series = series.filter(
            "size(train) = 300 AND array_max(train.sales) > 1"
        )
        row = non_constant_series.select(*columns)._jdf.first()
        indexed_series = new_java_instance("Series", row.get(0))
        forest = new_java_instance(
            "Forest",
            indexed_series,
            row.get(1),
            get_java_field(indexed_series, "asked"),
        )
        return get_java_field(get_java_field(forest, "nodes"), "size")

    assert (
        count_nodes(F.slice("test", 1, 1))
        <= 2 * settings.max_depth + 1
        < count_nodes("train")
    )


def test_threshold_and_extreme_values_route_identically_across_backends(spark):
    values = [-999.0, -1e308, -1.0, 1.0, 3.0, 1e308]
    train = [
        (float(k * k % 11), k % 2, values[k % 6], values[k % 5], 0.0) for k in range(60)
    ]
    boundary_values = [*values, -1.7e308, -5e-324, -0.0, 0.0, 5e-324, 2.0, 1.7e308]
    test = [
        (0.0, code, x, y, 0.0)
        for code in range(4)
        for x in boundary_values
        for y in boundary_values
    ]
    df = spark.createDataFrame(
        [(train, test)], f"train {ROWS_SCHEMA}, test {ROWS_SCHEMA}"
    )
    java, numpy = run_java_and_numpy(
        df, fits.boosted_forecast, "train", "test", BoostingParams(rounds=20)
    )
    assert java == numpy
    java, numpy = run_java_and_numpy(
        df, fits.forest_forecast, "train", "test", lit(3), 3, Forest(20)
    )
    assert java == numpy
