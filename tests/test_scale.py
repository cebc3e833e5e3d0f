"""Test that physical plans scale to large inputs and hot keys don't cause partition skew."""

import re

import pytest

from demandkit.operators.continuous import join_promos_and_seasons, fill_missing_weeks
from demandkit.operators.panel import build_panel, select_series
from demandkit.plans import inputs
from demandkit.plans.catalog import discover_jobs
from demandkit.session import TASK_BYTES_SETTING, task_count
from demandkit.sources.folders import Scratch
from demandkit.sources.runs import Run
from demandkit.sources.tables import SALES
from tests.support import (
    collect_plan_metrics,
    get_physical_plan,
    recorded,
    count_scanned_rows,
)

# Expected number of Python UDF calls per batch of series for each per-SKU job.
EXPECTED_PYTHON_CALLS = {
    **dict.fromkeys(
        ["lagged_differences", "cap_outliers", "ewma_smoothing", "promo_lift"], 0
    ),
    **dict.fromkeys(
        ["season_box_stats", "season_outlier_weeks", "seasonal_decomposition"], 0
    ),
    **dict.fromkeys(
        ["baseline_forecasts", "smoothing_backtest", "safety_stock_levels"], 0
    ),
    **dict.fromkeys(["promo_episodes", "zero_sales_runs", "intermittent_forecast"], 0),
    **dict.fromkeys(
        ["adf_test", "difference_acf", "difference_pacf", "autocorrelation_screen"], 1
    ),
    **dict.fromkeys(
        ["forecast_random_forest", "forecast_boosted_trees", "forecast_arima"], 1
    ),
    **dict.fromkeys(
        ["feature_importance", "promo_scenario_forecast", "demand_level_shifts"], 1
    ),
    **{"price_elasticity": 0, "smooth_unreported_weeks": 1, "demand_cycles": 1},
    "forecast_level_bands": 1,
    **dict.fromkeys(["forecast_capped_history", "rolling_model_backtest"], 2),
}


def make_skewed_sales(spark):
    """Return 300,000 rows for one hot SKU-week, plus 1,000 SKU-weeks with two rows each."""
    return spark.range(0, 302_000, numPartitions=8).selectExpr(
        "id AS row_no",
        "IF(id < 2000, string(id % 100), 'hot') AS sku",
        "int(IF(id < 2000, id DIV 200, 9)) AS iso_week",
        "double(id % 97 + 1) AS sales",
    )


@pytest.mark.parametrize("name", EXPECTED_PYTHON_CALLS)
def test_per_sku_jobs_shuffle_by_sku_once_and_make_expected_udf_calls(
    spark, sample_dir, name
):
    plan = get_physical_plan(discover_jobs()[name](spark, sample_dir))
    assert len(re.findall(r"Exchange hashpartitioning\(sku#\d+, iso_week#", plan)) == 1
    assert len(re.findall(r"Exchange hashpartitioning\(sku#", plan)) == 2
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert (
        len(set(re.findall(r"pythonUDF\d+#\d+", plan))) == EXPECTED_PYTHON_CALLS[name]
    )


def test_scans_prune_columns_and_push_down_sku_filter(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    plan = get_physical_plan(
        select_series(inputs.load_full_panel(session, sample_dir), "wanted")
    )
    assert not re.search("unit_price|store_count|discount_pct|loaded_at", plan)
    assert "EqualTo(sku,wanted)" in plan and "EqualTo(ean,wanted)" in plan


def test_top_movers_apply_window_group_limit_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(discover_jobs()["top_weekly_movers"](spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_panel_aggregates_hot_key_before_shuffling(spark):
    shuffle_record_counts = collect_plan_metrics(
        build_panel(make_skewed_sales(spark)), "Exchange", "shuffleRecordsWritten"
    )
    assert 1000 < max(shuffle_record_counts) < 1100


def test_row_preserving_joins_split_skewed_partitions(spark):
    session = spark.newSession()
    for setting, value in {
        "autoBroadcastJoinThreshold": -1,
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "adaptive.advisoryPartitionSizeInBytes": "100k",
    }.items():
        session.conf.set(f"spark.sql.{setting}", value)
    sales = make_skewed_sales(session)
    promos = sales.selectExpr("sku AS ean", "iso_week", "1 AS promo_flag")
    calendar = session.range(10).selectExpr("int(id) AS iso_week", "'WINTER' AS season")
    joined_df = join_promos_and_seasons(fill_missing_weeks(sales), promos, calendar)
    assert len(joined_df.toArrow()) == 302_000
    assert get_physical_plan(joined_df).count("Join(skew=true)") == 3


@pytest.mark.parametrize(
    "name", ["continuous_sales", "merge_promo_season", "densify_sales"]
)
def test_sales_are_scanned_at_most_twice(spark, sample_dir, name):
    with recorded(Scratch, "write") as write_calls:
        result_df = discover_jobs()[name](spark, sample_dir)
    dfs = [result_df, *(df for _, df, _ in write_calls)]
    scanned_rows = sum(count_scanned_rows(df, mentioning="weekly_sales") for df in dfs)
    assert 0 < scanned_rows <= 2 * SALES.read(spark, sample_dir).count()


def test_diagnostics_aggregate_each_series_once(spark, sample_dir, monkeypatch):
    original_write = Run.write_by_sku
    aggregate_counts = {}

    def spy_write(run, name, df, *args):
        uncached_plan = get_physical_plan(df).partition("InMemoryTableScan")[0]
        aggregate_counts[name] = uncached_plan.count("Aggregate(")
        return original_write(run, name, df, *args)

    monkeypatch.setattr(Run, "write_by_sku", spy_write)
    discover_jobs()["sku_diagnostics"](spark, sample_dir)
    assert (
        aggregate_counts["acf"]
        == aggregate_counts["pacf"]
        == aggregate_counts["stationarity"]
        == 0
    )


def test_task_count_scales_with_input_size(spark, sample_dir, larger_dir):
    session = spark.newSession()
    session.conf.set(TASK_BYTES_SETTING, "10000")
    small_count, large_count = (
        task_count(SALES.read(session, data_dir))
        for data_dir in (sample_dir, larger_dir)
    )
    assert large_count > 4 * small_count > 4 * task_count(session)
    assert re.search(
        rf"\(sku#\d+, {large_count}\)",
        get_physical_plan(inputs.load_sales_panel(session, larger_dir)),
    )


def test_champion_selection_has_no_unused_or_interpreted_expressions(spark, sample_dir):
    plan = get_physical_plan(discover_jobs()["champion_forecast"](spark, sample_dir))
    post_fit_plan = plan.partition("ArrowEvalPython")[0]
    assert "stddev" not in plan and "lambdafunction" not in post_fit_plan


def test_forecast_exceptions_plan_excludes_naive_forecast(spark, sample_dir, tmp_path):
    with recorded(Run, "write") as write_calls:
        discover_jobs()["forecast_exceptions"](spark, sample_dir, str(tmp_path))
    [(_, _, written_df, _)] = write_calls
    assert "naive" not in get_physical_plan(written_df)
