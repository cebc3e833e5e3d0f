"""Per-SKU time series diagnostic jobs: distribution, autocorrelation, stationarity, trend, level."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.operators import (
    correlograms,
    cycles,
    outliers,
    patterns,
    state_space,
    stationarity,
    trends,
)
from demandkit.operators.differences import plan_diagnostics, with_differences
from demandkit.operators.series import pack_sales
from demandkit.operators.smoothing import with_ewma
from demandkit.plans.inputs import (
    load_full_panel,
    load_sales_panel,
    load_sales_series,
    load_season_panel,
)
from demandkit.session import cached, run_concurrently
from demandkit.sources.runs import Run
from demandkit.sources.tables import SALES

# Per-SKU summary aggregates for each diagnostic table, as {output column: SQL expression}.
_SUMMARY_AGGREGATES = {
    "trend": {"n": "count(*)", "total_sales": "sum(sales)"},
    "season_boxes": {"box_rows": "count(*)", "fliers": "sum(n_fliers)"},
    "stationarity": {
        "adf_rows": "count(*)",
        "stationary_rows": "count_if(is_stationary)",
    },
    "acf": {"acf_rows": "count(*)", "acf_1": "max(IF(d = 1 AND lag = 1, acf, NULL))"},
    "pacf": {
        "pacf_rows": "count(*)",
        "pacf_2": "max(IF(d = 2 AND lag = 2, pacf, NULL))",
    },
    "ewma": {"last_ewma_13": "max_by(ewma_13, iso_week)"},
}


def sku_diagnostics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the six diagnostic tables and return one summary row per SKU."""
    panel = load_season_panel(spark, data_dir)
    with Run.start(spark, output_dir, "sku_diagnostics") as run, cached(panel):
        write_diagnostics(run, panel)
    return _summarize(run)


def write_diagnostics(run: Run, panel: DataFrame) -> None:
    """Write the trend, season_boxes, stationarity, acf, pacf and ewma tables from a cached panel."""

    def write(**tables: tuple[DataFrame, list[str]]) -> None:
        write_tasks = (
            partial(run.write_by_sku, name, *args) for name, args in tables.items()
        )
        run_concurrently(run.spark, *write_tasks)

    def write_series_diagnostics() -> None:
        with cached(pack_sales(panel)) as series:
            write(
                pacf=(correlograms.partial_autocorrelations(series), ["d", "lag"]),
                stationarity=(stationarity.check_stationarity(series), ["d"]),
                acf=(correlograms.autocorrelations(series), ["d", "lag"]),
            )

    def write_panel_diagnostics() -> None:
        sales = panel.select("sku", "iso_week", "sales", "t")
        write(
            ewma=(with_ewma(sales).drop("t"), ["iso_week"]),
            season_boxes=(outliers.season_boxes(panel), ["season"]),
            trend=(sales.drop("t"), ["iso_week"]),
        )

    run_concurrently(run.spark, write_series_diagnostics, write_panel_diagnostics)


def _summarize(run: Run) -> DataFrame:
    table_summaries = (
        run.read(table)
        .groupBy("sku")
        .agg(*(F.expr(f"{expr} AS {c}") for c, expr in aggregates.items()))
        for table, aggregates in _SUMMARY_AGGREGATES.items()
    )
    count_cols = [
        "box_rows",
        "fliers",
        "adf_rows",
        "stationary_rows",
        "acf_rows",
        "pacf_rows",
    ]
    return (
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), table_summaries
        )
        .groupBy("sku")
        .agg(
            F.expr("int(max(n)) AS n"),
            F.expr("max(total_sales) AS total_sales"),
            *(
                F.expr(f"int(coalesce(max({name}), 0)) AS {name}")
                for name in count_cols
            ),
            *(
                F.expr(f"max({name}) AS {name}")
                for name in ("acf_1", "pacf_2", "last_ewma_13")
            ),
        )
    )


def stationarity_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write stationarity test results for each SKU's weekly, monthly and seasonal differences."""
    results = stationarity.check_stationarity(load_sales_series(spark, data_dir))
    with Run.start(spark, output_dir, "stationarity_report") as run:
        return run.write_by_sku("stationarity", results, ["d"])


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the augmented Dickey-Fuller test on each SKU's undifferenced sales."""
    return stationarity.run_unit_root_tests(load_sales_series(spark, data_dir))


def differencing_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the order of differencing at which each SKU's sales test as stationary."""
    return stationarity.differencing_orders(load_sales_series(spark, data_dir))


def lagged_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Difference each series at lags of 1, 2, 4 and 13 rows."""
    return with_differences(load_sales_panel(spark, data_dir)).drop("t", "n")


def diagnostic_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the differences and lags that each SKU's series length supports in each diagnostic."""
    return plan_diagnostics(load_sales_panel(spark, data_dir))


def difference_acf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ACF of each SKU's differenced sales, with 95% confidence bands."""
    return correlograms.autocorrelations(load_sales_series(spark, data_dir))


def difference_pacf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PACF of each SKU's differenced sales, with 95% confidence bands."""
    return correlograms.partial_autocorrelations(load_sales_series(spark, data_dir))


def difference_pacf_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PACF of differenced sales using adjusted autocovariances (denominator n - lag)."""
    return correlograms.partial_autocorrelations(
        load_sales_series(spark, data_dir), adjusted=True
    )


def autocorrelation_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the significant lags in each correlogram and test it against white noise."""
    return correlograms.white_noise_screen(load_sales_series(spark, data_dir))


def ewma_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the EWMA of each series with spans of 2, 4, 8 and 13 weeks."""
    return with_ewma(load_sales_panel(spark, data_dir)).drop("t", "n")


def season_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of weekly sales per SKU and season."""
    return outliers.season_boxes(load_season_panel(spark, data_dir))


def season_outlier_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the weeks that are box plot outliers for their season, with their promotion flag."""
    return outliers.find_season_outliers(load_full_panel(spark, data_dir))


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap each SKU's sales at both three and two standard deviations from its mean."""
    return outliers.with_capped_sales(load_sales_panel(spark, data_dir)).drop("t", "n")


def iterative_outlier_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier limits that are robust to spikes, using iterative three-sigma clipping."""
    return outliers.sigma_clipped_limits(load_sales_panel(spark, data_dir))


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each series of at least two years into trend, annual seasonality and residual."""
    return trends.decompose(load_sales_panel(spark, data_dir))


def sku_trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each SKU's trend, including a slope that is robust to promotion spikes."""
    return trends.trend_slopes(load_sales_panel(spark, data_dir))


def demand_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each series at persistent level shifts, which make earlier weeks unrepresentative."""
    return trends.segment_by_level(load_sales_panel(spark, data_dir))


def demand_pattern_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each SKU's demand as smooth, erratic, intermittent or lumpy."""
    return patterns.classify_demand(load_sales_panel(spark, data_dir))


def smooth_unreported_weeks(
    spark: SparkSession, data_dir: str, span: float = 13
) -> DataFrame:
    """Estimate each week's demand level and its variance, treating unreported weeks as missing."""
    return state_space.smooth_levels(
        state_space.build_reported_panel(SALES.read(spark, data_dir)), span
    )


def demand_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each SKU's dominant cycle, of any period, and test its significance against noise."""
    return cycles.find_dominant_cycles(load_sales_series(spark, data_dir))
