"""Materialize the panel once as a bucketed table and run downstream jobs from that table only."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, expr

from demandkit.operators.features import build_features
from demandkit.operators.panel import build_panel
from demandkit.operators.series import pack_sales
from demandkit.operators.smoothing import with_ewma
from demandkit.operators.stationarity import check_stationarity
from demandkit.plans.forecasting import write_forecasts
from demandkit.plans.inputs import read_feeds
from demandkit.session import run_concurrently
from demandkit.sources.runs import Run
from demandkit.sources.sku_tables import (
    SkuTable,
    choose_bucket_count,
    open_table,
    store_table,
)

PANEL_TABLE = "demand_panel"


def shared_panel_jobs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = PANEL_TABLE,
) -> DataFrame:
    """Save the panel as a named table, then compute EWMA, stationarity and forecasts from it.

    Returns one row per SKU summarizing the outputs.
    """
    panel = store_panel(*read_feeds(spark, data_dir), table, output_dir)
    return _summarize(panel, _write_outputs(panel, output_dir))


def store_panel(
    sales: DataFrame,
    promos: DataFrame,
    calendar: DataFrame,
    table: str = PANEL_TABLE,
    output_dir: str | None = None,
) -> SkuTable:
    """Build the panel with one partition per bucket and overwrite the table with it."""
    num_buckets = choose_bucket_count(
        sales.select(approx_count_distinct("sku")).first()[0]
    )
    panel = build_panel(sales, promos, calendar, partitions=num_buckets)
    return store_table(panel, table, num_buckets, output_dir)


def run_panel_jobs(
    spark: SparkSession, table: str = PANEL_TABLE, output_dir: str | None = None
) -> Run:
    """Write `ewma`, `stationarity` and `forecasts` from a stored panel without any shuffle."""
    return _write_outputs(open_table(spark, table, output_dir), output_dir)


def _write_outputs(panel: SkuTable, output_dir: str | None) -> Run:
    spark = panel.rows.sparkSession
    sales = panel.rows.select("sku", "iso_week", "sales", "t", "n")
    stationarity_df = check_stationarity(pack_sales(sales))
    with Run.start(spark, output_dir, f"{panel.name}_jobs", panel.buckets) as run:
        run_concurrently(
            spark,
            lambda: write_forecasts(run, build_features(panel.rows)),
            lambda: run.write_by_sku(
                "ewma", with_ewma(sales).drop("t", "n"), ["iso_week"]
            ),
            lambda: run.write_by_sku("stationarity", stationarity_df, ["d"]),
        )
    return run


def _summarize(panel: SkuTable, run: Run) -> DataFrame:
    def agg_by_sku(df: DataFrame, *agg_exprs: str) -> DataFrame:
        return df.groupBy("sku").agg(*map(expr, agg_exprs))

    latest_exprs = (
        f"max_by(predicted_{model}, iso_week) AS last_{model}"
        for model in ("rf", "xgb")
    )
    return (
        agg_by_sku(panel.rows, "int(count(*)) AS n", "sum(sales) AS total_sales")
        .join(
            agg_by_sku(run.read("ewma"), "max_by(ewma_13, iso_week) AS last_ewma_13"),
            "sku",
        )
        .join(
            run.read("stationarity").filter("d = 1")["sku", "is_stationary"],
            "sku",
            "left",
        )
        .join(
            agg_by_sku(
                run.read("forecasts"), "int(count(*)) forecast_rows", *latest_exprs
            ),
            "sku",
            "left",
        )
        .fillna({"forecast_rows": 0})
    )
