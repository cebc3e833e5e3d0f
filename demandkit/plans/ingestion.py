"""Ingestion jobs that convert raw files and order lines into weekly feeds."""

from pyspark.sql import DataFrame, SparkSession

from demandkit.operators.assortment import weekly_sales_from_lines
from demandkit.plans.inputs import read_order_lines
from demandkit.sources.csv_feeds import (
    PROMO_FEED,
    SALES_FEED,
    SEASON_FEED,
    flag_duplicates,
    parse_deliveries,
    store_feed,
)
from demandkit.sources.runs import Run
from demandkit.sources.tables import PROMO_FILES, SALES_FILES, SEASON_FILES


def ingest_sales_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw sales files into typed rows and quarantine invalid lines.

    Writes `sales` and `rejected_sales`, and returns all lines with their status.
    """
    lines = parse_deliveries(SALES_FILES.read(spark, data_dir), SALES_FEED)
    with Run.start(spark, output_dir, "ingest_sales_csv") as run:
        return store_feed(run, lines, SALES_FEED).drop("line")


def ingest_promo_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw promotion files into typed rows and flag duplicates of earlier lines.

    Writes the deduplicated `promos` and `rejected_promos`, and returns all lines.
    """
    lines = parse_deliveries(PROMO_FILES.read(spark, data_dir), PROMO_FEED)
    flagged_df = flag_duplicates(lines, list(PROMO_FEED.headers))
    with Run.start(spark, output_dir, "ingest_promo_csv") as run:
        return store_feed(run, flagged_df, PROMO_FEED, skip_if="is_repeat").drop("line")


def ingest_season_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw calendar files and flag each week's first line, which takes precedence.

    Writes `seasons` and `rejected_seasons`, and returns all lines.
    """
    lines = parse_deliveries(SEASON_FILES.read(spark, data_dir), SEASON_FEED)
    with Run.start(spark, output_dir, "ingest_season_csv") as run:
        stored_df = store_feed(run, flag_duplicates(lines, ["iso_week"]), SEASON_FEED)
    return stored_df.selectExpr(
        "* EXCEPT (line, is_repeat)", "NOT is_repeat AS is_first"
    )


def order_lines_to_weekly_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate shipped order lines by product and ISO week.

    Writes `totals` and `sales_feed`, a CSV copy in the format that sales ingestion expects.
    """
    lines = read_order_lines(spark, data_dir)
    with Run.start(spark, output_dir, "order_lines_to_weekly_sales") as run:
        totals = run.write("totals", weekly_sales_from_lines(lines))
        feed = totals.select(*SALES_FEED.headers).toDF(*SALES_FEED.headers.values())
        run.write("sales_feed", feed, "csv")
    return totals
