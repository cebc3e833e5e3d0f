"""Data quality jobs that validate the feeds and report data a run would silently drop."""

from pyspark.sql import DataFrame, SparkSession

from demandkit.operators import audits
from demandkit.operators.corrections import (
    match_first_corrections,
    weekly_correction_delays,
)
from demandkit.operators.panel import fill_gaps
from demandkit.operators.patterns import find_zero_sales_runs
from demandkit.operators.reports import weekly_reports
from demandkit.operators.week_axis import week_axis
from demandkit.plans.inputs import read_feeds
from demandkit.session import size_tasks_for
from demandkit.sources.folders import materialize
from demandkit.sources.tables import CALENDAR, PROMOS, RESTATEMENTS, SALES


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each feed's schema and count missing, invalid, duplicate and conflicting rows."""
    report = audits.summarize_feed_quality(*read_feeds(spark, data_dir))
    with size_tasks_for(report):
        return materialize(report)


def duplicate_sales_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate SKU-weeks and the sales dropped by keep-first deduplication."""
    return audits.find_duplicate_weeks(SALES.read(spark, data_dir))


def week_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unreported weeks, invalid week labels and weeks without a season."""
    return audits.check_week_coverage(
        SALES.read(spark, data_dir), CALENDAR.read(spark, data_dir)
    )


def unmatched_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the promotions that have no matching panel row, with the reason."""
    return audits.find_unmatched_promotions(
        SALES.read(spark, data_dir), PROMOS.read(spark, data_dir)
    )


def sku_code_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistently spelled SKU codes, which split a series or break its promotion join."""
    return audits.find_code_variants(
        SALES.read(spark, data_dir), PROMOS.read(spark, data_dir)
    )


def zero_sales_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of zero-sales weeks, which suggest stock-outs, missing reports or delisting."""
    sales = SALES.read(spark, data_dir)
    reports = weekly_reports(sales, PROMOS.read(spark, data_dir))
    return find_zero_sales_runs(fill_gaps(reports, week_axis(sales)))


def correction_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each week's time to first correction, to assess when its sales data is final."""
    sales = SALES.plus(loaded_at="timestamp_ntz").read(spark, data_dir)
    return weekly_correction_delays(
        match_first_corrections(sales, RESTATEMENTS.read(spark, data_dir))
    )
