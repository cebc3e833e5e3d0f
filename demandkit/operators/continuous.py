"""Gap-filled sales joined with promotions and seasons, before deduplication.

The panel keeps one row per SKU and week. The tables here retain what it drops: pre-launch weeks,
duplicate rows and every conflicting combination.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from demandkit.operators.ordering import scan_in_order
from demandkit.operators.panel import fill_gaps
from demandkit.operators.reports import (
    SKU_WEEK,
    clean_promos,
    clean_sales,
    first_row_aggregates,
    first_sales,
    launch_weeks_from_reports,
)
from demandkit.operators.week_axis import week_axis
from demandkit.session import prepare_for_skew_join
from demandkit.sources.folders import materialize


def dense_sales(sales: DataFrame) -> DataFrame:
    """Return a row for every SKU in every week of the axis, including pre-launch weeks.

    sales comes from the SKU-week's first row, and is 0 where is_reported is false.
    """
    filled = fill_gaps(first_sales(sales), week_axis(sales), trim=False)
    return filled.selectExpr(*SKU_WEEK, "isnotnull(row_no) AS is_reported", "sales")


def fill_missing_weeks(sales: DataFrame) -> DataFrame:
    """Keep each SKU's rows from its first non-zero sale onward, and zero-fill missing weeks.

    Returns sku, iso_week, row_no (null in the added rows) and sales.
    """
    first_rows, duplicates = _split_first_and_duplicate_rows(sales)
    return first_rows.unionByName(duplicates)


def number_duplicates(sales: DataFrame) -> DataFrame:
    """Return `fill_missing_weeks` rows with copy_no, their 1-based row_no rank per SKU-week."""
    first_rows, duplicates = _split_first_and_duplicate_rows(sales)
    numbered = scan_in_order(duplicates, SKU_WEEK, ["row_no"])
    return (
        first_rows.withColumn("position", lit(0))
        .unionByName(numbered)
        .selectExpr(*SKU_WEEK, "position + 1 AS copy_no", "row_no", "sales")
    )


def distinct_promotions(promos: DataFrame) -> DataFrame:
    """Return the distinct (sku, iso_week, promo_flag) rows; a null flag is a distinct value."""
    return clean_promos(promos).select(*SKU_WEEK, "promo_flag").distinct()


def join_promos_and_seasons(
    df: DataFrame, promos: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Join each row to every distinct promotion flag (0 if none) and calendar row for its week.

    Both are plain left joins, so Spark broadcasts a side only if it is known to be small, and
    otherwise splits the skewed partitions of a hot SKU-week or week.
    """
    return (
        df.join(prepare_for_skew_join(distinct_promotions(promos)), SKU_WEEK, "left")
        .join(calendar.select("iso_week", "season"), "iso_week", "left")
        .selectExpr(*df.columns, "coalesce(promo_flag, 0) AS promo_flag", "season")
    )


def _split_first_and_duplicate_rows(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows the panel keeps, and the later source rows for the same SKU-weeks.

    One scan aggregates to a row per SKU-week, which yields the week axis, launch weeks and
    duplicate keys. Few SKU-weeks have duplicates, and a second scan fetches their rows. Spark
    broadcasts those keys if they are known to be small, and otherwise splits skewed partitions.
    """
    columns = [*SKU_WEEK, "row_no", "sales"]
    cleaned = clean_sales(sales)
    reports = materialize(
        cleaned.withColumn("opening_row_no", expr("IF(sales != 0, row_no, NULL)"))
        .withColumn("opening_sales", col("sales"))
        .groupBy(SKU_WEEK)
        .agg(
            expr("count(*) AS n_rows"),
            *first_row_aggregates("row_no", "sales"),
            *first_row_aggregates("opening_row_no", "opening_sales"),
        )
    )
    duplicate_keys = (
        reports.filter("n_rows > 1")
        .join(launch_weeks_from_reports(reports), "sku")
        .filter("iso_week >= launch_week")
        .selectExpr(
            *SKU_WEEK, "IF(iso_week = launch_week, opening_row_no, row_no) AS kept_row"
        )
    )
    duplicates = (
        cleaned.join(prepare_for_skew_join(duplicate_keys), SKU_WEEK)
        .filter("row_no > kept_row")
        .select(columns)
    )
    return fill_gaps(reports, week_axis(reports)).select(columns), duplicates
