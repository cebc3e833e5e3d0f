"""Cleaning and deduplication of the raw feeds to one row per SKU and week.

Every reduction here is a plain aggregate, so Spark partially aggregates before the shuffle: even a
skewed catch-all SKU with a third of all rows yields at most one row per week from each input task.
The aggregates can be reapplied to their own output, so new loads and streams can be merged into
stored reports incrementally.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, min_by

from demandkit.functions.numbers import finite_or_zero

SKU_WEEK = ["sku", "iso_week"]

# Schema of `weekly_reports` when called with sales only.
REPORT_SCHEMA = """sku string, iso_week int, row_no bigint, sales double,
                   opening_row_no bigint, opening_sales double"""


def has_non_null_key(key_cols: Sequence[str] = SKU_WEEK) -> Column:
    """Return a predicate that is true when all key columns are non-null."""
    return expr(" AND ".join(f"{column} IS NOT NULL" for column in key_cols))


def get_existing_columns(columns: Sequence[str], df: DataFrame | None) -> list[str]:
    """Return the `columns` that exist in `df`."""
    return [column for column in columns if df is not None and column in df.columns]


def clean_sales(sales: DataFrame) -> DataFrame:
    """Drop rows with a null SKU or week, and replace null, NaN and infinite sales with 0."""
    return sales.filter(has_non_null_key()).withColumn(
        "sales", finite_or_zero(col("sales"))
    )


def clean_promos(promos: DataFrame) -> DataFrame:
    """Rename `ean` to `sku` to match the sales feed, and drop rows with a null SKU or week."""
    return promos.withColumnRenamed("ean", "sku").filter(has_non_null_key())


def first_row_aggregates(order_col: str, *columns: str) -> list[Column]:
    """Return aggregates for the lowest non-null `order_col` and the `columns` of that row."""
    value_exprs = (f"min_by(`{name}`, {order_col}) AS `{name}`" for name in columns)
    return [
        expr(aggregate)
        for aggregate in (f"min({order_col}) AS {order_col}", *value_exprs)
    ]


def first_sales(sales: DataFrame) -> DataFrame:
    """Return each SKU-week's first row (row_no, sales) and its row count (n_rows)."""
    return (
        clean_sales(sales)
        .groupBy(SKU_WEEK)
        .agg(*first_row_aggregates("row_no", "sales"), count("*").alias("n_rows"))
    )


def first_promos(promos: DataFrame) -> DataFrame:
    """Return each SKU-week's first promo_flag (0 if null) and its row count (n_rows)."""
    first_flag = coalesce(min_by("promo_flag", "row_no"), lit(0))
    return (
        clean_promos(promos)
        .groupBy(SKU_WEEK)
        .agg(first_flag.alias("promo_flag"), count("*").alias("n_rows"))
    )


def launch_weeks(sales: DataFrame) -> DataFrame:
    """Return each SKU's launch_week: its first week with non-zero sales, or null if it never sold."""
    launch_week = expr("min(IF(sales != 0, iso_week, NULL)) AS launch_week")
    return clean_sales(sales).groupBy("sku").agg(launch_week)


def launch_weeks_from_reports(reports: DataFrame) -> DataFrame:
    """Return the launch_week of each SKU with non-zero sales, based on its `weekly_reports`."""
    nonzero_reports = reports.filter("opening_row_no IS NOT NULL")
    return nonzero_reports.groupBy("sku").agg(F.min("iso_week").alias("launch_week"))


def week_seasons(calendar: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return each week's season and `extra_cols` from its first calendar row, even if null."""
    by_week = calendar.filter(has_non_null_key(["iso_week"])).groupBy("iso_week")
    return by_week.agg(*first_row_aggregates("row_no", "season", *extra_cols)).drop(
        "row_no"
    )


def weekly_reports(
    sales: DataFrame, promos: DataFrame | None = None, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the panel's inputs to one row for each SKU-week present in either feed.

    - row_no and sales come from its first sales row, and are null if there is none.
    - The same columns prefixed `opening_` come from its first row with non-zero sales. That row
      is used instead if this is the SKU's launch week.
    - promo_row_no and promo_flag come from its first promotion row.
    - Each of `extra_cols` is carried along with the columns of the feed that contains it.

    The feeds are unioned and aggregated together, which avoids a join and its shuffles.
    """
    sales_extra_cols = get_existing_columns(extra_cols, sales)
    promo_extra_cols = get_existing_columns(extra_cols, promos)
    sales_cols = ["row_no", "sales", *sales_extra_cols]
    opening_cols = (
        expr(f"IF(sales != 0, `{name}`, NULL) AS `opening_{name}`")
        for name in sales_cols
    )
    rows = clean_sales(sales).select(*SKU_WEEK, *sales_cols, *opening_cols)
    if promos is not None:
        promo_rows = clean_promos(promos).select(
            *SKU_WEEK, expr("row_no AS promo_row_no"), "promo_flag", *promo_extra_cols
        )
        rows = rows.unionByName(promo_rows, allowMissingColumns=True)
    return merge_reports(rows, sales_extra_cols, promo_extra_cols)


def merge_reports(
    reports: DataFrame,
    sales_extra_cols: Sequence[str] = (),
    promo_extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge rows with the `weekly_reports` schema by SKU and week. Duplicates have no effect."""
    value_cols = ["sales", *sales_extra_cols]
    aggregates = first_row_aggregates("row_no", *value_cols)
    aggregates += first_row_aggregates(
        "opening_row_no", *(f"opening_{name}" for name in value_cols)
    )
    if "promo_flag" in reports.columns:
        aggregates += first_row_aggregates(
            "promo_row_no", "promo_flag", *promo_extra_cols
        )
    return reports.groupBy(SKU_WEEK).agg(*aggregates)
