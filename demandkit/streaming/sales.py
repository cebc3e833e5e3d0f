"""Streaming tables of deduplicated sales per SKU-week and running totals per week."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_diff, expr

from demandkit.functions.weeks import week_start_date
from demandkit.operators.reports import (
    SKU_WEEK,
    clean_sales,
    first_sales,
    has_non_null_key,
    week_seasons,
)
from demandkit.sources.keyed_table import KeyedTable
from demandkit.streaming.runner import StreamRunner


def track_first_sales(
    runner: StreamRunner, sales: DataFrame, calendar: DataFrame
) -> KeyedTable:
    """Maintain deduplicated sales per SKU-week, enriched with the week's season.

    The row with the lowest row_no is kept, regardless of arrival order. Rows with a null SKU or
    week are written to the rejected_sales table.
    """
    schema = "sku string, iso_week int, row_no bigint, sales double, n_rows bigint, season string"
    table = runner.table("first_sales", schema, SKU_WEEK)
    runner.upsert(
        first_sales(sales).join(week_seasons(calendar), "iso_week", "left"), table
    )
    runner.append("rejected_sales", sales.filter(~has_non_null_key()))
    return table


def track_weekly_totals(
    runner: StreamRunner, sales: DataFrame, late_days: int = 14
) -> KeyedTable:
    """Maintain running totals per week, with subtotals for late-arriving rows.

    A row is late if it was loaded `late_days` or more after its week's Monday. The late metrics
    are null if iso_week is not a valid ISO week.
    """
    schema = """iso_week int, n_rows bigint, total_sales double, late_rows bigint,
                late_sales double, last_loaded_at timestamp_ntz"""
    table = runner.table("weekly_totals", schema, ["iso_week"])
    load_delay_days = date_diff(
        col("loaded_at").cast("date"), week_start_date(col("iso_week"))
    )
    totals = (
        clean_sales(sales)
        .withColumn("late", (load_delay_days >= late_days).cast("int"))
        .groupBy("iso_week")
        .agg(
            expr("count(*) AS n_rows"),
            expr("sum(sales) AS total_sales"),
            expr("sum(late) AS late_rows"),
            expr("sum(late * sales) AS late_sales"),
            expr("max(loaded_at) AS last_loaded_at"),
        )
    )
    runner.upsert(totals, table)
    return table
