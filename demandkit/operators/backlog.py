"""Weekly order backlog: demand that is ordered but not yet shipped at the end of each week."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, date_diff, explode, expr

from demandkit.functions.numbers import finite_or_zero
from demandkit.operators.intervals import interval_join
from demandkit.operators.week_axis import week_axis
from demandkit.session import prepare_for_skew_join, task_count
from demandkit.sources.folders import materialize

# Weeks are counted from this Monday.
_EPOCH_MONDAY = "DATE '1969-12-29'"


def weekly_backlog(order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return open_lines, open_orders, open_units and oldest_days per product and week_start.

    Takes `order_lines` (order_id, product, shipped_on, quantity) and `orders` (order_id,
    ordered_on). A line is open in a week if it was ordered by that Sunday and ships after it. Lines
    missing an order, a product or either date are ignored. The output only includes weeks in which
    a valid line was ordered or shipped. Missing or infinite quantities count as 0.

    Only the open intervals are shuffled. They are joined to their weeks and aggregated in one stage.
    """
    intervals = materialize(_aggregate_open_intervals(order_lines, orders))
    active_weeks = intervals.select(
        explode(array("order_week", "ship_week")).alias("iso_week")
    )
    weeks = broadcast(week_axis(active_weeks).selectExpr("iso_week AS week"))
    open_intervals = intervals.filter("order_week < ship_week").repartition(
        task_count(order_lines), "product"
    )
    week_start = expr(f"date_add({_EPOCH_MONDAY}, 7 * week)")
    return (
        interval_join(open_intervals, weeks, "order_week", "ship_week", "week")
        .groupBy("product", "week")
        .agg(
            *(
                F.sum(name).alias(f"open_{name}")
                for name in ("lines", "orders", "units")
            ),
            (date_diff(week_start, F.min("ordered_on")) + 6).alias("oldest_days"),
        )
        .withColumn("week", week_start)
        .withColumnRenamed("week", "week_start")
    )


def _aggregate_open_intervals(order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Pre-aggregate by product, order week and ship week to bound the row count of hot keys.

    An order stays open for a product until its last line ships, so it is counted only in that ship
    week. This turns the distinct order count into a plain sum.
    """
    last_ship_week = F.max("ship_week").over(Window.partitionBy("order_id", "product"))
    shipments = (
        order_lines.dropna(subset=["order_id", "product", "shipped_on"])
        .groupBy("order_id", "product", _epoch_week("shipped_on").alias("ship_week"))
        .agg(
            count("*").alias("lines"),
            F.sum(finite_or_zero(col("quantity"))).alias("units"),
        )
        .withColumn("orders", (col("ship_week") == last_ship_week).cast("long"))
    )
    return (
        prepare_for_skew_join(shipments)
        .join(orders.dropna(subset="ordered_on"), "order_id")
        .groupBy("product", _epoch_week("ordered_on").alias("order_week"), "ship_week")
        .agg(
            *(F.sum(name).alias(name) for name in ("lines", "orders", "units")),
            F.min("ordered_on").alias("ordered_on"),
        )
    )


def _epoch_week(date_col: str) -> Column:
    return expr(f"int(floor(date_diff({date_col}, {_EPOCH_MONDAY}) / 7))")
