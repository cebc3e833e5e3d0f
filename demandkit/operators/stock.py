"""Inventory planning on smoothed demand: reorder points and replenishment simulation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    col,
    collect_list,
    count,
    expr,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from demandkit.functions.numbers import array_sum, non_negative, sorted_quantile
from demandkit.operators.series import collect_ordered, following_window
from demandkit.operators.smoothing import with_ewma

# A week counts as a stockout when its lost sales exceed this tolerance.
_STOCKOUT_TOLERANCE = 1e-6


def reorder_points(
    panel: DataFrame, lead_weeks: int = 4, service_level: float = 0.95, span: int = 13
) -> DataFrame:
    """Compute each SKU's reorder point: expected lead-time demand plus safety stock.

    Safety stock is the `service_level` quantile of the forecast shortfall over all past lead times
    (counted in `windows`), using the smoothed forecast at the start of each. It is null for a SKU
    without a complete lead time of history.
    """
    return (
        _with_lead_time_forecasts(panel, lead_weeks, span, last_row="n - 1")
        .groupBy("sku")
        .agg(
            count("shortfall").cast("int").alias("windows"),
            max_by("forecast", "t").alias("lead_demand"),
            _safety_stock(service_level).alias("safety_stock"),
        )
        .withColumn("reorder_point", expr("lead_demand + safety_stock"))
    )


def simulate_replenishment(
    split_panel: DataFrame,
    lead_weeks: int = 4,
    service_level: float = 0.95,
    span: int = 13,
) -> DataFrame:
    """Simulate an order-up-to policy on each SKU's hold-out weeks; return service and stock metrics.

    Safety stock is estimated from the training rows only. Opening stock equals the reorder point.
    Each week, the order placed one lead time ago arrives, demand is filled from stock (unmet demand
    is lost), and a new order raises stock plus open orders to that week's reorder point.
    """
    total_fields = (
        "total_demand",
        "lost_sales",
        "ordered",
        "stockout_weeks",
        "stock_weeks",
    )

    def build_state(stock: Column, orders: Column, totals: list[Column]) -> Column:
        aliased_totals = (
            total.alias(name) for name, total in zip(total_fields, totals)
        )
        return struct(stock.alias("stock"), orders.alias("orders"), *aliased_totals)

    def simulate_week(state: Column, week: Column) -> Column:
        on_hand = state.stock + state.orders[0]
        demand = non_negative(week.sales)
        stock = non_negative(on_hand - demand)
        lost_sales = non_negative(demand - on_hand)
        open_orders = F.slice(state.orders, 2, lead_weeks)
        reorder_point = week.forecast + col("safety_stock")
        order_qty = non_negative(reorder_point - stock - array_sum(open_orders))
        increments = (
            demand,
            lost_sales,
            order_qty,
            (lost_sales > _STOCKOUT_TOLERANCE).cast("double"),
            stock,
        )
        totals = [
            state[name] + amount for name, amount in zip(total_fields, increments)
        ]
        return build_state(stock, array_append(open_orders, order_qty), totals)

    opening_stock = expr("weeks[0].forecast + safety_stock")
    zero = lit(0.0)
    initial_state = build_state(
        opening_stock, array_repeat(zero, lead_weeks), [zero] * len(total_fields)
    )
    return (
        _with_lead_time_forecasts(
            split_panel.filter("cut + 1 < n"), lead_weeks, span, last_row="cut"
        )
        .groupBy("sku")
        .agg(
            collect_ordered("sales", "forecast", where="t >= cut").alias("weeks"),
            zeroifnull(_safety_stock(service_level)).alias("safety_stock"),
        )
        .withColumn("n_weeks", size("weeks") - 1)
        .withColumn(
            "run",
            aggregate(F.slice("weeks", 2, "n_weeks"), initial_state, simulate_week),
        )
        .selectExpr(
            "sku",
            "n_weeks",
            "safety_stock",
            "run.total_demand",
            "run.lost_sales",
            "run.ordered",
            "int(run.stockout_weeks) AS stockout_weeks",
            "run.stock_weeks / n_weeks AS mean_stock",
            "1 - try_divide(run.lost_sales, run.total_demand) AS fill_rate",
        )
    )


def _with_lead_time_forecasts(
    panel: DataFrame, lead_weeks: int, span: int, last_row: str
) -> DataFrame:
    """Add each row's lead-time forecast, and its shortfall if the lead time ends by `last_row`."""
    is_window_complete = expr(f"t + {lead_weeks} <= {last_row}")
    demand = when(is_window_complete, F.sum("sales").over(following_window(lead_weeks)))
    return (
        with_ewma(panel.withColumn("demand", demand), [span])
        .withColumn("forecast", non_negative(lead_weeks * col(f"ewma_{span}")))
        .withColumn("shortfall", expr("demand - forecast"))
    )


def _safety_stock(service_level: float) -> Column:
    return non_negative(
        sorted_quantile(sort_array(collect_list("shortfall")), service_level)
    )
