"""Helpers for a panel's time series: window specs over its rows, and one array per SKU.

A SKU has at most one row per week of the axis, so neither window partitions nor arrays grow with
the number of SKUs.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import count_if, expr


def sku_time_window() -> WindowSpec:
    """Return a window per SKU, ordered by t. Frames built on it share one sort and one pass."""
    return Window.partitionBy("sku").orderBy("t")


def full_series_window() -> WindowSpec:
    """Return a window over all of the SKU's rows."""
    return sku_time_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def preceding_window(n_rows: int | None = None) -> WindowSpec:
    """Return a window over up to `n_rows` rows before the current one, or all of them by default."""
    return sku_time_window().rowsBetween(
        -n_rows if n_rows else Window.unboundedPreceding, -1
    )


def following_window(n_rows: int) -> WindowSpec:
    """Return a window over up to `n_rows` rows after the current one."""
    return sku_time_window().rowsBetween(1, n_rows)


def run_id(condition: Column) -> Column:
    """Return a gaps-and-islands ID for each run of a SKU's consecutive rows matching `condition`."""
    return count_if(~condition).over(
        sku_time_window().rowsBetween(Window.unboundedPreceding, 0)
    )


def collect_ordered(*fields: str, where: str = "true") -> Column:
    """Aggregate the rows matching `where` into an array of structs of t and `fields`, sorted by t."""
    return expr(
        f"sort_array(collect_list(IF({where}, struct(t, {', '.join(fields)}), NULL)))"
    )


def pack_sales(panel: DataFrame) -> DataFrame:
    """Return one row per SKU with sku, n and its sales as a time-ordered array."""
    return panel.groupBy("sku", "n").agg(collect_ordered("sales").sales.alias("sales"))
