"""Streaming demand levels and alerts, which depend on a SKU's full history, including late rows.

Each batch is first aggregated to one row per SKU-week, which reduces skew from hot keys, and then
merged into a reports table. Only the affected SKUs are read from that table and recomputed.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, collect_list, count, expr, stddev_samp

from demandkit.operators.panel import fill_gaps
from demandkit.operators.reports import (
    REPORT_SCHEMA,
    SKU_WEEK,
    merge_reports,
    weekly_reports,
)
from demandkit.operators.smoothing import SPANS, decay_factor
from demandkit.operators.week_axis import week_axis
from demandkit.session import cached
from demandkit.sources.keyed_table import KeyedTable
from demandkit.streaming.runner import StreamRunner


def track_alerts(runner: StreamRunner, sales: DataFrame) -> KeyedTable:
    """Maintain a table of `detect_anomalous_weeks` results over all rows received.

    Late rows can add, update or retract alerts.
    """
    reports = runner.table("reports", REPORT_SCHEMA, SKU_WEEK)
    schema = """sku string, iso_week int, sales double, recent_mean double, recent_sd double,
                side string"""
    alerts = runner.table("alerts", schema, ["sku"])

    def update_alerts(batch_df: DataFrame, label: str) -> None:
        with _merge_sales_batch(reports, batch_df, label) as history:
            alerts.replace(
                history.select("sku").distinct(), detect_anomalous_weeks(history), label
            )

    runner.each_batch("alerts", sales, update_alerts)
    return alerts


def detect_anomalous_weeks(
    weekly_sales: DataFrame, lookback: int = 13, z_threshold: float = 3
) -> DataFrame:
    """Return SKU-weeks with sales more than `z_threshold` standard deviations from the mean.

    Both statistics are computed over the SKU's previous `lookback` reported weeks.
    """
    trailing_window = (
        Window.partitionBy("sku").orderBy("iso_week").rowsBetween(-lookback, -1)
    )
    agg_funcs = {"seen": count, "recent_mean": avg, "recent_sd": stddev_samp}
    return (
        weekly_sales.withColumns(
            {
                name: func("sales").over(trailing_window)
                for name, func in agg_funcs.items()
            }
        )
        .filter(
            f"seen = {lookback} AND abs(sales - recent_mean) > {z_threshold} * recent_sd + 1e-6"
        )
        .selectExpr("* EXCEPT (seen)", "IF(sales > recent_mean, 'high', 'low') AS side")
    )


def track_levels(runner: StreamRunner, sales: DataFrame) -> KeyedTable:
    """Maintain a table of `compute_latest_levels` results per SKU over all rows received.

    A new latest week counts as zero sales for inactive SKUs, so their stored levels simply decay.
    Only SKUs with new rows, or with a newly reported week inside their series, are recomputed
    from their history.
    """
    reports = runner.table("reports", REPORT_SCHEMA, SKU_WEEK)
    weeks = runner.table("weeks", "iso_week int")
    ewma_fields = ", ".join(f"ewma_{span} double" for span in SPANS)
    schema = f"sku string, first_week int, last_week int, n int, last_sales double, {ewma_fields}"
    levels = runner.table("levels", schema, ["sku"])

    def update_levels(batch_df: DataFrame, label: str) -> None:
        with _merge_sales_batch(reports, batch_df, label) as history:
            weeks.commit(history.select("iso_week").subtract(weeks.read()), label)
            axis = week_axis(weeks.read())
            batch_skus = history.select("sku").distinct()
            if weeks.changes(label).isEmpty() or not levels.last_label():
                levels.commit(compute_latest_levels(fill_gaps(history, axis)), label)
                return
            new_weeks = (
                week_axis(weeks.changes(label))
                .select(collect_list("iso_week"))
                .scalar()
            )
            inactive_levels = (
                levels.read()
                .join(batch_skus, "sku", "anti")
                .withColumn("new_weeks", new_weeks)
            )
            needs_recompute = expr(
                "exists(new_weeks, w -> w > first_week AND w < last_week)"
            )
            affected_history = history.unionByName(
                reports.look_up(inactive_levels.filter(needs_recompute))
            )
            decayed_levels = _decay_inactive_levels(
                inactive_levels.filter(~needs_recompute)
            )
            levels.commit(
                compute_latest_levels(fill_gaps(affected_history, axis)).unionByName(
                    decayed_levels
                ),
                label,
            )

    runner.each_batch("levels", sales, update_levels)
    return levels


def compute_latest_levels(panel: DataFrame) -> DataFrame:
    """Return each SKU's first and last week, series length, latest sales and EWMA levels."""
    weights = {span: f"pow({decay_factor(span)!r}D, n - 1 - t)" for span in SPANS}
    return panel.groupBy("sku", "n").agg(
        expr("min(iso_week) AS first_week"),
        expr("max(iso_week) AS last_week"),
        expr("max_by(sales, t) AS last_sales"),
        *(
            expr(f"sum({w} * sales) / sum({w}) AS ewma_{span}")
            for span, w in weights.items()
        ),
    )


@contextmanager
def _merge_sales_batch(
    reports: KeyedTable, sales: DataFrame, label: str
) -> Iterator[DataFrame]:
    """Upsert a sales batch into `reports` and yield the cached full history of its SKUs."""
    with (
        cached(weekly_reports(sales)) as batch_reports,
        cached(
            merge_reports(reports.look_up(batch_reports).unionByName(batch_reports))
        ) as history,
    ):
        reports.commit(history.join(batch_reports, SKU_WEEK, "semi"), label)
        yield history


def _decay_inactive_levels(levels: DataFrame) -> DataFrame:
    """Decay levels by treating `new_weeks` after `last_week` as zeros; return only changed rows."""

    def build_decay_expr(span: int) -> str:
        decay = f"{decay_factor(span)!r}D"
        multiplier = (
            f"pow({decay}, gap) * (1 - pow({decay}, n)) / (1 - pow({decay}, n + gap))"
        )
        return f"ewma_{span} * {multiplier} AS ewma_{span}"

    return (
        levels.selectExpr("*", "size(filter(new_weeks, w -> w > last_week)) AS gap")
        .filter("gap > 0")
        .selectExpr(
            "sku",
            "first_week",
            "array_max(new_weeks) AS last_week",
            "n + gap AS n",
            "0D AS last_sales",
            *map(build_decay_expr, SPANS),
        )
    )
