"""Build the panel: one row per SKU and week, from the SKU's first sale to the dataset's last week.

Columns are sku, iso_week, sales, promo_flag, season, t (the row's 0-based position in its series)
and n (the series length). The panel is partitioned by SKU, so downstream windows and per-SKU
aggregations need no further shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, nullifzero, try_sum, zeroifnull

from demandkit.functions.numbers import finite_or_null
from demandkit.operators.reports import (
    SKU_WEEK,
    has_non_null_key,
    get_existing_columns,
    week_seasons,
    weekly_reports,
)
from demandkit.operators.week_axis import week_axis
from demandkit.session import task_count


def build_panel(
    sales: DataFrame,
    promos: DataFrame | None = None,
    calendar: DataFrame | None = None,
    extras: Sequence[str] = (),
    skus: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Build the panel from the feeds, keeping the first duplicate by row_no rather than summing.

    Without `promos` there is no promo_flag column, and without `calendar` no season column.
    `extras` lists pass-through columns, each from one feed; they are null where it has no row.
    `skus`, a DataFrame of any size, filters the series; the week axis still comes from all SKUs.
    `partitions` is the number of partitions by SKU and defaults to `task_count`.
    """
    seasons = (
        None
        if calendar is None
        else week_seasons(calendar, get_existing_columns(extras, calendar))
    )
    reports = weekly_reports(sales, promos, extras)
    if skus is not None:
        reports = reports.join(skus.select("sku").distinct(), "sku", "left_semi")
    panel = fill_gaps(reports, week_axis(sales), seasons, partitions=partitions)
    return panel.drop("row_no", "promo_row_no")


def build_aggregated_panel(df: DataFrame, key: str, week: str, sales: str) -> DataFrame:
    """Build a panel (`key`, `week`, `sales`, t, n) from any table, summing sales per key and week.

    Keys may be strings or integers, weeks any orderable type, and sales integral or fractional.
    All keep their names, and keys and weeks their types. Rows with a null key or week are dropped.
    """
    renamed = df.select(key, week, sales).toDF(*SKU_WEEK, "sales")
    total_sales = try_sum(zeroifnull(finite_or_null(col("sales")))).alias("sales")
    weekly_totals = (
        renamed.filter(has_non_null_key()).groupBy(SKU_WEEK).agg(total_sales)
    )
    reports = weekly_totals.withColumn("opening_sales", nullifzero("sales"))
    return fill_gaps(reports, week_axis(renamed)).toDF(key, week, sales, "t", "n")


def fill_gaps(
    reports: DataFrame,
    axis: DataFrame,
    seasons: DataFrame | None = None,
    trim: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Expand `weekly_reports` to panel rows with `week_seasons`. row_no is null in filled weeks.

    Each report from a SKU's launch onwards is exploded into its own week and the unreported weeks
    up to the next report, so no SKU-by-week cross join is ever built or shuffled. If `trim` is
    false, every series starts in the first week of the axis instead.
    """
    window_spec = "PARTITION BY sku ORDER BY reported"
    sale_week = "IF(opening_sales IS NOT NULL, reported, NULL)"
    launch_week = f"min({sale_week}) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    fill_start = "reported"
    if not trim:
        launch_week = "0"
        fill_start = f"IF(row_number() OVER ({window_spec}) = 1, 0, reported)"
    week_positions = axis.selectExpr("iso_week", "week_no AS reported", "n_weeks")
    expanded = (
        reports.join(broadcast(week_positions), "iso_week")
        .drop("iso_week")
        .repartition(partitions or task_count(reports), "sku")
        # A single numeric key allows a radix sort, so the window's string sort only merges runs.
        .sortWithinPartitions(expr("shiftleft(xxhash64(sku), 24) | reported"))
        .selectExpr(
            "*",
            f"{launch_week} AS launch",
            f"{fill_start} AS first_filled",
            f"coalesce(lead(reported) OVER ({window_spec}), n_weeks) AS next_reported",
        )
        .filter("launch IS NOT NULL")
        .selectExpr(
            "*", "explode(sequence(first_filled, next_reported - 1)) AS week_no"
        )
    )

    def build_fill_expr(name: str) -> str:
        value = f"IF(week_no = reported, `{name}`, NULL)"
        if f"opening_{name}" in reports.columns:
            value = f"IF(week_no = launch, `opening_{name}`, {value})"
        if name in ("sales", "promo_flag"):
            value = f"coalesce({value}, 0)"
        return f"{value} AS `{name}`"

    value_exprs = [
        build_fill_expr(name)
        for name in reports.columns
        if name not in SKU_WEEK and not name.startswith("opening_")
    ]
    weeks = axis.select("week_no", "iso_week")
    if seasons is not None:
        weeks = weeks.join(seasons, "iso_week", "left")
        value_exprs += [f"`{name}`" for name in seasons.columns if name != "iso_week"]
    return expanded.join(broadcast(weeks), "week_no").selectExpr(
        *SKU_WEEK, *value_exprs, "week_no - launch AS t", "n_weeks - launch AS n"
    )


def select_series(panel: DataFrame, sku: str) -> DataFrame:
    """Return one SKU's rows in week order.

    The filter is pushed down to the feeds, but the week axis still comes from all SKUs.
    """
    return panel.filter(col("sku") == sku).orderBy("iso_week")
