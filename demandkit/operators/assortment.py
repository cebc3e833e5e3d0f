"""Assortment-wide aggregates: weekly totals, subtotals, rankings and sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    percentile_approx,
    struct,
)

from demandkit.functions.numbers import finite_or_zero
from demandkit.functions.weeks import week_label
from demandkit.operators.ordering import scan_in_order
from demandkit.operators.reports import clean_sales, has_non_null_key

# Log2 of the number of registers per HyperLogLog sketch, giving about 1.2% error.
_SKETCH_BITS = 13


def weekly_sales_from_lines(order_lines: DataFrame) -> DataFrame:
    """Aggregate order lines (sku, day, quantity) by SKU and ISO week, dropping null keys."""
    return (
        order_lines.filter(has_non_null_key(["sku", "day"]))
        .groupBy("sku", week_label(col("day")).alias("iso_week"))
        .agg(
            count("*").alias("n_lines"),
            F.sum(finite_or_zero(col("quantity"))).alias("sales"),
        )
        .withColumn("sku", col("sku").cast("string"))
    )


def weekly_totals(panel: DataFrame) -> DataFrame:
    """Return weekly total and promoted sales, with counts of listed, selling and launched SKUs."""
    return panel.groupBy("iso_week").agg(
        expr("sum(sales) AS total_sales"),
        expr("sum(IF(promo_flag != 0, sales, 0)) AS promoted_sales"),
        expr("count(*) AS n_skus"),
        expr("count_if(sales > 0) AS selling_skus"),
        expr("count_if(t = 0) AS launched_skus"),
    )


def sales_cube(panel: DataFrame) -> DataFrame:
    """Aggregate sales by year, season and promotion, including all subtotals.

    rolled_up is a grouping ID bitmask (4 = year, 2 = season, 1 = promotion) that distinguishes a
    subtotal from a null season. Subtotals are first computed per SKU, reusing the panel's
    partitioning, so distinct SKUs are counted exactly without shuffling their codes.
    """
    dimensions = ["iso_year", "season", "promoted"]
    totals = [expr("sum(n_rows) AS n_rows"), expr("sum(sales) AS sales")]
    max_weekly_sales = expr("max(best_week) AS best_week")
    sku_totals = (
        panel.selectExpr(
            "sku",
            "int(floor(iso_week / 100)) AS iso_year",
            "season",
            "promo_flag != 0 AS promoted",
            "1 AS n_rows",
            "sales",
            "sales AS best_week",
        )
        .groupBy("sku", *dimensions)
        .agg(*totals, max_weekly_sales)
    )
    masked_dimensions = {
        name: expr(f"IF(rolled_up & {bit} = 0, {name}, NULL)")
        for name, bit in zip(dimensions, (4, 2, 1))
    }
    return (
        sku_totals.withColumn("rolled_up", expr("explode(sequence(0, 7))"))
        .withColumns(masked_dimensions)
        .groupBy("sku", "rolled_up", *dimensions)
        .agg(*totals, max_weekly_sales)
        .groupBy("rolled_up", *dimensions)
        .agg(*totals, expr("count_if(best_week > 0) AS selling_skus"))
        .selectExpr(
            "rolled_up",
            *dimensions,
            "n_rows",
            "selling_skus",
            "sales AS total_sales",
            "sales / n_rows AS mean_sales",
        )
    )


def classify_abc(
    panel: DataFrame, a_percent: float = 80, b_percent: float = 95
) -> DataFrame:
    """Rank SKUs by units sold. By default, class A is the top 80% of volume and B the next 15%."""
    # Round volumes to whole thousandths so that the running total is exact.
    volumes = (
        panel.groupBy("sku")
        .agg(expr("round(sum(greatest(sales, 0)) * 1000) AS amount"))
        .withColumn("descending", expr("-amount"))
    )
    ranked = scan_in_order(volumes, [], ["descending", "sku"], running="amount")
    prior_total_sql = "(running_total - amount) * 100"
    return ranked.withColumn(
        "total", ranked.select(F.sum("amount")).scalar()
    ).selectExpr(
        "sku",
        "amount / 1000 AS volume",
        "position AS place",
        "try_divide(running_total, total) AS cumulative_share",
        f"""CASE WHEN {prior_total_sql} < total * {a_percent} THEN 'A'
                 WHEN {prior_total_sql} < total * {b_percent} THEN 'B' ELSE 'C' END AS abc_class""",
    )


def top_yoy_movers(panel: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each week's `top_n` SKUs by year-over-year sales increase, and by decrease."""
    sku_window = Window.partitionBy("sku").orderBy(expr("bigint(iso_week)"))
    last_year = first(struct("sales", "promo_flag")).over(
        sku_window.rangeBetween(-100, -100)
    )
    # Spark applies the top-N limit per task before the shuffle, so no task gets a whole week's SKUs.
    rank_sql = "row_number() OVER (PARTITION BY iso_week, direction ORDER BY abs(delta) DESC, sku)"
    return (
        panel.withColumn("last_year", last_year)
        .selectExpr("*", "sales - last_year.sales AS delta")
        .filter("delta != 0")
        .selectExpr("*", "IF(delta > 0, 'up', 'down') AS direction")
        .selectExpr(
            "iso_week",
            "direction",
            f"{rank_sql} AS place",
            "sku",
            "sales",
            "last_year.sales AS last_year_sales",
            "delta",
            "promo_flag",
            "last_year.promo_flag AS last_year_flag",
        )
        .filter(f"place <= {top_n}")
    )


def weekly_demand_index(panel: DataFrame) -> DataFrame:
    """Compute a weekly demand index that is unbiased by launches and has a geometric mean of 1.

    The index is exp(week effect) from a least-squares fit of log sales on SKU and week fixed
    effects. All series end in the same week, so the fit has a closed form. A week's `lead` is the
    mean deviation of its rows from their SKU's mean over this and all later weeks. It equals the
    week's effect minus the mean effect of those weeks. That mean starts at 0 and changes by
    -lead / later_weeks each week.
    """
    remaining_weeks_window = "PARTITION BY sku ORDER BY t DESC ROWS UNBOUNDED PRECEDING"
    # This unpartitioned window only processes one row per week of the axis.
    prior_weeks_window = (
        "ORDER BY iso_week ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    drift = (
        f"coalesce(sum(try_divide(lead, later_weeks)) OVER ({prior_weeks_window}), 0)"
    )
    return (
        panel.selectExpr(
            "*", "log1p(greatest(sales, 0)) AS y", "n - 1 - t AS later_weeks"
        )
        .selectExpr("*", f"y - avg(y) OVER ({remaining_weeks_window}) AS lead")
        .groupBy("iso_week", "later_weeks")
        .agg(expr("count(*) AS n_skus"), expr("avg(lead) AS lead"))
        .selectExpr("iso_week", "n_skus", f"exp(lead - {drift}) AS week_index")
    )


def season_quantiles(
    panel: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Return approximate quantiles and exact min/max of weekly SKU sales by season and promotion."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        panel.filter("season IS NOT NULL")
        .groupBy("season", expr("promo_flag != 0 AS promoted"))
        .agg(
            expr("count(*) AS n_rows"),
            expr("min(sales) AS min_sales"),
            expr("max(sales) AS max_sales"),
            percentile_approx("sales", probabilities, round(1 / rank_error)).alias(
                "quantiles"
            ),
        )
        .selectExpr(
            "*",
            *(
                f"quantiles[{i}] AS p{percentile}"
                for i, percentile in enumerate(percentiles)
            ),
        )
        .drop("quantiles")
    )


def active_sku_counts(
    sales: DataFrame, window_sizes: Sequence[int] = (1, 13, 52)
) -> DataFrame:
    """Estimate, per week, the distinct SKUs sold in each trailing window, as skus_<weeks>.

    Only one sketch per task and week is shuffled, and the window processes one row per week.
    """
    selling_sku_hash = expr("IF(sales > 0, xxhash64(sku), NULL)")
    weekly_sketches = (
        clean_sales(sales)
        .groupBy("iso_week")
        .agg(
            count(selling_sku_hash).alias("selling_rows"),
            hll_sketch_agg(selling_sku_hash, _SKETCH_BITS).alias("sketch"),
        )
    )

    def estimate_distinct(n_weeks: int):
        trailing_window = Window.orderBy("iso_week").rowsBetween(1 - n_weeks, 0)
        merged = hll_union_agg("sketch").over(trailing_window)
        # Union the sketch with itself to make the estimate independent of insertion order.
        return hll_sketch_estimate(hll_union(merged, merged)).alias(f"skus_{n_weeks}")

    return weekly_sketches.select(
        "iso_week", "selling_rows", *map(estimate_distinct, window_sizes)
    )
