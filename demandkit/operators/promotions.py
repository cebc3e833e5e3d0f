"""Promotion lift per SKU, overall and for each run of consecutive promoted weeks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr

from demandkit.functions.numbers import TOLERANCE
from demandkit.operators.series import following_window, preceding_window, run_id


def promotion_lift(panel: DataFrame) -> DataFrame:
    """Compare sales in promoted and unpromoted weeks for each SKU.

    lift is the ratio of their unadjusted means. extra_sales compares each promoted week with the
    unpromoted weeks of the same season, so that a seasonal peak isn't attributed to a promotion.
    """
    by_season = panel.groupBy("sku", "season").agg(
        expr("count_if(promo_flag != 0) AS promo_weeks"),
        expr("count_if(promo_flag = 0) AS base_weeks"),
        expr("sum(IF(promo_flag != 0, sales, NULL)) AS promo_sales"),
        expr("sum(IF(promo_flag = 0, sales, NULL)) AS base_sales"),
    )
    return (
        by_season.groupBy("sku")
        .agg(
            expr("int(sum(promo_weeks)) AS promo_weeks"),
            expr("int(sum(base_weeks)) AS base_weeks"),
            expr("try_divide(sum(promo_sales), sum(promo_weeks)) AS promo_mean"),
            expr("try_divide(sum(base_sales), sum(base_weeks)) AS base_mean"),
            expr("int(sum(IF(base_weeks > 0, promo_weeks, 0))) AS matched_weeks"),
            expr(
                "sum(promo_sales - promo_weeks * try_divide(base_sales, base_weeks)) AS extra"
            ),
        )
        .selectExpr(
            "sku",
            "promo_weeks",
            "base_weeks",
            "promo_mean",
            "base_mean",
            f"IF(base_mean > {TOLERANCE}, promo_mean / base_mean, NULL) AS lift",
            "matched_weeks",
            "extra AS extra_sales",
        )
    )


def find_promotion_runs(panel: DataFrame, baseline_weeks: int = 4) -> DataFrame:
    """Return one row per run of consecutive promoted weeks, with baseline sales before and after."""
    base_sales = expr("IF(promo_flag = 0, sales, NULL)")
    is_promoted = expr("promo_flag != 0")
    return (
        panel.withColumns(
            {
                "run": run_id(is_promoted),
                "before": avg(base_sales).over(preceding_window(baseline_weeks)),
                "after": avg(base_sales).over(following_window(baseline_weeks)),
            }
        )
        .filter(is_promoted)
        .groupBy("sku", "run")
        .agg(
            expr("min(iso_week) AS start_week"),
            expr("max(iso_week) AS end_week"),
            expr("int(count(*)) AS n_weeks"),
            expr("sum(sales) AS total_sales"),
            expr("min_by(before, t) AS before_mean"),
            expr("max_by(after, t) AS after_mean"),
        )
        .withColumn("uplift", expr("total_sales - n_weeks * before_mean"))
        .drop("run")
    )
