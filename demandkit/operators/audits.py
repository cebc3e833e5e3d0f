"""Data quality checks on the raw feeds that report what the panel build drops, merges or misses."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    ltrim,
    regexp_replace,
    trim,
)

from demandkit.functions.csv_text import ascii_lower
from demandkit.functions.numbers import finite_or_null
from demandkit.functions.weeks import week_label, week_start_date
from demandkit.operators.reports import (
    SKU_WEEK,
    clean_sales,
    first_promos,
    has_non_null_key,
    launch_weeks,
    week_seasons,
)
from demandkit.operators.week_axis import week_axis
from demandkit.session import prepare_for_skew_join

FEED_KEYS = {
    "sales": ["sku", "iso_week"],
    "promo": ["ean", "iso_week"],
    "season": ["iso_week"],
}


def find_null_key_rows(
    sales: DataFrame, promos: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return the feed, row_no and JSON record of every row with a null key column."""
    null_key_dfs = (
        df.filter(~has_non_null_key(FEED_KEYS[feed])).selectExpr(
            f"'{feed}' AS feed", "row_no", "to_json(struct(*)) AS record"
        )
        for feed, df in zip(FEED_KEYS, (sales, promos, calendar))
    )
    return reduce(DataFrame.unionByName, null_key_dfs)


def summarize_feed_quality(
    sales: DataFrame, promos: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Count null keys, null values, anomalous values, duplicates and conflicts for each feed."""
    return (
        _compute_quality_metrics(
            "sales", sales, finite_or_null(sales.sales), "value < 0"
        )
        .unionByName(
            _compute_quality_metrics(
                "promo", promos, promos.promo_flag, "value NOT IN (0, 1)"
            )
        )
        .unionByName(
            _compute_quality_metrics(
                "season", calendar, calendar.season, "value != trim(value)"
            )
        )
    )


def _compute_quality_metrics(
    feed: str, df: DataFrame, value: Column, anomaly_condition: str
) -> DataFrame:
    key_cols = FEED_KEYS[feed]
    key_stats = (
        df.groupBy(*key_cols, value.alias("value"))
        .agg(F.expr("count(*) AS n_rows"))
        .groupBy(*key_cols)
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("count(*) AS n_values"),
            F.expr("sum(IF(value IS NULL, n_rows, 0)) AS null_rows"),
            F.expr(f"sum(IF({anomaly_condition}, n_rows, 0)) AS odd_rows"),
        )
        .withColumn("keyed", has_non_null_key(key_cols))
    )
    metrics = {
        "n_rows": "n_rows",
        "null_key_rows": "IF(keyed, 0, n_rows)",
        "n_keys": "int(keyed)",
        "null_value_rows": "IF(keyed, null_rows, 0)",
        "odd_value_rows": "IF(keyed, odd_rows, 0)",
        "repeated_rows": "IF(keyed, n_rows - n_values, 0)",
        "conflicting_keys": "int(keyed AND n_values > 1)",
    }
    totals = (f"coalesce(sum({expr}), 0) AS {name}" for name, expr in metrics.items())
    return key_stats.selectExpr(f"'{feed}' AS feed", *totals)


def find_duplicate_weeks(sales: DataFrame) -> DataFrame:
    """Return SKU-weeks with multiple rows, and the sales that the panel keeps and drops for each."""
    value_counts = (
        clean_sales(sales)
        .groupBy(*SKU_WEEK, "sales")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("min(row_no) AS first_row"),
            F.expr("max(row_no) AS last_row"),
        )
    )
    return (
        value_counts.groupBy(SKU_WEEK)
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("count(*) AS n_values"),
            F.expr("min_by(sales, first_row) AS first_sales"),
            F.expr("max_by(sales, last_row) AS last_sales"),
            F.expr("sum(sales * n_rows) AS total_sales"),
            F.expr("min_by(sales, IF(sales != 0, first_row, NULL)) AS opening"),
        )
        .filter("n_rows >= 2")
        .join(launch_weeks(sales), "sku")
        .selectExpr(
            "* EXCEPT (opening, launch_week)",
            """CASE WHEN iso_week = launch_week THEN opening
                    WHEN iso_week > launch_week THEN first_sales END AS kept_sales""",
        )
        .withColumn("dropped_sales", F.expr("total_sales - coalesce(kept_sales, 0)"))
    )


def check_week_coverage(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Classify reported week labels and the ISO weeks between as ok, unreported or not_a_week."""
    count_cols = ["n_rows", "n_skus"]
    reported_weeks = (
        sales.filter(has_non_null_key())
        .groupBy("iso_week")
        .agg(count("*").alias("n_rows"), count_distinct("sku").alias("n_skus"))
    )
    monday = week_start_date(col("iso_week"))
    expected_weeks = (
        week_axis(sales)
        .withColumn("monday", monday)
        .selectExpr("sequence(min(monday), max(monday), INTERVAL 7 DAYS) AS mondays")
        .selectExpr("explode(mondays) AS monday")
        .select(week_label(col("monday")).alias("iso_week"))
    )
    return (
        reported_weeks.unionByName(expected_weeks, allowMissingColumns=True)
        .groupBy("iso_week")
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_cols))
        .withColumn("monday", monday)
        .join(week_seasons(calendar), "iso_week", "left")
        .selectExpr(
            "iso_week",
            """CASE WHEN monday IS NULL THEN 'not_a_week'
                    WHEN n_rows = 0 THEN 'unreported' ELSE 'ok' END AS status""",
            "monday",
            *count_cols,
            "season",
        )
    )


def find_unmatched_promotions(sales: DataFrame, promos: DataFrame) -> DataFrame:
    """Return promotions with no matching panel row, along with the reason.

    A SKU has a panel row for every week of the axis from its launch onward, so launch weeks and
    the axis are enough to find these without building the panel.
    """
    axis = week_axis(sales)
    launches = launch_weeks(sales).withColumn("known", lit(True))
    return (
        first_promos(promos)
        .filter("promo_flag != 0")
        .join(launches, "sku", "left")
        .join(broadcast(axis.select("iso_week", "week_no")), "iso_week", "left")
        .withColumn("last_week", axis.select(F.max("iso_week")).scalar())
        .selectExpr(
            "sku AS ean",
            "iso_week",
            "promo_flag",
            "n_rows",
            """CASE WHEN known IS NULL THEN 'unknown_sku'
                    WHEN launch_week IS NULL THEN 'never_sold'
                    WHEN iso_week > last_week THEN 'future'
                    WHEN iso_week < launch_week THEN 'before_launch'
                    WHEN week_no IS NULL THEN 'week_absent' END AS reason""",
        )
        .filter("reason IS NOT NULL")
    )


def normalize_product_code(code: Column) -> Column:
    """Normalize away spreadsheet artifacts: padding, case, a trailing '.0' and leading zeros."""
    return ltrim(regexp_replace(ascii_lower(trim(code)), r"\.0\z", ""), lit("0"))


def find_code_variants(sales: DataFrame, promos: DataFrame) -> DataFrame:
    """Return codes that collide after normalization. main_code is the one with most sales rows."""
    codes = (
        sales.selectExpr("sku AS code", "true AS in_sales")
        .unionByName(promos.selectExpr("ean AS code", "false AS in_sales"))
        .filter("code IS NOT NULL")
        .groupBy("code")
        .agg(F.expr("count_if(in_sales) AS sales_rows"), F.expr("count(*) AS n_rows"))
        # Make the join key non-nullable so that its null check isn't pushed down to every raw row.
        .withColumn(
            "plain_code", coalesce(normalize_product_code(col("code")), lit(""))
        )
    )
    # Both sides of the join use both counts, so Spark scans and shuffles the feeds only once.
    main_code = F.expr("min(struct(-sales_rows, code, n_rows)).code AS main_code")
    variant_groups = (
        codes.groupBy("plain_code")
        .agg(main_code, count("*").alias("n"))
        .filter("n > 1")
    )
    return codes.join(prepare_for_skew_join(variant_groups), "plain_code").selectExpr(
        "code",
        "plain_code",
        "main_code",
        "sales_rows",
        "n_rows - sales_rows AS promo_rows",
    )
