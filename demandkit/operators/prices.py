"""Selling prices: the one that a promotion starts from, and how demand responds to them."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lead,
    log,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    unix_date,
    when,
)

from demandkit.functions.numbers import TOLERANCE, finite_or_null
from demandkit.functions.weeks import week_start_date
from demandkit.operators.asof import asof_join
from demandkit.operators.intervals import overlap_join
from demandkit.operators.reports import (
    SKU_WEEK,
    clean_promos,
    first_row_aggregates,
    has_non_null_key,
)
from demandkit.sources.folders import materialize


def promotion_prices(
    promos: DataFrame, sales: DataFrame, max_age: timedelta
) -> DataFrame:
    """Every promotion row with the last price of its code that was loaded strictly before it.

    A price is any sales row's finite, positive unit_price, at most `max_age` old. Of those loaded
    together, the first row wins. promo_price needs a price, and a discount from 0 to 100 percent.
    """
    announced = promos.selectExpr(
        "row_no", "ean AS sku", "iso_week", "discount_pct", "loaded_at"
    )
    is_price = finite_or_null(col("unit_price")) > 0
    prices = sales.filter(is_price).select("row_no", "sku", "unit_price", "loaded_at")
    matched = asof_join(
        announced, prices, ["sku"], "loaded_at", "row_no", max_age, strict=True
    )
    share_paid = "IF(discount_pct BETWEEN 0 AND 100, 1 - discount_pct / 100, NULL)"
    return matched.selectExpr(
        "row_no",
        "sku",
        "iso_week",
        "match.row_no AS price_row_no",
        "match.loaded_at AS price_loaded_at",
        "match.unit_price",
        f"match.unit_price * {share_paid} AS promo_price",
    )


def reference_prices(promos: DataFrame, sales: DataFrame, days: int = 30) -> DataFrame:
    """Every promoted SKU-week with the prices that stood in the `days` before its Monday.

    A week's first promotion row decides, and its price is its first finite, positive unit_price.
    That price stands until the SKU's next week with one. Labels that are no real week are ignored.

    lowest_price and mean_price, which weighs by days, are null if priced_days is 0.
    true_discount_pct sets promo_price, the week's own, against the lowest. It falls short of the
    announced discount_pct if the price was raised beforehand, or had been cut already.

    Both feeds are first reduced to one row per SKU-week, which bounds the rows of a hot code.
    """
    if days < 1:
        raise ValueError(f"the prices of at least one day are needed, not {days}")

    def weekly(rows: DataFrame, *columns: str) -> DataFrame:
        firsts = (
            rows.groupBy(SKU_WEEK)
            .agg(*first_row_aggregates("row_no", *columns))
            .drop("row_no")
        )
        dated = firsts.withColumn("monday", unix_date(week_start_date(col("iso_week"))))
        return dated.filter("monday IS NOT NULL")

    priced = weekly(
        sales.filter(has_non_null_key() & (finite_or_null(col("unit_price")) > 0)),
        "unit_price",
    )
    until = lead("start").over(Window.partitionBy("sku").orderBy("start"))
    spells = materialize(
        priced.withColumnRenamed("monday", "start").withColumn("end", until)
    )
    promoted = weekly(clean_promos(promos), "promo_flag", "discount_pct").filter(
        "promo_flag != 0"
    )
    before = materialize(
        promoted.selectExpr("*", f"monday - {days} AS start", "monday AS end")
    )
    figures = (
        overlap_join(
            before.select(*SKU_WEEK, "start", "end"), spells, "start", "end", ["sku"]
        )
        .selectExpr(
            *SKU_WEEK, "match.unit_price", "shared_end - shared_start AS n_days"
        )
        .groupBy(SKU_WEEK)
        .agg(
            expr("int(sum(n_days)) AS priced_days"),
            expr("min(unit_price) AS lowest_price"),
            expr("sum(unit_price * n_days) / sum(n_days) AS mean_price"),
        )
    )
    # Prices compress so well that millions of them would seem few enough to broadcast.
    own_prices = spells.selectExpr(*SKU_WEEK, "unit_price AS promo_price").hint("merge")
    return (
        before.select(
            *SKU_WEEK, finite_or_null(col("discount_pct")).alias("discount_pct")
        )
        .join(figures.hint("merge"), SKU_WEEK, "left")
        .join(own_prices, SKU_WEEK, "left")
        .withColumn("true_discount_pct", expr("100 * (1 - promo_price / lowest_price)"))
        .fillna({"priced_days": 0})
    )


def estimate_price_elasticities(panel: DataFrame) -> DataFrame:
    """Per SKU, the slope of log sales on log unit_price among weeks of one promotion and season.

    Only weeks with positive sales and a finite, positive price count. The slope and its standard
    error are null if the price doesn't vary within such cells, or no degree of freedom is left.
    """
    usable = (col("sales") > 0) & (finite_or_null(col("unit_price")) > 0)
    x, y = (when(usable, log(name)) for name in ("unit_price", "sales"))
    moments = {"xx": regr_sxx, "xy": regr_sxy, "yy": regr_syy, "n_weeks": regr_count}
    cells = panel.groupBy("sku", "promo_flag", "season").agg(
        *(moment(y, x).alias(name) for name, moment in moments.items())
    )
    n_cells = expr("count_if(n_weeks > 0) AS n_cells")
    return (
        cells.groupBy("sku")
        .agg(n_cells, *(F.sum(name).alias(name) for name in moments))
        .withColumn("df", expr("n_weeks - n_cells - 1"))
        .withColumn("xx", expr(f"IF(df >= 1 AND xx >= {TOLERANCE}, xx, NULL)"))
        .selectExpr(
            "sku",
            "int(n_weeks)",
            "int(n_cells)",
            "xy / xx AS elasticity",
            "sqrt(greatest(yy - xy * xy / xx, 0) / (df * xx)) AS std_error",
        )
    )
