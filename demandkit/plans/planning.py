"""Analytics jobs for promotion, inventory and assortment planning."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from demandkit.operators import (
    assortment,
    backlog,
    hierarchy,
    neighbours,
    prices,
    profiles,
    promotions,
    stock,
)
from demandkit.operators.panel import build_panel, build_aggregated_panel
from demandkit.plans.inputs import (
    load_full_panel,
    read_order_lines,
    load_promo_panel,
    load_sales_panel,
)
from demandkit.sources.tables import (
    CALENDAR,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    PROMOS,
    SALES,
)


def weekly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate total demand, promoted demand and SKU count by week."""
    return assortment.weekly_totals(load_promo_panel(spark, data_dir))


def season_promo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by year, season and promotion, including all subtotals."""
    return assortment.sales_cube(load_full_panel(spark, data_dir))


def market_week_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a weekly demand index that controls for differing SKU launch dates."""
    return assortment.weekly_demand_index(load_sales_panel(spark, data_dir))


def abc_volume_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all SKUs by volume and assign ABC classes."""
    return assortment.classify_abc(load_sales_panel(spark, data_dir))


def top_weekly_movers(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """List the SKUs with the largest year-over-year increases and decreases in each week."""
    return assortment.top_yoy_movers(load_promo_panel(spark, data_dir), top)


def approx_season_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of weekly SKU sales by season and promotion."""
    return assortment.season_quantiles(load_full_panel(spark, data_dir))


def approx_active_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct SKUs sold in each week, its trailing quarter and its trailing year."""
    return assortment.active_sku_counts(SALES.read(spark, data_dir))


def promo_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each SKU's promotional lift, both overall and within seasons."""
    return promotions.promotion_lift(load_full_panel(spark, data_dir))


def promo_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive promoted weeks into episodes, with sales before, during and after each."""
    return promotions.find_promotion_runs(load_promo_panel(spark, data_dir))


def promo_prices_asof(
    spark: SparkSession, data_dir: str, max_age_days: float = 91
) -> DataFrame:
    """As-of join each promotion to the last price known at its load time and to the next price."""
    promos = PROMOS.plus(discount_pct="double", loaded_at="timestamp_ntz").read(
        spark, data_dir
    )
    sales = SALES.plus(unit_price="double", loaded_at="timestamp_ntz").read(
        spark, data_dir
    )
    return prices.promotion_prices(promos, sales, timedelta(days=max_age_days))


def promo_reference_prices(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Compute each promotion's effective discount against the lowest price in the prior `days`."""
    promos = PROMOS.plus(discount_pct="double").read(spark, data_dir)
    sales = SALES.plus(unit_price="double").read(spark, data_dir)
    return prices.reference_prices(promos, sales, days)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each SKU's price elasticity of demand, controlling for season and promotion."""
    sales = SALES.plus(unit_price="double").read(spark, data_dir)
    promos, calendar = (
        table.read(spark, data_dir)[*table.columns] for table in (PROMOS, CALENDAR)
    )
    return prices.estimate_price_elasticities(
        build_panel(sales, promos, calendar, ["unit_price"])
    )


def open_orders_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's backlog (ordered but not yet shipped) at the end of each week."""
    lines = (
        ORDER_LINES.plus(l_orderkey="bigint")
        .read(spark, data_dir)
        .selectExpr(
            "l_orderkey AS order_id",
            "l_partkey AS product",
            "date(l_shipdate) AS shipped_on",
            "l_quantity AS quantity",
        )
    )
    orders = ORDERS.read(spark, data_dir).selectExpr(
        "o_orderkey AS order_id", "date(o_orderdate) AS ordered_on"
    )
    return backlog.weekly_backlog(lines, orders).withColumnRenamed(
        "product", "l_partkey"
    )


def safety_stock_levels(
    spark: SparkSession, data_dir: str, lead_weeks: int = 4, service_level: float = 0.95
) -> DataFrame:
    """Compute each SKU's safety stock and reorder point from its forecast errors."""
    return stock.reorder_points(
        load_sales_panel(spark, data_dir), lead_weeks, service_level
    )


def seasonal_profile_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 8
) -> DataFrame:
    """Cluster SKUs by yearly sales profile so that they can share seasonal plans."""
    profiles_df = profiles.yearly_profiles(load_sales_panel(spark, data_dir))
    return profiles.cluster_profiles(profiles_df, clusters)


def similar_demand_skus(
    spark: SparkSession, data_dir: str, top: int = 5, max_passes: int = 6
) -> DataFrame:
    """Find each SKU's nearest neighbours by demand pattern over the last year."""
    return neighbours.find_similar_skus(
        load_sales_panel(spark, data_dir), top, max_passes=max_passes
    )


def reconcile_hierarchy_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's orders, reconciled across product, brand, type and total levels."""
    totals = assortment.weekly_sales_from_lines(read_order_lines(spark, data_dir))
    hierarchy_df = PRODUCTS.read(spark, data_dir).selectExpr(
        "string(p_partkey) AS sku", "p_brand AS brand", "p_type AS type"
    )
    panel = build_aggregated_panel(totals, "sku", "iso_week", "sales")
    return hierarchy.reconcile_forecasts(panel, hierarchy_df, ["brand", "type"])
