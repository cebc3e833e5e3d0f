"""Loaders for job inputs. Each panel variant reads only the tables it needs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from demandkit.operators.features import TRAIN_PERCENT, build_features
from demandkit.operators.panel import build_panel
from demandkit.operators.series import pack_sales
from demandkit.session import in_small_splits, run_concurrently
from demandkit.sources.tables import CALENDAR, ORDER_LINES, PROMOS, SALES


def read_feeds(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read sales, promotions and the season calendar, validating the schema of each."""
    readers = (
        partial(table.read, data_dir=data_dir) for table in (SALES, PROMOS, CALENDAR)
    )
    return run_concurrently(
        spark, *(partial(in_small_splits, spark, reader) for reader in readers)
    )


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read shipped order lines as (sku, day, quantity)."""
    return ORDER_LINES.read(spark, data_dir).selectExpr(
        "l_partkey AS sku", "date(l_shipdate) AS day", "l_quantity AS quantity"
    )


def load_full_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the panel with promotions and seasons."""
    return build_panel(*read_feeds(spark, data_dir))


def load_promo_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the panel with promotions but no seasons."""
    return build_panel(SALES.read(spark, data_dir), PROMOS.read(spark, data_dir))


def load_season_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the panel with seasons but no promotions."""
    return build_panel(
        SALES.read(spark, data_dir), calendar=CALENDAR.read(spark, data_dir)
    )


def load_sales_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the panel with sales only."""
    return build_panel(SALES.read(spark, data_dir))


def load_sales_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per SKU with its panel sales as an array."""
    return pack_sales(load_sales_panel(spark, data_dir))


def load_model_input(
    spark: SparkSession, data_dir: str, train_percent: float = TRAIN_PERCENT
) -> DataFrame:
    """Load the full panel with model features and the train/test split."""
    return build_features(load_full_panel(spark, data_dir), train_percent)
