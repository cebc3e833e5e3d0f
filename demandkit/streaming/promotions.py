"""Streaming tables of actual sales per promotion and forecast sales for planned promotions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from demandkit.operators.reports import (
    SKU_WEEK,
    first_promos,
    week_seasons,
    weekly_reports,
)
from demandkit.operators.stored_models import forest_prediction
from demandkit.session import cached
from demandkit.sources.keyed_table import KeyedTable
from demandkit.streaming.runner import StreamRunner


def match_promo_sales(
    runner: StreamRunner, sales: DataFrame, promos: DataFrame
) -> KeyedTable:
    """Maintain one row per promoted SKU-week, with its sales once they are reported.

    Both streams feed a single aggregation with one state row per SKU-week; a stream-stream join
    would keep every row of both in state. A promotion superseded by a non-promo row is deleted.
    """
    schema = (
        "sku string, iso_week int, promo_flag int, is_reported boolean, sales double"
    )
    table = runner.table("promo_sales", schema, SKU_WEEK)
    promo_sales = (
        weekly_reports(sales, promos)
        .filter("promo_row_no IS NOT NULL")
        .selectExpr(
            *SKU_WEEK, "promo_flag", "sales IS NOT NULL AS is_reported", "sales"
        )
    )
    runner.upsert(promo_sales, table, remove_if="coalesce(promo_flag, 0) = 0")
    return table


def score_planned_promos(
    runner: StreamRunner,
    promos: DataFrame,
    models: DataFrame,
    calendar: DataFrame,
    last_week: int | None,
) -> KeyedTable:
    """Maintain predictions from stored random forests for SKU-weeks planned after `last_week`."""
    schema = """sku string, iso_week int, promo_flag int, season string, has_model boolean,
                predicted_rf double"""
    table = runner.table("promo_forecasts", schema, SKU_WEEK)

    def score_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df) as batch_promos:
            rf_models = models.select("sku", "season_levels", "rf").join(
                batch_promos, "sku", "semi"
            )
            predictions = (
                batch_promos.join(week_seasons(calendar), "iso_week", "left")
                .join(rf_models, "sku", "left")
                .withColumn("has_model", expr("rf IS NOT NULL"))
                .withColumn(
                    "predicted_rf", forest_prediction(col("promo_flag"), col("season"))
                )
            )
            table.commit(predictions, label)

    planned_promos = promos.filter(col("iso_week") > lit(last_week).cast("int"))
    runner.each_batch("promo_forecasts", first_promos(planned_promos), score_batch)
    return table
