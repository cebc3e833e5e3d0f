"""Test that point-in-time forecasts are computed one SKU at a time."""

from datetime import datetime

from demandkit.operators.hindsight import point_in_time_forecasts
from demandkit.operators.panel import build_panel
from demandkit.sources.tables import RESTATEMENTS, SALES
from tests.support import add_row_ids, get_physical_plan


def test_replay_cogroups_by_sku_and_ignores_restatements_outside_panel(spark):
    early_ts = datetime(2024, 1, 1)
    late_ts = datetime(2025, 1, 1)
    sales_rows = [
        ("a", 202401, 0.0),
        ("a", 202402, 4.0),
        ("a", 202404, 6.0),
        ("b", 202403, 0.0),
    ]
    schema = SALES.plus(loaded_at="timestamp_ntz").schema
    sales = spark.createDataFrame(
        add_row_ids((*row, early_ts) for row in sales_rows), schema
    )
    restated_weeks = [
        ("a", 202401, early_ts),
        ("a", 202402, late_ts),
        ("a", 202409, early_ts),
        ("c", 202402, late_ts),
    ]
    restatements = add_row_ids(
        (sku, week, 9.0, False, "recount", ts) for sku, week, ts in restated_weeks
    )
    restatements = spark.createDataFrame(restatements, RESTATEMENTS.schema)
    forecasts = point_in_time_forecasts(build_panel(sales), sales, restatements)
    assert forecasts.collect() == [
        ("a", 202404, datetime(2024, 1, 22), 6.0, 4.0, 9.0, 1)
    ]
    assert "CoGroups" in get_physical_plan(
        forecasts
    ) and "ArrowEvalPython" not in get_physical_plan(forecasts)
