"""Test that pack_series builds the season code map once per SKU and reuses it for every week."""

import re

from demandkit.operators.forecasts import pack_series
from tests.support import get_physical_plan


def test_season_code_map_is_built_once_per_sku(spark):
    seasons = {
        "a": ["WINTER", None, "AUTUMN", "SPRING"],
        "b": ["WINTER"] * 2,
        "c": [None],
    }
    rows = [
        (sku, t, t, 1.0, season)
        for sku in seasons
        for t, season in enumerate(seasons[sku])
    ]
    schema = "sku string, t int, iso_week int, sales double, season string"
    packed_df = pack_series(spark.createDataFrame(rows, schema))
    assert packed_df.columns == ["sku", "weeks", "season_levels", "history"]
    codes_df = packed_df.select("sku", "history.season_code")
    assert re.search(
        r"lambdafunction\(coalesce\(level_codes#\d+\[lambda",
        get_physical_plan(codes_df),
    )
    assert dict(codes_df.collect()) == {"a": [2, 0, 0, 1], "b": [0, 0], "c": [0]}
