"""Augmented Dickey-Fuller (ADF) unit root tests on the series produced by `pack_sales`.

A series that can't be tested never fails the job. It gets null statistics and a status: too_short,
constant, or singular (its differences are fully determined by past values, as in a straight line).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from demandkit.functions.batches import map_chunks
from demandkit.functions.time_series import (
    SIGNIFICANCE,
    dickey_fuller_each,
    difference_until_stationary,
)
from demandkit.operators.differences import DIFFERENCE_LAGS, difference_series

_ADF_RESULT_SCHEMA = (
    "struct<adf_stat double, p_value double, used_lag int, n_obs int, status string>"
)


def run_unit_root_tests(series: DataFrame) -> DataFrame:
    """Run the ADF test on each SKU's undifferenced sales."""
    results_df = series.withColumn(
        "test", map_chunks(dickey_fuller_each, _ADF_RESULT_SCHEMA, "sales")
    )
    return results_df.select("sku", "test.*")


def check_stationarity(
    series: DataFrame, lags: Sequence[int] = DIFFERENCE_LAGS
) -> DataFrame:
    """Run the ADF test on each SKU's weekly, monthly and seasonal differences."""
    return (
        difference_series(series, lags)
        .withColumn(
            "test", map_chunks(dickey_fuller_each, _ADF_RESULT_SCHEMA, "values")
        )
        .selectExpr(
            "sku", "d", "test.*", f"test.p_value <= {SIGNIFICANCE} AS is_stationary"
        )
    )


def differencing_orders(series: DataFrame, max_diffs: int = 2) -> DataFrame:
    """Return the differencing order each SKU needs for stationarity, with the last ADF result."""
    search_result = map_chunks(
        difference_until_stationary,
        f"struct<n_diffs int, test {_ADF_RESULT_SCHEMA}>",
        "sales",
        most=max_diffs,
    )
    return (
        series.withColumn("search", search_result)
        .select("sku", "search.n_diffs", "search.test.*")
        .selectExpr(
            "sku",
            "n_diffs",
            f"""CASE WHEN status != 'ok' THEN status
                     WHEN p_value <= {SIGNIFICANCE} THEN 'stationary'
                     ELSE 'not_stationary' END AS outcome""",
            "adf_stat",
            "p_value",
            "used_lag",
        )
    )
