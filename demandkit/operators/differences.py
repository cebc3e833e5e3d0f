"""Sales differenced at several lags, and the differencing lags that each diagnostic uses."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lag, lit, stack, when

from demandkit.operators.series import sku_time_window

# Weekly, monthly and seasonal differencing lags, in rows. Partial autocorrelation uses lag 2 for
# its weekly difference, and runs up to half the series length minus a margin per differencing lag.
DIFFERENCE_LAGS = (1, 4, 13)
PACF_MARGINS = {2: 3, 4: 4, 13: 13}
# Seasonal differencing applies only to series longer than SEASONAL_MIN_ROWS.
SEASONAL_DISTANCE, SEASONAL_MIN_ROWS = 13, 100


def with_differences(
    panel: DataFrame, diff_lags: Sequence[int] = (1, 2, 4, 13)
) -> DataFrame:
    """Add diff_<d>: sales minus the SKU's sales d rows earlier, null in its first d rows."""
    window = sku_time_window()
    return panel.withColumns(
        {f"diff_{d}": col("sales") - lag("sales", d).over(window) for d in diff_lags}
    )


def difference_series(
    series: DataFrame, diff_lags: Sequence[int] = DIFFERENCE_LAGS
) -> DataFrame:
    """Difference `pack_sales` rows, producing one row per SKU and eligible differencing lag d.

    Returns sku, n, d, and the m differences as the array `values`, which may be empty.
    """
    values_expr = (
        "transform(slice(sales, d + 1, m), (later, i) -> later - sales[i]) AS values"
    )
    return _explode_difference_lags(series, diff_lags).selectExpr(
        "sku", "n", "d", "m", values_expr
    )


def acf_max_lag() -> Column:
    """Return the maximum autocorrelation lag for m differences."""
    return expr("int(least(ceil(10 * log10(m)), m - 1))")


def pacf_max_lag(margins: Mapping[int, int] = PACF_MARGINS) -> Column:
    """Return the maximum partial autocorrelation lag for n rows differenced at lag d."""
    cases = " ".join(f"WHEN {d} THEN {margin}" for d, margin in margins.items())
    return expr(f"int(n DIV 2) - CASE d {cases} END")


def plan_diagnostics(panel: DataFrame) -> DataFrame:
    """List the differencing lags and maximum lag of each statistic, given each SKU's length.

    top_lag is null for the unit root test, which selects its own, and for series that are too short.
    """
    lengths = panel.filter("t = 0").select("sku", "n")
    statistics = {
        "adf": (DIFFERENCE_LAGS, expr("int(NULL)")),
        "acf": (DIFFERENCE_LAGS, acf_max_lag()),
        "pacf": (list(PACF_MARGINS), pacf_max_lag()),
    }
    stack_args = (
        arg
        for name, (diff_lags, max_lag) in statistics.items()
        for arg in (lit(name), col("d").isin(*diff_lags), when(max_lag >= 1, max_lag))
    )
    return (
        _explode_difference_lags(lengths, sorted({*DIFFERENCE_LAGS, *PACF_MARGINS}))
        .select(
            "*",
            stack(lit(len(statistics)), *stack_args).alias(
                "statistic", "used", "top_lag"
            ),
        )
        .filter("used")
        .select("sku", "n", "statistic", "d", "m", "top_lag")
    )


def _explode_difference_lags(series: DataFrame, diff_lags: Sequence[int]) -> DataFrame:
    return (
        series.withColumn("d", explode(lit(list(diff_lags))))
        .filter(f"d < {SEASONAL_DISTANCE} OR n > {SEASONAL_MIN_ROWS}")
        .withColumn("m", expr("greatest(n - d, 0)"))
    )
