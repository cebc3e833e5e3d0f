"""Autocorrelation and partial autocorrelation of differenced sales, from `pack_sales` rows."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, posexplode

from demandkit.functions.batches import (
    to_list_array,
    arrow_batch_udf,
    chunk_slices,
    to_numpy_views,
    map_series,
)
from demandkit.functions.numbers import TOLERANCE, chi_square_sf, finite_or_null
from demandkit.functions.time_series import (
    Z_95,
    compute_acf,
    acf_with_band,
    durbin_levinson,
    has_variance,
)
from demandkit.operators.differences import (
    DIFFERENCE_LAGS,
    PACF_MARGINS,
    acf_max_lag,
    difference_series,
    pacf_max_lag,
)


def autocorrelations(
    series: DataFrame, diff_lags: Sequence[int] = DIFFERENCE_LAGS
) -> DataFrame:
    """Return (sku, d, lag, acf, band) up to lag 10 * log10(m).

    band is Bartlett's 95% half-width. Constant differenced series produce no rows.
    """
    points = _compute_correlograms(series, diff_lags).selectExpr(
        "*", "posexplode(acf) AS (lag, value)"
    )
    return points.selectExpr("sku", "d", "lag", "value AS acf", "band[lag] AS band")


def white_noise_screen(
    series: DataFrame, diff_lags: Sequence[int] = DIFFERENCE_LAGS
) -> DataFrame:
    """Summarise each correlogram's significant lags and run the Ljung-Box test over all lags."""
    return (
        _compute_correlograms(series, diff_lags)
        .filter("size(acf) > 0")
        .selectExpr(
            "*", "sequence(1, size(acf) - 1) AS lags", "size(acf) - 1 AS n_lags"
        )
        .selectExpr(
            "*",
            "size(filter(lags, k -> abs(acf[k]) > band[k])) AS significant_lags",
            f"""aggregate(lags, 0D, (peak, k) -> greatest(peak, abs(acf[k])),
                          peak -> filter(lags, k -> abs(acf[k]) >= peak - {TOLERANCE})[0])
                AS strongest_lag""",
            """aggregate(lags, 0D, (total, k) -> total + acf[k] * acf[k] / (m - k)) * m * (m + 2)
               AS ljung_box""",
        )
        .withColumn("p_value", chi_square_sf(col("ljung_box"), col("n_lags")))
        .selectExpr(
            "sku",
            "d",
            "n_lags",
            "significant_lags",
            "strongest_lag",
            "acf[strongest_lag] AS strongest_acf",
            "ljung_box",
            "p_value",
            "p_value > 0.05 AS is_white_noise",
        )
    )


def partial_autocorrelations(
    series: DataFrame, margins: Mapping[int, int] = PACF_MARGINS, adjusted: bool = False
) -> DataFrame:
    """Return Yule-Walker (sku, d, lag, pacf, band) for each d in `margins`, up to lag n/2 - margin.

    `adjusted` divides each autocovariance by its own number of pairs instead of by m. That is
    less biased at low lags but unstable at high ones, where pacf can fall outside [-1, 1], and is
    null if the equations have no solution. Too-short or constant differenced series yield no rows.
    """
    return (
        difference_series(series, list(margins))
        .withColumn("top_lag", pacf_max_lag(margins))
        .filter("top_lag >= 1")
        .select(
            "sku",
            "d",
            "m",
            posexplode(_partial("values", "top_lag", adjusted=adjusted)).alias(
                "lag", "pacf"
            ),
        )
        .select(
            "sku",
            "d",
            "lag",
            finite_or_null(col("pacf")).alias("pacf"),
            expr(f"IF(lag = 0, 0, {Z_95} / sqrt(m)) AS band"),
        )
    )


def _compute_correlograms(series: DataFrame, diff_lags: Sequence[int]) -> DataFrame:
    return_type = "struct<acf array<double>, band array<double>>"
    return (
        difference_series(series, diff_lags)
        .filter("m >= 2")
        .withColumn(
            "correlogram",
            map_series(acf_with_band, return_type, "values", acf_max_lag()),
        )
        .select("sku", "d", "m", "correlogram.*")
    )


@arrow_batch_udf("array<double>")
def _partial(values: pa.Array, top_lags: pa.Array, *, adjusted: bool) -> pa.Array:
    series = to_numpy_views(values)
    counts = (top_lags.to_numpy() + 1) * [has_variance(x) for x in series]
    results = []
    for chunk in chunk_slices(counts, 25_000):
        lag_mask = np.arange(counts[chunk].max(initial=1)) < counts[chunk, None]
        acf = np.zeros(lag_mask.shape[::-1])
        for column, (x, count) in enumerate(zip(series[chunk], counts[chunk])):
            if count:
                scale = len(x) / (len(x) - np.arange(count)) if adjusted else 1
                acf[:count, column] = compute_acf(x, count - 1) * scale
        results.append(durbin_levinson(acf).T[lag_mask])
    return to_list_array(np.concatenate(results), counts)
