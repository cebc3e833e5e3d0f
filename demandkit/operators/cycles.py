"""Periodicity detection: each series' periodogram, and Fisher's (1929) g-test of its peak."""

import math
from decimal import Decimal, localcontext

import numpy as np
from pyspark.sql import DataFrame

from demandkit.functions.batches import map_series
from demandkit.functions.numbers import TOLERANCE
from demandkit.functions.time_series import SIGNIFICANCE

# Total power up to this fraction of the sum of squared sales is treated as rounding error.
_FLAT_TOLERANCE = 1e-12
_PEAK_SCHEMA = "struct<status string, cycles int, power_share double, p_value double>"


def periodograms(series: DataFrame) -> DataFrame:
    """Compute the power at each Fourier frequency (cycles per series) from `pack_sales` rows."""
    powers = series.withColumn(
        "powers", map_series(periodogram, "array<double>", "sales")
    )
    return powers.selectExpr(
        "sku", "n", "posexplode(powers) AS (at, power)"
    ).selectExpr("sku", "at + 1 AS cycles", "n / (at + 1) AS period_weeks", "power")


def find_dominant_cycles(
    series: DataFrame, significance: float = SIGNIFICANCE
) -> DataFrame:
    """Return each SKU's periodogram peak and its p-value under the white noise hypothesis.

    Ties go to the longest period. The statistics are null unless the status is ok: a series is
    too_short below five weeks, and flat if no variance remains after detrending.
    """
    return series.withColumn(
        "peak", map_series(_peak, _PEAK_SCHEMA, "sales")
    ).selectExpr(
        "sku",
        "n",
        "peak.status",
        "peak.cycles",
        "n / peak.cycles AS period_weeks",
        "peak.power_share",
        "peak.p_value",
        f"peak.p_value <= {significance} AS is_periodic",
    )


def periodogram(sales: np.ndarray) -> np.ndarray:
    """Return the power of the linearly detrended sales at 1, 2, ... cycles, below n / 2."""
    if len(sales) < 3:
        return np.empty(0)
    time = np.arange(len(sales)) - (len(sales) - 1) / 2
    centred = sales - sales.mean()
    spectrum = np.fft.rfft(centred - time * (time @ centred) / (time @ time))
    return np.abs(spectrum[1 : (len(sales) + 1) // 2]) ** 2 / len(sales)


def fisher_g_p_value(power_share: float, n_frequencies: int) -> float:
    """Return the probability that white noise has at least `power_share` at any one frequency.

    The terms alternate in sign and can reach exp(first_term), so the decimal precision grows to
    match. If the first term exceeds 40, the p-value is 1 to double precision.
    """
    first_term = n_frequencies * (1 - power_share) ** (n_frequencies - 1)
    if first_term > 40:
        return 1.0
    with localcontext(prec=20 + math.ceil(first_term / 2)):
        total = Decimal(0)
        for j in range(1, min(math.floor(1 / power_share), n_frequencies) + 1):
            term = math.comb(n_frequencies, j) * (1 - j * Decimal(power_share)) ** (
                n_frequencies - 1
            )
            total += term if j % 2 else -term
            if term < abs(total).scaleb(-18):
                break
    return min(max(float(total), 0.0), 1.0)


def _peak(sales: np.ndarray) -> dict:
    if len(sales) < 5:
        return {"status": "too_short"}
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring.
    sales = np.ldexp(sales, -np.frexp(np.abs(sales).max())[1])
    powers = periodogram(sales)
    if powers.sum() <= _FLAT_TOLERANCE * (sales @ sales):
        return {"status": "flat"}
    peak_idx = int(np.argmax(powers >= powers.max() * (1 - TOLERANCE)))
    power_share = float(powers[peak_idx] / powers.sum())
    p_value = fisher_g_p_value(power_share, len(powers))
    return {
        "status": "ok",
        "cycles": peak_idx + 1,
        "power_share": power_share,
        "p_value": p_value,
    }
