"""NumPy time series statistics shared by the diagnostics and the ARIMA learner."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from demandkit.functions.batches import stack_padded
from demandkit.functions.numbers import TOLERANCE

SIGNIFICANCE = 0.05
# The 97.5th percentile of the standard normal distribution, for two-sided 95% confidence bands.
Z_95 = 1.959964

# MacKinnon's (1994) p-value approximation for a regression with a constant: the valid range of
# the test statistic, the breakpoint between the two polynomials, and their coefficients.
_LOWEST, _MEETING, _HIGHEST = -18.83, -1.61, 2.74
_LOW_POLYNOMIAL = (2.1659, 1.4412, 0.038269)
_HIGH_POLYNOMIAL = (1.7339, 0.93202, -0.12745, -0.010368)
# Series are padded to a multiple of this length so that those of similar length can be batched.
_LENGTH_BUCKET_SIZE = 32


class UnitRootTest(NamedTuple):
    """ADF test result for one series. p_value <= SIGNIFICANCE indicates stationarity."""

    adf_stat: float | None = None
    p_value: float | None = None
    used_lag: int | None = None
    n_obs: int | None = None
    status: str = "ok"


def has_variance(values: np.ndarray) -> bool:
    """Return whether the values differ by more than rounding error."""
    return np.ptp(values) >= TOLERANCE


def lag_matrix(values: np.ndarray, n_lags: int) -> np.ndarray:
    """Build a matrix for each series with one row per lag 1..n_lags, zero-filled at the start."""
    lagged = np.zeros((*values.shape[:-1], n_lags, values.shape[-1]))
    for lag in range(1, n_lags + 1):
        lagged[..., lag - 1, lag:] = values[..., :-lag]
    return lagged


def compute_acf(values: np.ndarray, top_lag: int) -> np.ndarray:
    """Compute the ACF of a non-constant series at lags 0..top_lag, centered on its overall mean."""
    centered = (values - values.mean()) / np.ptp(values)
    autocov = np.correlate(np.append(centered, np.zeros(top_lag)), centered)
    return autocov / autocov[0]


def acf_with_band(values: np.ndarray, top_lag: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ACF and its Bartlett 95% confidence band; both are empty for a constant series."""
    if not has_variance(values):
        return np.empty(0), np.empty(0)
    acf = compute_acf(values, top_lag)
    variance = (2 * np.cumsum(acf[:-1] ** 2) - 1) / len(values)
    return acf, np.append(0.0, Z_95 * np.sqrt(variance))


def durbin_levinson(acf: np.ndarray) -> np.ndarray:
    """Compute the PACF from the ACF. Both have one row per lag and one column per series."""
    pacf = np.ones_like(acf)
    coefs = np.zeros_like(acf)
    variance = acf[0].copy()
    with np.errstate(all="ignore"):
        for lag in range(1, len(acf)):
            explained = np.einsum("ks,ks->s", coefs[1:lag], acf[lag - 1 : 0 : -1])
            pacf[lag] = coefs[lag] = (acf[lag] - explained) / variance
            coefs[1:lag] -= pacf[lag] * coefs[lag - 1 : 0 : -1]
            variance *= 1 - pacf[lag] ** 2
    return pacf


def difference_until_stationary(
    series: Sequence[np.ndarray], most: int
) -> list[tuple[int, UnitRootTest]]:
    """Difference each series up to `most` times, until it is stationary or can't be tested."""
    results, pending = {}, range(len(series))
    for n_diffs in range(most + 1):
        differenced = [np.diff(series[idx], n_diffs) for idx in pending]
        tests = dict(zip(pending, dickey_fuller_each(differenced)))
        results |= {idx: (n_diffs, test) for idx, test in tests.items()}
        valid_tests = {idx: test for idx, test in tests.items() if test.status == "ok"}
        pending = [
            idx for idx, test in valid_tests.items() if test.p_value > SIGNIFICANCE
        ]
    return list(results.values())


def dickey_fuller(values: np.ndarray) -> UnitRootTest:
    """Run `dickey_fuller_each` on a single series."""
    return dickey_fuller_each([values])[0]


def dickey_fuller_each(series: Sequence[np.ndarray]) -> list[UnitRootTest]:
    """Run the augmented Dickey-Fuller (ADF) test on each series.

    First differences are regressed on a constant, the lagged level and lagged differences, with
    the lag order selected by AIC. The candidate models are nested and use the same observations,
    so one QR factorization gives all their residual sums of squares. Padding depends only on a
    series' own length, so its result is independent of the other series in the batch.
    """
    tests = [UnitRootTest(status="too_short")] * len(series)
    buckets = {}
    for idx, values in enumerate(series):
        length = len(values)
        max_lag = min(math.ceil(12 * (length / 100) ** 0.25), length // 2 - 2)
        if max_lag >= 0 and has_variance(values):
            buckets.setdefault(
                (max_lag, length + -length % _LENGTH_BUCKET_SIZE), []
            ).append(idx)
        elif max_lag >= 0:
            tests[idx] = UnitRootTest(status="constant")
    for (max_lag, width), indices in buckets.items():
        batch_results = _run_adf_batch([series[idx] for idx in indices], max_lag, width)
        for row, idx in enumerate(indices):
            tests[idx] = batch_results.get(row, UnitRootTest(status="singular"))
    return tests


def _run_adf_batch(
    series: list[np.ndarray], most: int, width: int
) -> dict[int, UnitRootTest]:
    """Return ADF results with up to `most` lags by batch index, omitting singular regressions."""
    values = stack_padded(series, width)
    lengths = np.array([len(ts) for ts in series])
    valid_mask, rows = np.arange(width) < lengths[:, None], np.arange(len(series))
    sorted_values = np.sort(np.where(valid_mask, values, np.inf))
    value_range = sorted_values[rows, lengths - 1] - sorted_values[:, 0]
    lower = sorted_values[rows, (lengths - 1) // 2]
    upper = sorted_values[rows, lengths // 2]
    median = np.where(lengths % 2, lower, (lower + upper) / 2)
    adf_matrix = _build_adf_matrix(
        (values - median[:, None]) / value_range[:, None], most
    )
    adf_matrix[~valid_mask[:, 1:]] = 0

    # Rank check: R's diagonal measures each column's component orthogonal to the preceding ones.
    # It must exceed rounding error relative to both the column norm and the original values.
    r_factor = np.linalg.qr(adf_matrix[:, most:], mode="r")
    noise_floor = (
        np.maximum(
            TOLERANCE * np.minimum(value_range, 1), 1e-12 * np.abs(values).max(axis=1)
        )
        / value_range
    )
    rank_tol = TOLERANCE * np.linalg.norm(r_factor, axis=1) + noise_floor[:, None]
    rows = np.flatnonzero((np.abs(np.linalg.diagonal(r_factor)) > rank_tol).all(axis=1))
    r_factor = r_factor[rows]
    diff_lengths = lengths[rows] - 1
    rss = np.cumsum(r_factor[:, ::-1, -1] ** 2, axis=1)[:, ::-1][:, 2:]
    aic = (diff_lengths - most)[:, None] * np.log(rss) + 2 * np.arange(most + 1)
    lags = aic.argmin(axis=1)
    n_obs = diff_lengths - lags
    statistics = _scaled_t_ratio(r_factor, adf_matrix[rows, :most], lags) * np.sqrt(
        n_obs - lags - 2
    )
    results = zip(*(array.tolist() for array in (rows, statistics, lags, n_obs)))
    return {
        row: UnitRootTest(stat, _adf_p_value(stat), *counts)
        for row, stat, *counts in results
    }


def _build_adf_matrix(values: np.ndarray, n_lags: int) -> np.ndarray:
    """Build a matrix per series: constant, lagged level, lagged differences, target difference."""
    levels = values[:, None, :-1]
    diffs = np.diff(values)
    return np.hstack(
        [np.ones_like(levels), levels, lag_matrix(diffs, n_lags), diffs[:, None]]
    ).mT


def _scaled_t_ratio(
    r_factor: np.ndarray, leading_rows: np.ndarray, lags: np.ndarray
) -> np.ndarray:
    """Return the lagged level's t-ratio divided by sqrt(dof), using each series' selected `lags`.

    `r_factor` summarizes the observations shared by all candidate models. A lower lag order also
    makes some of `leading_rows` usable. Each unused lag column is isolated in its own dummy row so
    that it doesn't affect the other columns.
    """
    max_lag = leading_rows.shape[1]
    is_unused_lag = np.arange(max_lag) >= lags[:, None]
    dummy_rows = np.eye(max_lag, max_lag + 3, 2) * is_unused_lag[:, :, None]
    rows = np.hstack([r_factor, leading_rows * is_unused_lag[:, :, None]])
    rows = np.hstack([rows * (1 - dummy_rows.sum(axis=1, keepdims=True)), dummy_rows])
    # With the level as the last regressor, its t-ratio follows from R's bottom-right 2x2 block.
    r_block = np.linalg.qr(rows[..., [0, *range(2, max_lag + 2), 1, -1]], mode="r")[
        :, -2:, -2:
    ]
    return np.sign(r_block[:, 0, 0]) * r_block[:, 0, 1] / np.abs(r_block[:, 1, 1])


def _adf_p_value(statistic: float) -> float:
    if not _LOWEST <= statistic <= _HIGHEST:
        return float(statistic > _HIGHEST)
    coefficients = _LOW_POLYNOMIAL if statistic <= _MEETING else _HIGH_POLYNOMIAL
    z = sum(
        coefficient * statistic**power for power, coefficient in enumerate(coefficients)
    )
    return math.erfc(-z / math.sqrt(2)) / 2
