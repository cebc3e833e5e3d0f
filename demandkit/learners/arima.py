"""Regression on promotions with ARIMA errors, using Box-Jenkins model identification."""

import math
from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

import numpy as np

from demandkit.functions.batches import stack_padded
from demandkit.functions.numbers import TOLERANCE
from demandkit.functions.time_series import (
    Z_95,
    difference_until_stationary,
    durbin_levinson,
    lag_matrix,
)

ARIMA_FIT_SCHEMA = (
    "struct<p int, d int, q int, promo_effect double, one_step array<double>>"
)

# Default upper bounds for the (p, d, q) order search.
MAX_ORDER = (3, 2, 2)

# Columns whose relative QR diagonal entry is below this are treated as potentially collinear.
_COLLINEARITY_TOLERANCE = 1e-4


class _ModelSpec(NamedTuple):
    max_p: int
    d: int
    max_q: int
    has_constant: bool


class _Residuals(NamedTuple):
    """Residuals of a differenced series after removing the constant and promotion `effect`."""

    family: _ModelSpec
    effect: float
    explained: np.ndarray
    values: np.ndarray
    known: int


def fit_arimas(
    sales: Sequence[np.ndarray],
    promoted: Sequence[np.ndarray],
    train_rows: Sequence[int],
    max_order: Sequence[int] = MAX_ORDER,
) -> list[tuple]:
    """Fit each series on its first `train_rows` rows and predict every row one step ahead.

    The unit root test determines d. The last significant PACF and ACF lags bound p and q, which
    are then selected by BIC. The test has low power on short or spiky series, so the resulting
    model is compared against a random walk and first-differenced models with and without drift,
    using absolute error on the training rows.
    """
    train_series = [y[:n_train] for y, n_train in zip(sales, train_rows)]
    adf_results = difference_until_stationary(train_series, max_order[1])
    residuals_by_series = [
        [
            _compute_residuals(y, promo_flags, n_train, spec)
            for spec in _candidate_specs(n_train, d, max_order)
        ]
        for y, promo_flags, n_train, (d, _) in zip(
            sales, promoted, train_rows, adf_results
        )
    ]
    models = iter(
        _fit_armas(
            [resid for candidates in residuals_by_series for resid in candidates]
        )
    )
    return [
        _select_best_fit(
            {resid.family: _integrate(y, resid, *next(models)) for resid in candidates},
            y,
            n_train,
        )
        for y, n_train, candidates in zip(sales, train_rows, residuals_by_series)
    ]


def _candidate_specs(
    train_rows: int, adf_d: int, max_order: Sequence[int]
) -> list[_ModelSpec]:
    max_p, max_d, max_q = max_order
    specs = [_ModelSpec(max_p, adf_d, max_q, has_constant=adf_d == 0)]
    if max_d and train_rows > 1:
        # Estimating drift requires an extra degree of freedom.
        first_diff_specs = (
            _ModelSpec(max_p, 1, max_q, has_drift)
            for has_drift in (False, train_rows > 3)
        )
        specs = [_ModelSpec(0, 1, 0, has_constant=False), *first_diff_specs, *specs]
    return list(dict.fromkeys(specs))


def _compute_residuals(
    sales: np.ndarray, promoted: np.ndarray, train_rows: int, spec: _ModelSpec
) -> _Residuals:
    n_obs = train_rows - spec.d
    sales_diff = np.diff(sales, spec.d)
    promo_diff = np.diff(promoted, spec.d)
    constant = sales_diff[:n_obs].sum() / n_obs * spec.has_constant
    x = promo_diff - promo_diff[:n_obs].sum() / n_obs * spec.has_constant
    effect = x[:n_obs] @ sales_diff[:n_obs] / (x[:n_obs] @ x[:n_obs] or 1)
    return _Residuals(
        spec, effect, constant + effect * x, sales_diff - constant - effect * x, n_obs
    )


def _integrate(
    sales: np.ndarray, resid: _Residuals, p: int, q: int, predicted_resid: np.ndarray
) -> tuple:
    """Add back the regression terms and invert differencing to get a fit on the sales scale."""
    d = resid.family.d
    predicted = np.append(np.zeros(d), resid.explained + predicted_resid)
    integration_coefs = [(-1) ** (k + 1) * math.comb(d, k) for k in range(1, d + 1)]
    return p, d, q, resid.effect, predicted + integration_coefs @ lag_matrix(sales, d)


def _select_best_fit(
    fits: dict[_ModelSpec, tuple], sales: np.ndarray, train_rows: int
) -> tuple:
    scoring_window = slice(max(spec.d for spec in fits), train_rows)

    def compute_penalized_error(spec: _ModelSpec) -> float:
        """Return the BIC for Laplace errors, transformed to the scale of the errors."""
        p, _, q, _, predicted = fits[spec]
        penalty = train_rows ** ((p + q + spec.has_constant) / (2 * train_rows))
        return np.abs(predicted - sales)[scoring_window].sum() * penalty

    return fits[min(fits, key=compute_penalized_error)]


def _fit_armas(residuals: list[_Residuals]) -> list[tuple]:
    """Fit an ARMA model to each residual series and return (p, q, one-step predictions) for each.

    Series of similar length are batched and zero-padded to the next perfect square. Padding
    depends only on a series' own length, so its fit is independent of the rest of the batch.
    """
    models = [(0, 0, 0.0)] * len(residuals)
    buckets = {}
    for idx, (spec, _, _, values, n_obs) in enumerate(residuals):
        if (spec.max_p or spec.max_q) and TOLERANCE < np.ptp(values[:n_obs]) < math.inf:
            buckets.setdefault((math.isqrt(n_obs), spec.max_p, spec.max_q), []).append(
                idx
            )
    for (sqrt_n_obs, max_p, max_q), indices in buckets.items():
        series = [residuals[idx].values for idx in indices]
        width = (sqrt_n_obs + 1) ** 2
        n_obs = np.array([residuals[idx].known for idx in indices])
        stacked = stack_padded(series, width)
        p, q, ar, ma = _select_arma_models(stacked[:, :width], n_obs, max_p, max_q)
        predicted = _predict_one_step(stacked, ar, ma)
        for row, idx in enumerate(indices):
            models[idx] = int(p[row]), int(q[row]), predicted[row, : len(series[row])]
    return models


def _select_arma_models(
    resid: np.ndarray, n_obs: np.ndarray, max_p: int, max_q: int
) -> list:
    """Fit candidate ARMA models with Hannan-Rissanen and select the best per row by BIC.

    A long autoregression estimates the innovations, which reduces each fit to least squares. Its
    order, sqrt(n_obs), also caps p and q so that degrees of freedom remain. Trains on the first
    `n_obs` values of each row. Returns p, q and the zero-padded AR and MA coefficients.
    """
    train_mask = np.arange(resid.shape[1]) < n_obs[:, None]
    value_range = np.ptp(
        np.where(train_mask, resid, resid[:, :1]), axis=1, keepdims=True
    )
    resid = np.where(train_mask, resid, 0) / value_range
    p_bound, q_bound = _last_significant_lags(resid, train_mask, max(max_p, max_q))
    lagged = lag_matrix(resid, math.isqrt(n_obs[0]))
    innovations = resid - (
        _least_squares(lagged, resid, train_mask)[:, :, None] * lagged
    ).sum(axis=1)

    candidates = []
    for p, q in product(range(max_p + 1), range(max_q + 1)):
        rows = np.flatnonzero((p_bound >= p) & (q_bound >= q))
        ar, ma = np.zeros((len(rows), max_p)), np.zeros((len(rows), max_q))
        if len(rows) and p + q:
            regressors = np.hstack(
                [lag_matrix(resid[rows], p), lag_matrix(innovations[rows], q)]
            )
            ar[:, :p], ma[:, :q] = np.hsplit(
                _least_squares(regressors, resid[rows], train_mask[rows]), [p]
            )
        is_stable = _is_stable(ar[:, :p]) & _is_stable(-ma[:, :q])
        orders = np.full(len(rows), p), np.full(len(rows), q)
        candidates.append([array[is_stable] for array in (rows, *orders, ar, ma)])
    rows, p, q, ar, ma = map(np.concatenate, zip(*candidates))

    errors = (resid[rows] - _predict_one_step(resid[rows], ar, ma)) * train_mask[rows]
    bic = n_obs[rows] * np.log((errors**2).sum(axis=1) + TOLERANCE) + (
        p + q
    ) * np.log(n_obs[rows])
    sort_order = np.lexsort([bic, rows])
    best_idx = sort_order[rows[sort_order].searchsorted(np.arange(len(resid)))]
    return [array[best_idx] for array in (p, q, ar, ma)]


def _last_significant_lags(
    resid: np.ndarray, train_mask: np.ndarray, max_lag: int
) -> list[np.ndarray]:
    """Return each row's last lag outside the 95% confidence band, for the PACF and the ACF."""
    n_obs = train_mask.sum(axis=1)
    lags = np.arange(1, max_lag + 1)[:, None]
    centered = (resid - (resid.sum(axis=1) / n_obs)[:, None]) * train_mask
    lagged = np.hstack([centered[:, None], lag_matrix(centered, max_lag)])
    autocov = (lagged * centered[:, None]).sum(axis=2).T
    acf = autocov / autocov[0]
    band = Z_95 * np.sqrt((2 * np.cumsum(acf[:-1] ** 2, axis=0) - 1) / n_obs)
    significant_masks = (
        np.abs(durbin_levinson(acf)[1:]) > band[0],
        np.abs(acf[1:]) > band,
    )
    return [
        (lags * (mask & (lags**2 < n_obs))).max(axis=0) for mask in significant_masks
    ]


def _least_squares(
    regressors: np.ndarray, targets: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    """Solve least squares for each series, using the minimum-norm solution if rank-deficient."""
    n = regressors.shape[1]
    augmented = np.hstack([regressors * train_mask[:, None], targets[:, None]])
    r_factors = np.linalg.qr(augmented.mT, mode="r")
    min_diagonal = np.abs(np.linalg.diagonal(r_factors)[:, :n]).min(axis=1)
    is_full_rank = min_diagonal > _COLLINEARITY_TOLERANCE * np.abs(r_factors).max(
        axis=(1, 2)
    )
    coefs = np.empty((len(regressors), n))
    full_rank_r = r_factors[is_full_rank, :n]
    coefs[is_full_rank] = np.linalg.solve(full_rank_r[..., :n], full_rank_r[..., n:])[
        ..., 0
    ]
    for idx in np.flatnonzero(~is_full_rank):
        coefs[idx] = np.linalg.lstsq(
            regressors[idx].T[train_mask[idx]], targets[idx, train_mask[idx]]
        )[0]
    return coefs


def _predict_one_step(resid: np.ndarray, ar: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Compute one-step-ahead ARMA predictions for each row from its past values and errors."""
    values = np.ascontiguousarray(resid.T)
    predicted = np.zeros((len(values) + ma.shape[1], len(resid)))
    ma_coefs = ma.T.copy()
    for lag, ar_coef in enumerate(ar.T, 1):
        predicted[lag : len(values)] += ar_coef * values[:-lag]
    for t, value in enumerate(values):
        predicted[t + 1 : t + 1 + len(ma_coefs)] += ma_coefs * (value - predicted[t])
    return np.ascontiguousarray(predicted[: len(values)].T)


def _is_stable(coefs: np.ndarray) -> np.ndarray:
    """Check whether each row's companion matrix has all eigenvalues inside the unit circle."""
    is_stable = np.abs(coefs).sum(axis=1) < 0.999
    if len(inconclusive := np.flatnonzero(~is_stable)):
        companions = np.tile(np.eye(coefs.shape[1], k=-1), (len(inconclusive), 1, 1))
        companions[:, 0] = coefs[inconclusive]
        is_stable[inconclusive] = (
            np.abs(np.linalg.eigvals(companions)).max(axis=1) < 0.999
        )
    return is_stable
