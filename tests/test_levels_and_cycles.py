"""Test the Kalman smoother against a dense solve, cycle detection against a DFT, and elasticity."""

import math
from fractions import Fraction

import numpy as np
import pytest

from demandkit.operators import cycles, state_space
from demandkit.plans import diagnostics, forecasting, inputs, planning
from demandkit.sources.tables import SALES
from tests.support import (
    to_sorted_pandas,
    add_row_ids,
    get_sales_by_sku,
    make_series_tables,
    run_reference_sql,
    write_tables,
)


def test_levels_and_variances_match_dense_gaussian_solve(spark, awkward_dir):
    smoothed = to_sorted_pandas(diagnostics.smooth_unreported_weeks(spark, awkward_dir))
    assert list(smoothed.reported.fillna(0)) == list(
        run_reference_sql("prepare_panel", awkward_dir).sales
    )
    for _, series in smoothed.groupby("sku"):
        is_observed = series.reported.notna().values
        values = series.reported.fillna(0).values
        diff_matrix = np.diff(np.eye(len(series)), axis=0)
        inverse = np.linalg.inv(np.diag(is_observed) + 42 * diff_matrix.T @ diff_matrix)
        level = inverse @ values
        penalized_rss = (
            is_observed @ (values - level) ** 2 + 42 * (np.diff(level) ** 2).sum()
        )
        variance = (
            inverse.diagonal() * penalized_rss / (is_observed.sum() - 1 or np.nan)
        )
        np.testing.assert_allclose(series.level, level, atol=1e-9)
        np.testing.assert_allclose(series.variance, variance, atol=1e-9)


def test_smoother_uses_reported_zeros_and_skips_missing_values(spark, tmp_path):
    sku_a_rows = [(1, math.nan), (1, 6.0), (2, None), (2, 5.0), (4, 0.0), (5, math.inf)]
    sales = add_row_ids([*(("a", *row) for row in sku_a_rows), ("b", 3, 1.0)])
    data_dir = write_tables(tmp_path, weekly_sales=sales)
    (_, a), (_, b) = to_sorted_pandas(
        diagnostics.smooth_unreported_weeks(spark, data_dir)
    ).groupby("sku")
    np.testing.assert_array_equal(a.reported, [6, np.nan, np.nan, 0, np.nan])
    np.testing.assert_allclose(a.level, 3 + np.array([3, 1, -1, -3, -3]) / 29)
    assert list(b.level) == [1, 1, 1] and b.variance.isna().all()


def dense_deviance(reported, span):
    """Return -2 log-likelihood of the differenced observations, up to an additive constant."""
    observed_idx = np.flatnonzero(~np.isnan(reported))
    diff_matrix = np.diff(np.eye(len(observed_idx)), axis=0)
    diffs = np.diff(reported[observed_idx])
    covariance = diff_matrix @ diff_matrix.T + np.diag(
        np.diff(observed_idx)
    ) / state_space.span_to_variance_ratio(span)
    quadratic_form = diffs @ np.linalg.solve(covariance, diffs)
    return len(diffs) * np.log(quadratic_form) + np.linalg.slogdet(covariance)[1]


def test_fitted_spans_maximize_likelihood_and_bands_match_dense_solve(
    spark, awkward_dir
):
    panel = to_sorted_pandas(
        state_space.build_reported_panel(SALES.read(spark, awkward_dir))
    )
    bands = to_sorted_pandas(
        forecasting.forecast_level_bands(spark, awkward_dir, weeks=3, coverage=0.95)
    )
    for (_, series), (_, actual) in zip(
        panel.groupby("sku"), bands.groupby("sku"), strict=True
    ):
        reported, span = np.append(series.reported, [np.nan] * 3), actual.span.iloc[0]
        is_observed = ~np.isnan(reported)
        values = np.nan_to_num(reported)
        if is_observed.sum() > 2 and series.reported.nunique() > 1:
            min_deviance = min(
                dense_deviance(reported, candidate)
                for candidate in state_space.CANDIDATE_SPANS
            )
            assert dense_deviance(reported, span) == pytest.approx(
                min_deviance, abs=1e-6
            )
        else:
            assert span == state_space.DEFAULT_SPAN
        diff_matrix = np.diff(np.eye(len(is_observed)), axis=0)
        inverse = np.linalg.inv(
            np.diag(is_observed)
            + state_space.span_to_variance_ratio(span) * diff_matrix.T @ diff_matrix
        )
        level = inverse @ values
        noise_variance = max(values @ (values - level), 0) / (
            is_observed.sum() - 1 or np.nan
        )
        half_width = 1.959964 * np.sqrt(noise_variance * (inverse.diagonal() + 1))
        expected = np.column_stack([level, level - half_width, level + half_width])[
            -3:
        ].clip(0)
        np.testing.assert_allclose(
            actual[["forecast", "lower", "upper"]], expected, 1e-6, 1e-3
        )


def test_recovers_simulated_spans_and_bands_cover_holdout_weeks(spark, tmp_path):
    rng = np.random.default_rng(0)
    true_spans = np.repeat([3, 20], 150)
    drift = rng.normal(size=(300, 208)) / np.sqrt((true_spans[:, None] ** 2 - 1) / 4)
    sales = 200 + drift.cumsum(1) + rng.normal(size=drift.shape)
    history = np.where(rng.random((300, 200)) < 0.3, np.nan, sales[:, :200])
    series = {
        f"{k:03}": values.tolist()
        for k, values in enumerate([*history, history[0] * 1e300])
    }
    data_dir = write_tables(tmp_path, **make_series_tables(series))
    bands = to_sorted_pandas(forecasting.forecast_level_bands(spark, data_dir, weeks=8))
    span, lower, upper = (
        bands[name].values.reshape(-1, 8) for name in ("span", "lower", "upper")
    )
    assert np.median(span[:300].reshape(2, -1), 1) == pytest.approx([3, 20], rel=0.15)
    is_covered = (lower[:300] <= sales[:, 200:]) & (sales[:, 200:] <= upper[:300])
    assert is_covered.mean() == pytest.approx(0.8, abs=0.04)
    assert upper[300] == pytest.approx(upper[0] * 1e300)


def exact_tail_probability(g_statistic, q):
    remainders = enumerate(
        (max(1 - j * Fraction(g_statistic), 0) for j in range(1, q + 1)), 1
    )
    return float(
        sum(
            (-1) ** (j - 1) * math.comb(q, j) * remainder ** (q - 1)
            for j, remainder in remainders
        )
    )


@pytest.mark.parametrize("q", [2, 3, 20, 156, 400])
def test_fisher_g_p_value_avoids_catastrophic_cancellation(q):
    for g_statistic in np.geomspace(1 / q, 1, 25).tolist():
        assert cycles.fisher_g_p_value(g_statistic, q) == pytest.approx(
            exact_tail_probability(g_statistic, q), 1e-12, 1e-300
        )


def test_periodogram_peaks_and_powers_match_direct_dft(spark, awkward_dir):
    actual = to_sorted_pandas(diagnostics.demand_cycles(spark, awkward_dir)).set_index(
        "sku"
    )
    spectra = to_sorted_pandas(
        cycles.periodograms(inputs.load_sales_series(spark, awkward_dir))
    )
    assert set(actual.status) == {"ok", "flat", "too_short"}
    for sku, sales in get_sales_by_sku(awkward_dir).items():
        row = actual.loc[sku]
        t = np.arange(len(sales))
        q = (len(sales) - 1) // 2
        assert (
            row.n == len(sales) and (row.status == "ok") == row.iloc[2:].notna().any()
        )
        if q < 2:
            assert row.status == "too_short"
            continue
        dft_matrix = np.exp(-2j * np.pi * np.outer(np.arange(1, q + 1), t) / len(t))
        powers = abs(
            dft_matrix @ (sales - np.polyval(np.polyfit(t, sales, 1), t))
        ) ** 2 / len(t)
        np.testing.assert_allclose(spectra.power[spectra.sku == sku], powers, atol=1e-8)
        if powers.sum() <= 1e-12 * sales @ sales:
            assert row.status == "flat"
            continue
        peak = powers.argmax() + 1
        g_statistic = powers.max() / powers.sum()
        expected = [
            peak,
            len(t) / peak,
            g_statistic,
            exact_tail_probability(g_statistic, q),
        ]
        assert list(row.iloc[2:6]) == pytest.approx(expected)
        assert row.is_periodic == (row.p_value <= 0.05)


def test_detects_simulated_cycles_at_any_scale_with_few_false_positives(
    spark, tmp_path
):
    rng, t = np.random.default_rng(0), np.arange(208)
    series = {f"noise {k}": 50 + rng.normal(size=208) for k in range(200)}
    for period in (13, 52):
        series[f"{period}"] = series["noise 0"] + t / 9 + np.sin(2 * np.pi * t / period)
    series |= {"huge": series["13"] * 1e300, "tiny": series["13"] * 1e-300}
    series["tied"] = 9 + sum(np.cos(2 * np.pi * k * (t + 0.5) / 208) for k in (8, 26))
    tables = make_series_tables(
        {sku: values.tolist() for sku, values in series.items()}
    )
    actual = to_sorted_pandas(
        diagnostics.demand_cycles(spark, write_tables(tmp_path, **tables))
    )
    periodic = actual.set_index("sku").loc[["13", "52", "huge", "tiny", "tied"]]
    assert (
        list(periodic.period_weeks) == [13, 52, 13, 13, 26]
        and periodic.is_periodic.all()
    )
    assert 0.01 < actual.is_periodic[actual.sku.str.startswith("noise")].mean() < 0.1


def test_price_elasticity_controls_for_promotions(spark, tmp_path):
    flags = [week % 3 // 2 for week in range(30)]
    prices = [4 - flag + week % 4 / 10 for week, flag in enumerate(flags)]
    sales = (
        ("a", k, 90 * 3 ** flags[k] * price**-1.5, price)
        for k, price in enumerate(prices)
    )
    promos = add_row_ids(("a", week, flag) for week, flag in enumerate(flags))
    data_dir = write_tables(
        tmp_path, weekly_sales=add_row_ids(sales), weekly_promos=promos
    )
    (row,) = planning.price_elasticity(spark, data_dir).collect()
    assert row[1:] == pytest.approx((30, 2, -1.5, 0), abs=1e-6)
