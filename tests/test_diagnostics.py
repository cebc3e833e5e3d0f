"""Test diagnostics that can't be expressed in SQL against direct reference implementations."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from demandkit.functions.numbers import chi_square_sf
from demandkit.functions.time_series import dickey_fuller
from demandkit.operators.smoothing import with_ewma
from demandkit.operators.trends import rank_trend
from demandkit.plans import diagnostics, forecasting
from demandkit.sources.runs import Run
from tests.support import (
    assert_tables_equal,
    to_sorted_pandas,
    get_sales_by_sku,
    run_reference_sql,
)


@pytest.fixture(scope="module", params=["awkward_dir", "sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def series(folder):
    return get_sales_by_sku(folder)


def assert_rows_equal(actual, expected_rows, tolerance=1e-7):
    assert_tables_equal(
        actual, pd.DataFrame(expected_rows, columns=actual.columns), tolerance
    )


def reference_adf(x):
    """Run the augmented Dickey-Fuller test with one least-squares fit per candidate lag."""
    n_obs, diffs = len(x), np.diff(x)
    max_lag = min(math.ceil(12 * (n_obs / 100) ** 0.25), n_obs // 2 - 2)

    def fit_ols(lags, start):
        design = np.array(
            [[1, x[t], *diffs[t - lags : t]] for t in range(start, n_obs - 1)]
        )
        beta = np.linalg.lstsq(design, diffs[start:])[0]
        return design, beta, np.sum((diffs[start:] - design @ beta) ** 2)

    if max_lag < 0 or np.ptp(x) < 1e-9:
        return None, None, None, None, "too_short" if max_lag < 0 else "constant"
    augmented_matrix = np.column_stack([fit_ols(max_lag, max_lag)[0], diffs[max_lag:]])
    if np.linalg.matrix_rank(augmented_matrix, rtol=1e-12) < max_lag + 3:
        return None, None, None, None, "singular"
    lags = min(
        range(max_lag + 1),
        key=lambda p: (n_obs - 1 - max_lag) * math.log(fit_ols(p, max_lag)[2]) + 2 * p,
    )
    design, beta, rss = fit_ols(lags, lags)
    t_stat = (
        beta[1]
        / math.sqrt(rss / (len(design) - lags - 2))
        / np.linalg.norm(np.linalg.pinv(design)[1])
    )
    small_p_coeffs = [0.038269, 1.4412, 2.1659]
    large_p_coeffs = [-0.010368, -0.12745, 0.93202, 1.7339]
    z = np.polyval(small_p_coeffs if t_stat <= -1.61 else large_p_coeffs, t_stat)
    p_value = (
        0.0
        if t_stat < -18.83
        else 1.0 if t_stat > 2.74 else (1 + math.erf(z / math.sqrt(2))) / 2
    )
    return t_stat, p_value, lags, len(design), "ok"


def reference_pacf(series, adjusted, lag_limit=math.inf):
    """Yield partial autocorrelations by solving the Yule-Walker equations once per lag."""
    for sku, sales in series.items():
        for d, margin in [(2, 3), (4, 4), (13, 13)][: 3 if len(sales) > 100 else 2]:
            x, max_lag = sales[d:] - sales[:-d], min(
                len(sales) // 2 - margin, lag_limit
            )
            if max_lag >= 1 and np.ptp(x) >= 1e-9:
                z, n_obs = x - x.mean(), len(x)
                autocov = np.array(
                    [
                        z[k:] @ z[: n_obs - k] / (n_obs - k * adjusted)
                        for k in range(max_lag + 1)
                    ]
                )
                yield sku, d, 0, 1.0, 0.0
                for k in range(1, max_lag + 1):
                    toeplitz = autocov[np.abs(np.subtract.outer(range(k), range(k)))]
                    yield sku, d, k, np.linalg.solve(toeplitz, autocov[1 : k + 1])[
                        -1
                    ], 1.959964 / n_obs**0.5


def reference_chi_square_tail(x, dof):
    exponents = np.arange(dof % 2 / 2, dof / 2)
    series_sum = sum(
        (x / 2) ** a * math.exp(-x / 2) / math.gamma(a + 1) for a in exponents
    )
    return series_sum + dof % 2 * math.erfc(math.sqrt(x / 2))


def test_dickey_fuller_on_known_examples():
    noise = np.array([(7 * t**3 + 13 * t**2 + 5) % 101 - 50.0 for t in range(60)])
    assert dickey_fuller(noise)[:4] == pytest.approx(
        (-3.302517, 0.014766, 10, 49), abs=1e-6
    )
    random_walk = noise.cumsum()
    assert dickey_fuller(random_walk)[:4] == pytest.approx(
        (-2.082176, 0.251742, 11, 48), abs=1e-6
    )
    assert dickey_fuller(-1e9 * noise)[:4] == pytest.approx(
        dickey_fuller(1e-6 * noise)[:4]
    )
    assert dickey_fuller(np.append(4e12, noise)).status == "ok"
    assert (
        dickey_fuller(np.append(5, np.diff(np.arange(60) * 0.3))).status == "singular"
    )
    assert dickey_fuller(np.full(20, 0.1)).status == "constant"
    assert dickey_fuller(np.arange(20) * 0.1).status == "singular"
    assert dickey_fuller(np.array([1.0, 3.0, 2.0])).status == "too_short"


def test_adf_test(spark, folder, series):
    expected = [(sku, *reference_adf(sales)) for sku, sales in series.items()]
    assert_rows_equal(diagnostics.adf_test(spark, folder), expected)


def test_stationarity_report(spark, folder, series):
    expected = []
    for sku, sales in series.items():
        for d in (1, 4, 13)[: 3 if len(sales) > 100 else 2]:
            adf = reference_adf(sales[d:] - sales[:-d])
            expected.append(
                (sku, d, *adf, bool(adf[1] <= 0.05) if adf[-1] == "ok" else None)
            )
    assert_rows_equal(diagnostics.stationarity_report(spark, folder), expected)


def test_differencing_order(spark, folder, series):
    def find_order(values, n_diffs=0):
        statistic, p_value, lags, _, status = reference_adf(values)
        if status == "ok" and p_value > 0.05 and n_diffs < 2:
            return find_order(np.diff(values), n_diffs + 1)
        outcome = (
            status if status != "ok" else "not_" * bool(p_value > 0.05) + "stationary"
        )
        return n_diffs, outcome, statistic, p_value, lags

    expected = [(sku, *find_order(sales)) for sku, sales in series.items()]
    assert_rows_equal(diagnostics.differencing_order(spark, folder), expected)


def test_partial_autocorrelation(spark, folder, series):
    assert_rows_equal(
        diagnostics.difference_pacf(spark, folder),
        reference_pacf(series, adjusted=False),
    )


def test_adjusted_partial_autocorrelation_at_well_conditioned_lags(
    spark, folder, series
):
    actual = diagnostics.difference_pacf_adjusted(spark, folder)
    assert actual.count() == diagnostics.difference_pacf(spark, folder).count()
    assert_rows_equal(
        actual.where("lag <= 10"),
        reference_pacf(series, adjusted=True, lag_limit=10),
        1e-6,
    )


def test_autocorrelation_screen(spark, folder, series):
    expected = []
    for (sku, d), rows in (
        run_reference_sql("difference_acf", folder)
        .query("lag > 0")
        .groupby(["sku", "d"])
    ):
        n_obs = len(series[sku]) - d
        abs_acf = rows.acf.abs()
        strongest = rows[abs_acf >= abs_acf.max() - 1e-9].iloc[0]
        ljung_box_stat = n_obs * (n_obs + 2) * (rows.acf**2 / (n_obs - rows.lag)).sum()
        p_value = reference_chi_square_tail(ljung_box_stat, len(rows))
        lag_stats = (
            len(rows),
            (abs_acf > rows.band).sum(),
            strongest.lag,
            strongest.acf,
        )
        expected.append((sku, d, *lag_stats, ljung_box_stat, p_value, p_value > 0.05))
    assert_rows_equal(diagnostics.autocorrelation_screen(spark, folder), expected)


def test_chi_square_sf_matches_reference_across_input_range(spark):
    cases = [
        (x, k)
        for x in (0.0, 0.01, 3.841459, 24.0, 90.0, 299.0, 1e4)
        for k in (1, 2, 25, 60)
    ]
    cases_df = spark.createDataFrame(cases, "x double, k int")
    for x, k, tail_prob in cases_df.select(
        "*", chi_square_sf(col("x"), col("k"))
    ).collect():
        assert tail_prob == pytest.approx(reference_chi_square_tail(x, k), abs=1e-12)


def reference_rank_trend(sales):
    slopes = [
        (sales[j] - sales[i]) / (j - i) for i, j in combinations(range(len(sales)), 2)
    ]
    return np.median(slopes), np.mean(np.sign(slopes))


def test_trend_slopes(spark, folder, series):
    def compute_slopes(sales):
        if len(sales) == 1:
            return None, None, None
        return np.polyfit(range(len(sales)), sales, 1)[0], *reference_rank_trend(sales)

    expected = [
        (sku, len(sales), sales.mean(), *compute_slopes(sales))
        for sku, sales in series.items()
    ]
    assert_rows_equal(diagnostics.sku_trend_slopes(spark, folder), expected)


@settings(max_examples=40, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([0, 0, 1, 5]) | st.integers(-500, 5000), min_size=2, max_size=40
    )
)
def test_median_slope_search_matches_brute_force(values):
    sales = np.array(values) / 8
    assert rank_trend(sales, listing_limit=0) == pytest.approx(
        reference_rank_trend(sales), abs=1e-9
    )


def test_iterative_outlier_limits(spark, folder, series):
    def sigma_clip(sales, remaining, rounds=0):
        mean = remaining.mean()
        std = np.nan_to_num(remaining.std())
        inliers = remaining[(remaining - mean).abs() <= 3 * std + 1e-6]
        if len(inliers) < len(remaining):
            return sigma_clip(sales, inliers, rounds + 1)
        capped_total = sum(min(max(x, mean - 3 * std), mean + 3 * std) for x in sales)
        return len(sales), rounds, len(sales) - len(remaining), mean, std, capped_total

    expected = [
        (sku, *sigma_clip(sales, pd.Series(sales))) for sku, sales in series.items()
    ]
    assert_rows_equal(diagnostics.iterative_outlier_limits(spark, folder), expected)


def test_level_shifts(spark, folder):
    def find_segments(rows, min_gain):
        y = rows.sales.to_numpy()
        splits = range(13, len(rows) - 12)
        gains = [
            y.var() * len(y) - y[:k].var() * k - y[k:].var() * len(y[k:])
            for k in splits
        ]
        if not gains or max(gains) <= min_gain:
            return [(rows.iso_week.min(), rows.iso_week.max(), len(rows), y.mean())]
        best_split = next(
            k for k, gain in zip(splits, gains) if gain >= max(gains) * (1 - 1e-9)
        )
        return find_segments(rows[:best_split], min_gain) + find_segments(
            rows[best_split:], min_gain
        )

    expected = []
    for sku, rows in run_reference_sql("prepare_panel", folder).groupby("sku"):
        min_gain = 3 * math.log(len(rows)) * rows.sales.var(ddof=0) + 1e-6
        expected += [
            (sku, k, *segment)
            for k, segment in enumerate(find_segments(rows, min_gain), 1)
        ]
    assert max(segment_no for _, segment_no, *_ in expected) > 1
    assert_rows_equal(diagnostics.demand_level_shifts(spark, folder), expected)


def test_fitted_span_minimizes_rmse(spark, folder, series):
    def compute_rmse(sales, span):
        return math.sqrt(((sales - sales.ewm(span=span).mean().shift()) ** 2).mean())

    fitted = to_sorted_pandas(forecasting.fit_smoothing_span(spark, folder))
    assert set(fitted.sku) == {sku for sku, sales in series.items() if len(sales) >= 3}
    for sku, span, rmse, forecast in fitted.values:
        sales = pd.Series(series[sku])
        assert 1 <= span <= 52 and rmse == pytest.approx(
            compute_rmse(sales, span), abs=1e-9
        )
        assert (
            rmse
            <= 1.0005 * min(compute_rmse(sales, s) for s in np.geomspace(1, 52, 150))
            + 1e-9
        )
        assert forecast == pytest.approx(
            max(sales.ewm(span=span).mean().iloc[-1], 0), abs=1e-9
        )


@pytest.mark.parametrize("spans", [(2, 4, 8, 13), (1, 2, 200), (1,)])
def test_ewma_handles_series_longer_than_one_weight_block(spark, spans):
    sales = pd.Series(np.random.default_rng(0).gamma(2, 1e6, 3000))
    panel = spark.createDataFrame(
        pd.DataFrame(dict(sku="a", t=sales.index, n=3000, sales=sales))
    )
    smoothed = to_sorted_pandas(with_ewma(panel, spans))
    for span in spans:
        np.testing.assert_allclose(
            smoothed[f"ewma_{span}"], sales.ewm(span=span).mean(), 1e-11
        )


def test_diagnostics_job_writes_six_tables_and_returns_summary(
    spark, awkward_dir, tmp_path
):
    summary = diagnostics.sku_diagnostics(spark, awkward_dir, str(tmp_path))
    run = Run.latest(spark, str(tmp_path), "sku_diagnostics")
    tables = {
        "trend": run_reference_sql("prepare_panel", awkward_dir)[
            ["sku", "iso_week", "sales"]
        ],
        "season_boxes": run_reference_sql("season_box_stats", awkward_dir),
        "stationarity": to_sorted_pandas(
            diagnostics.stationarity_report(spark, awkward_dir)
        ),
        "acf": run_reference_sql("difference_acf", awkward_dir),
        "pacf": to_sorted_pandas(diagnostics.difference_pacf(spark, awkward_dir)),
        "ewma": run_reference_sql("ewma_smoothing", awkward_dir),
    }
    for name, rows in tables.items():
        assert_tables_equal(run.read(name), rows)
        assert_tables_equal(run.read(name, sku=" A "), rows[rows.sku == " A "])

    expected = []
    for sku in tables["trend"].sku.unique():
        trend, boxplots, adf, acf, pacf, ewma = (
            rows[rows.sku == sku] for rows in tables.values()
        )
        counts = (
            len(boxplots),
            boxplots.n_fliers.sum(),
            len(adf),
            (adf.p_value <= 0.05).sum(),
        )
        correlations = (
            acf.query("d == lag == 1").acf.max(),
            pacf.query("d == lag == 2").pacf.max(),
        )
        metrics = (*counts, len(acf), len(pacf), *correlations, ewma.ewma_13.iloc[-1])
        expected.append((sku, len(trend), trend.sales.sum(), *metrics))
    assert_rows_equal(summary, expected)
