"""Local level Kalman smoother for demand that treats unreported weeks as missing, not zero.

The level is a random walk with a diffuse initial state, observed with noise (Durbin and Koopman,
2012). The smoothed level minimises the squared observation errors plus `stiffness` times the
squared level changes. For forecasts, the stiffness is fitted per SKU by maximum likelihood.
"""

from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, sequence

from demandkit.functions.batches import to_list_array, arrow_batch_udf, list_lengths
from demandkit.functions.numbers import finite_or_null, non_negative
from demandkit.operators.panel import build_panel
from demandkit.operators.series import collect_ordered

DEFAULT_SPAN = 13
# Search grid in steps of 9%, from almost no smoothing to a span of about ten years.
CANDIDATE_SPANS = DEFAULT_SPAN * 2 ** (np.arange(-29, 44) / 8)


def span_to_variance_ratio(span: float) -> float:
    """Return the noise-to-drift variance ratio whose steady-state filter is an EWMA of `span`."""
    if span <= 1:
        raise ValueError(f"a span must be above 1, not {span}")
    return (span**2 - 1) / 4


def build_reported_panel(sales: DataFrame) -> DataFrame:
    """Build the panel with a `reported` column: sales, but null where they were zero-filled."""
    panel = build_panel(
        sales.withColumn("figure", finite_or_null(col("sales"))), extras=["figure"]
    )
    return panel.withColumnRenamed("figure", "reported")


def smooth_levels(panel: DataFrame, span: float = DEFAULT_SPAN) -> DataFrame:
    """Return the smoothed level and its variance for each row from `build_reported_panel`.

    Noise is estimated per SKU, so the variance is null for a SKU with only one observation.
    """
    smoothed = _smooth("weeks.reported", stiffness=span_to_variance_ratio(span))
    return (
        panel.groupBy("sku")
        .agg(collect_ordered("iso_week", "reported").alias("weeks"))
        .withColumn("smoothed", smoothed)
        .selectExpr("sku", "inline(arrays_zip(weeks, smoothed))")
        .select("sku", "weeks.iso_week", "weeks.reported", "smoothed.*")
    )


def fit_levels(panel: DataFrame) -> DataFrame:
    """Select each SKU's maximum likelihood span from `CANDIDATE_SPANS`.

    Expects the output of `build_reported_panel`. Also returns n_reports, the last week's level, and
    three standard deviations: level_sd (that level), noise_sd (observation noise) and drift_sd
    (weekly level change). These three are null for a single observation. Series that are constant
    or have only two observations fit all spans equally well and fall back to `DEFAULT_SPAN`.
    """
    series = panel.groupBy("sku").agg(
        collect_ordered("reported").reported.alias("reported")
    )
    return series.select("sku", _fit("reported").alias("fit")).select("sku", "fit.*")


def level_forecasts(
    fits: DataFrame, weeks: int = 13, coverage: float = 0.8
) -> DataFrame:
    """Forecast the next `weeks` weeks from `fit_levels` output, with prediction intervals.

    The interval has nominal coverage `coverage`. It widens with the horizon and with the time since
    the SKU's last observation. Values are clipped at 0, and a single observation gives null bounds.
    """
    if weeks < 1 or not 0 < coverage < 1:
        raise ValueError("at least one week is needed, and a coverage between 0 and 1")
    forecast_sd = expr("hypot(hypot(level_sd, noise_sd), drift_sd * sqrt(horizon))")
    level = col("level")
    margin = NormalDist().inv_cdf((1 + coverage) / 2) * forecast_sd
    columns = {"forecast": level, "lower": level - margin, "upper": level + margin}
    return fits.withColumn("horizon", explode(sequence(lit(1), lit(weeks)))).select(
        "sku",
        "horizon",
        "span",
        *(non_negative(column).alias(name) for name, column in columns.items()),
    )


@arrow_batch_udf("array<struct<level: double, variance: double>>")
def _smooth(series: pa.Array, *, stiffness: float) -> pa.Array:
    """Run the forward filter and backward smoother, vectorised across series.

    Variances are in units of the observation noise variance until the final rescaling.
    """
    reported = series.flatten().to_numpy(zero_copy_only=False)
    lengths = list_lengths(series)
    is_reported = ~np.isnan(reported)
    offsets = lengths.cumsum() - lengths
    drift_var = 1 / stiffness
    # Every series starts with an observation, which alone determines the initial level.
    level = reported.copy()
    variance = np.ones(len(reported))
    weighted_sse = np.zeros(len(series))
    for t in range(1, lengths.max()):
        idx = offsets[lengths > t] + t
        prior_var = variance[idx - 1] + drift_var
        innovation = np.where(is_reported[idx], reported[idx] - level[idx - 1], 0)
        gain = is_reported[idx] * prior_var / (prior_var + 1)
        level[idx], variance[idx] = level[idx - 1] + gain * innovation, prior_var * (
            1 - gain
        )
        weighted_sse[lengths > t] += innovation**2 / (prior_var + 1)
    for t in reversed(range(1, lengths.max())):
        idx = offsets[lengths > t] + t - 1
        prior_var = variance[idx] + drift_var
        smoother_gain = variance[idx] / prior_var
        level[idx] += smoother_gain * (level[idx + 1] - level[idx])
        variance[idx] += smoother_gain**2 * (variance[idx + 1] - prior_var)
    dof = np.add.reduceat(is_reported, offsets, dtype=int) - 1
    variance *= (weighted_sse / dof.clip(1)).repeat(lengths)
    columns = [level, pa.array(variance, mask=(dof == 0).repeat(lengths))]
    return to_list_array(
        pa.StructArray.from_arrays(columns, ["level", "variance"]), lengths
    )


@arrow_batch_udf(
    "n_reports int, span double, level double, level_sd double, noise_sd double, drift_sd double"
)
def _fit(series: pa.Array) -> pa.Array:
    """Fit the local level model by maximum likelihood, vectorised across series and spans.

    The noise variance is estimated in closed form from the weighted squared innovations.
    """
    reported = series.flatten().to_numpy(zero_copy_only=False)
    lengths = list_lengths(series)
    is_reported = ~np.isnan(reported)
    offsets = lengths.cumsum() - lengths
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
    exponent = np.frexp(np.fmax.reduceat(np.abs(reported), offsets))[1]
    reported = np.ldexp(reported, -exponent.repeat(lengths))
    drift_var = 1 / np.array([span_to_variance_ratio(span) for span in CANDIDATE_SPANS])
    level = reported[offsets, None].repeat(len(CANDIDATE_SPANS), 1)
    variance = np.ones_like(level)
    weighted_sse = np.zeros_like(level)
    log_det = np.zeros_like(level)
    for t in range(1, lengths.max()):
        active = (lengths > t).nonzero()[0]
        variance[active] += drift_var
        observed = active[is_reported[offsets[active] + t]]
        innovation = reported[offsets[observed] + t, None] - level[observed]
        innovation_var = variance[observed] + 1
        variance[observed] /= innovation_var
        level[observed] += variance[observed] * innovation
        weighted_sse[observed] += innovation**2 / innovation_var
        log_det[observed] += np.log(innovation_var)
    dof = np.add.reduceat(is_reported, offsets, dtype=np.int32) - 1
    is_identifiable = (dof > 1) & weighted_sse.all(1)
    best_span_idx = np.full(len(series), CANDIDATE_SPANS.searchsorted(DEFAULT_SPAN))
    deviance = (
        dof[is_identifiable, None] * np.log(weighted_sse[is_identifiable])
        + log_det[is_identifiable]
    )
    best_span_idx[is_identifiable] = deviance.argmin(1)
    selected = np.arange(len(series)), best_span_idx
    noise_var = weighted_sse[selected] / dof.clip(1)
    columns = {
        "n_reports": dof + 1,
        "span": CANDIDATE_SPANS[best_span_idx],
        "level": np.ldexp(level[selected], exponent),
    }
    for name, ratio in {
        "level_sd": variance[selected],
        "noise_sd": 1,
        "drift_sd": drift_var[best_span_idx],
    }.items():
        columns[name] = pa.array(
            np.ldexp(np.sqrt(ratio * noise_var), exponent), mask=dof == 0
        )
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
