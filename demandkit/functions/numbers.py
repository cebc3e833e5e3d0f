"""Column expressions for cleaning, rounding and aggregating numeric values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    ceil,
    coalesce,
    exp,
    floor,
    get,
    greatest,
    least,
    lit,
    rint,
    sequence,
    size,
    sqrt,
    try_divide,
    when,
)

# Absolute tolerance for floating-point comparisons.
TOLERANCE = 1e-9


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null, and normalize negative zero to zero."""
    return when(F.abs(value.cast("double")) < math.inf, value + 0)


def finite_or_zero(value: Column) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return coalesce(finite_or_null(value), lit(0.0))


def non_negative(value: Column) -> Column:
    """Clip negative values to 0. Unlike `greatest`, this preserves nulls."""
    return when(value <= 0, 0.0).otherwise(value)


def clamp(value: Column, center: Column, radius: Column) -> Column:
    """Clamp `value` to `center` +/- `radius`, leaving it unchanged if either of those is null."""
    return least(greatest(value, center - radius), center + radius)


def finalize_prediction(value: Column) -> Column:
    """Prepare a prediction for output: round half to even to 2 decimals and clip at 0."""
    return non_negative(rint(value * 100) / 100)


def array_sum(values: Column) -> Column:
    """Sum an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def sorted_quantile(sorted_values: Column, quantile: float) -> Column:
    """Return the exact, linearly interpolated quantile of an ascending array; null if empty."""
    position = (size(sorted_values) - 1) * quantile
    index = floor(position).cast("int")
    lower = get(sorted_values, index)
    upper = get(sorted_values, ceil(position).cast("int"))
    return lower + (position - index) * (upper - lower)


def error_metrics(forecast: Column, actual: Column) -> list[Column]:
    """Return the mae, rmse, bias and wape aggregates. wape is null when all actuals are zero."""
    error = forecast - actual
    return [
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
        avg(error).alias("bias"),
        try_divide(F.sum(F.abs(error)), F.sum(F.abs(actual))).alias("wape"),
    ]


def chi_square_sf(statistic: Column, dof: Column) -> Column:
    """Compute the chi-square survival function at `statistic`, for up to 100 degrees of freedom.

    With x = statistic / 2 and a = dof / 2, the CDF is
    e^-x x^a / Gamma(a + 1) * (1 + x/(a + 1) * (1 + x/(a + 2) * (...))). The prefactor is computed
    by recurrence from a = 0 or 1/2. Above a statistic of 300 the tail is below double precision.
    """
    x = statistic / 2
    a = dof / 2
    initial_a = dof % 2 / 2
    initial_factor = exp(-x) * when(initial_a == 0, 1.0).otherwise(
        2 * sqrt(x / math.pi)
    )
    steps = F.slice(sequence(lit(1), dof), 1, a.cast("int"))
    prefactor = aggregate(
        steps, initial_factor, lambda acc, k: acc * x / (initial_a + k)
    )
    descending_steps = sequence(statistic.cast("int") + 40, lit(1))
    series_sum = aggregate(
        descending_steps, lit(1.0), lambda acc, k: 1 + acc * x / (a + k)
    )
    return when(statistic > 300, 0.0).otherwise(
        greatest(1 - prefactor * series_sum, lit(0.0))
    )
