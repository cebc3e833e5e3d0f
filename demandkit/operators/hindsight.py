"""Point-in-time backtests, comparing forecasts from as-of data with forecasts from final data."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, floor, lit, struct, unix_date

from demandkit.functions.numbers import non_negative
from demandkit.functions.weeks import week_start_date
from demandkit.operators.reports import SKU_WEEK, clean_sales
from demandkit.operators.smoothing import decay_factor

# The week that has just ended isn't reported yet, so a history ends this many rows back.
REPORTING_LAG = 2
_REPLAY_FIELDS = {
    "known": "double",
    "hindsight": "double",
    "revised": "int",
    "final": "double",
}
_NEVER_KNOWN = -(2**62)


def point_in_time_forecasts(
    panel: DataFrame, sales: DataFrame, changes: DataFrame, span: int = 13
) -> DataFrame:
    """Compute two EWMA forecasts per valid week: as of the start of its Monday, and on final data.

    `sales` must have a loaded_at column. The panel only supplies the weeks and their positions.
    Python workers process one SKU at a time, so their memory doesn't grow with the number of SKUs.
    """

    def replay_sku(weeks: pa.Table, versions: pa.Table) -> pa.Table:
        weeks = weeks.sort_by("t")
        updates = _sort_version_updates(weeks["iso_week"].to_numpy(), versions)
        results = _replay_versions(
            weeks["issue"].to_numpy(), *updates, decay_factor(span)
        )
        return pa.table(
            [*weeks.columns, *results], [*weeks.column_names, *_REPLAY_FIELDS]
        )

    weeks = panel.select(
        *SKU_WEEK, "t", week_start_date(col("iso_week")).alias("monday")
    )
    weeks = weeks.withColumn(
        "issue", coalesce(_epoch_week(col("monday")), lit(_NEVER_KNOWN))
    )
    schema = ", ".join(map(" ".join, [*weeks.dtypes, *_REPLAY_FIELDS.items()]))
    versions = _build_sales_versions(sales, changes).toDF(
        "code", "week", "known_from", "figure"
    )
    return (
        weeks.groupBy("sku")
        .cogroup(versions.groupBy("code"))
        .applyInArrow(replay_sku, schema)
        .filter(f"t >= {REPORTING_LAG} AND monday IS NOT NULL")
        .select(
            *SKU_WEEK,
            col("monday").cast("timestamp_ntz").alias("issued_at"),
            col("final").alias("final_sales"),
            non_negative(col("known")).alias("known_forecast"),
            non_negative(col("hindsight")).alias("hindsight_forecast"),
            col("revised").alias("revised_weeks"),
        )
    )


def _build_sales_versions(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each SKU-week's sales as of every Monday that follows a report or correction.

    Updates are first aggregated to one row per Monday, which bounds the versions of a hot key.
    """

    def next_monday(timestamp_col: str) -> Column:
        return (_epoch_week(col(timestamp_col).cast("date")) + 1).alias("known_from")

    reports = clean_sales(sales).select(
        *SKU_WEEK, next_monday("loaded_at"), struct("row_no", "sales").alias("report")
    )
    change = expr(
        "struct(changed_at, change_id, IF(withdrawn, 0, sales) AS sales) AS change"
    )
    corrections = clean_sales(changes).select(
        *SKU_WEEK, next_monday("changed_at"), change
    )
    window = Window.partitionBy(SKU_WEEK).orderBy("known_from")
    as_of_sales = coalesce(
        F.max("change").over(window).sales, F.min("report").over(window).sales
    )
    return (
        reports.unionByName(corrections, allowMissingColumns=True)
        .groupBy(*SKU_WEEK, "known_from")
        .agg(F.min("report").alias("report"), F.max("change").alias("change"))
        .select(*SKU_WEEK, "known_from", as_of_sales.alias("figure"))
    )


def _sort_version_updates(
    iso_weeks: np.ndarray, versions: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (known_from, position, sales) arrays for the versions of `iso_weeks`, oldest first."""
    week, known_from, sales = (
        versions[c].to_numpy() for c in ("week", "known_from", "figure")
    )
    order = np.lexsort([week, known_from])
    order = order[np.isin(week[order], iso_weeks)]
    return known_from[order], iso_weeks.searchsorted(week[order]), sales[order]


def _epoch_week(date: Column) -> Column:
    """Return the number of whole weeks since Monday, 29 December 1969."""
    return floor((unix_date(date) + 3) / 7)


def _replay_versions(issue_weeks, known_from, positions, sales, decay: float) -> tuple:
    """Forecast one SKU's weeks in order, applying the updates available at each issue week."""
    n = len(issue_weeks)
    (known, final), forecasts, revised = (
        np.zeros((2, n)),
        np.zeros((2, n)),
        np.zeros(n, np.int32),
    )
    final[positions], weights, applied = sales, decay ** np.arange(n)[::-1], 0
    for t, arrived in enumerate(known_from.searchsorted(issue_weeks, "right").tolist()):
        known[positions[applied:arrived]], applied = sales[applied:arrived], max(
            applied, arrived
        )
        if (length := t + 1 - REPORTING_LAG) > 0:
            norm_weights = weights[-length:] * ((1 - decay) / (1 - decay**length))
            forecasts[:, t] = (
                known[:length] @ norm_weights,
                final[:length] @ norm_weights,
            )
            revised[t] = np.count_nonzero(known[:length] != final[:length])
    return *forecasts, revised, final
