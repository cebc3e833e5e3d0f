"""Delay between loading a sales value and its first correction."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bitwise_not, col, count, count_if, expr, when

from demandkit.functions.numbers import finite_or_null
from demandkit.operators.asof import asof_join
from demandkit.operators.reports import SKU_WEEK


def match_first_corrections(
    sales: DataFrame, changes: DataFrame, tolerance: timedelta | None = None
) -> DataFrame:
    """As-of join each sales row to the first change to its SKU-week at or after its load time.

    `tolerance` limits the delay, and timestamp ties go to the highest change_id. The change columns
    are null if nothing matches; restated_sales is also null for a withdrawal or a non-finite value.
    """
    withdrawn = col("withdrawn").eqNullSafe(True)
    corrections = changes.select(
        *SKU_WEEK,
        "change_id",
        withdrawn.alias("withdrawn"),
        when(~withdrawn, finite_or_null(col("sales"))).alias("restated_sales"),
        col("changed_at").alias("moment"),
        bitwise_not("change_id").alias("rank"),
    )
    finite_sales = finite_or_null(col("sales")).alias("sales")
    loaded = sales.select(
        "row_no", *SKU_WEEK, finite_sales, col("loaded_at").alias("moment")
    )
    return asof_join(
        loaded, corrections, SKU_WEEK, "moment", "rank", tolerance, forward=True
    ).selectExpr(
        "row_no",
        *SKU_WEEK,
        "sales",
        "match.change_id",
        "match.withdrawn",
        "match.restated_sales",
        "extract(DAY FROM match.moment - moment) AS days_stood",
    )


def weekly_correction_delays(matched: DataFrame) -> DataFrame:
    """Aggregate `match_first_corrections` rows into correction counts and delays per sales week.

    settled_days is the 90th percentile of the delay, in whole days.
    """
    return (
        matched.dropna(subset=SKU_WEEK)
        .groupBy("iso_week")
        .agg(
            count("*").alias("n_rows"),
            count("change_id").alias("corrected_rows"),
            count_if("withdrawn").alias("withdrawn_rows"),
            avg("days_stood").alias("mean_days"),
            expr(
                "int(percentile_disc(0.9) WITHIN GROUP (ORDER BY days_stood)) AS settled_days"
            ),
            F.max("days_stood").alias("longest_days"),
            avg(F.abs(col("restated_sales") - col("sales"))).alias("mean_change"),
        )
    )
