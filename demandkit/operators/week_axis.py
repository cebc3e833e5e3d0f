"""The time axis shared by all series: the sorted distinct weeks reported by any SKU."""

from pyspark.sql import DataFrame

from demandkit.operators.reports import SKU_WEEK, has_non_null_key

# A week label has six digits, so a feed with more distinct labels than this isn't weekly data.
MAX_WEEKS = 1_000_000


def week_axis(sales: DataFrame) -> DataFrame:
    """Return one row per reported week: iso_week, week_no (0-based) and n_weeks (the row count).

    `sales` may also be a DataFrame of weeks only. Labels are sorted but never parsed as dates, so
    weeks that no SKU reports are omitted.

    The axis grows with time, not with the number of SKUs, and the job fails if it exceeds MAX_WEEKS.
    That check bounds the size of every series and every table with one row per week, which makes
    them safe to collect into an array, to process in a single window partition or to broadcast.
    """
    error_message = (
        f"iso_week has over {MAX_WEEKS} distinct values; expected labels like 202401"
    )
    return (
        sales.filter(
            has_non_null_key([column for column in SKU_WEEK if column in sales.columns])
        )
        .select("iso_week")
        .distinct()
        .limit(MAX_WEEKS + 1)
        .selectExpr("sort_array(collect_list(iso_week)) AS weeks")
        .selectExpr(
            f"IF(size(weeks) <= {MAX_WEEKS}, weeks, raise_error('{error_message}')) AS weeks",
            "size(weeks) AS n_weeks",
        )
        .selectExpr("posexplode(weeks) AS (week_no, iso_week)", "n_weeks")
    )
