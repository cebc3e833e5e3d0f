"""Demand pattern classification and detection of zero-sales runs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr

from demandkit.functions.numbers import TOLERANCE
from demandkit.operators.series import preceding_window, run_id

# Cut-offs from Syntetos, Boylan and Croston (2005): the average demand interval in weeks, and the
# squared coefficient of variation of demand sizes.
SPARSE_INTERVAL, VARIABLE_CV2 = 1.32, 0.49


def classify_demand(panel: DataFrame) -> DataFrame:
    """Classify SKUs as smooth, intermittent, erratic or lumpy, or too_few if demand_weeks < 2."""
    is_sparse = f"mean_interval >= {SPARSE_INTERVAL} - {TOLERANCE}"
    is_variable = f"cv2 >= {VARIABLE_CV2} - {TOLERANCE}"
    return (
        panel.withColumn("demand", expr("IF(sales > 0, sales, NULL)"))
        .groupBy("sku", "n")
        .agg(
            expr("int(count(demand)) AS demand_weeks"),
            expr("try_divide(n, count(demand)) AS mean_interval"),
            expr("try_divide(var_samp(demand), avg(demand) * avg(demand)) AS cv2"),
        )
        .selectExpr(
            "*",
            f"""CASE WHEN demand_weeks < 2 THEN 'too_few'
                     WHEN {is_sparse} THEN IF({is_variable}, 'lumpy', 'intermittent')
                     ELSE IF({is_variable}, 'erratic', 'smooth') END AS demand_class""",
        )
    )


def find_zero_sales_runs(panel: DataFrame, prior_weeks: int = 13) -> DataFrame:
    """Return one row per run of consecutive zero-sales weeks.

    Expects the output of `fill_gaps`, which still has row_no. A run of unreported weeks after a
    high prior_mean suggests a feed outage, reported zeros suggest a stock-out, and a run that is
    still open suggests a delisting.
    """
    is_zero = expr("sales = 0")
    prior_mean = avg("sales").over(preceding_window(prior_weeks))
    return (
        panel.withColumns({"run": run_id(is_zero), "prior": prior_mean})
        .filter(is_zero)
        .groupBy("sku", "run")
        .agg(
            expr("min(iso_week) AS start_week"),
            expr("max(iso_week) AS end_week"),
            expr("int(count(*)) AS n_weeks"),
            expr("int(count_if(row_no IS NULL)) AS unreported_weeks"),
            expr("int(count_if(promo_flag != 0)) AS promoted_weeks"),
            expr("min_by(prior, t) AS prior_mean"),
            expr("bool_or(t = n - 1) AS is_open"),
        )
        .drop("run")
    )
