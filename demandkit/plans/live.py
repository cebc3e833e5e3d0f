"""Streaming jobs. Each reads its tables as file streams and returns the table it maintains.

By default a job processes all available files and stops. Rerunning it with the same `output_dir`
processes only new files. With a trigger `interval`, such as '1 minute', it runs continuously.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.operators.stored_models import fit_models
from demandkit.plans.inputs import load_model_input
from demandkit.sources.folders import get_job_folder
from demandkit.sources.runs import Run
from demandkit.sources.tables import CALENDAR, PROMOS, SALES, SALES_FILES
from demandkit.streaming import levels, promotions, sales
from demandkit.streaming.arrivals import LoadSessionizer, InactivityMonitor
from demandkit.streaming.files import SalesFileLoader
from demandkit.streaming.runner import StreamRunner


def stream_sales_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest sales files as they arrive, skipping duplicate files, and maintain a load log."""
    with _create_runner(spark, output_dir, "stream_sales_files", interval) as runner:
        loader = SalesFileLoader(runner)
        loader.start(SALES_FILES.stream(spark, data_dir))
    return loader.log.read().drop("file_key")


def stream_first_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate the sales stream to one record per SKU and week."""
    with _create_runner(spark, output_dir, "stream_first_sales", interval) as runner:
        sales_stream = SALES.stream(spark, data_dir)
        calendar = CALENDAR.read(spark, data_dir)
        table = sales.track_first_sales(runner, sales_stream, calendar)
    return table.read()


def stream_weekly_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track weekly feed totals and late-arriving data to assess when a week is complete."""
    with _create_runner(spark, output_dir, "stream_weekly_totals", interval) as runner:
        sales_stream = SALES.plus(loaded_at="timestamp_ntz").stream(spark, data_dir)
        table = sales.track_weekly_totals(runner, sales_stream)
    return table.read()


def stream_promo_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Join the promotion and sales streams, in any arrival order, to get promoted-week sales."""
    with _create_runner(spark, output_dir, "stream_promo_sales", interval) as runner:
        streams = SALES.stream(spark, data_dir), PROMOS.stream(spark, data_dir)
        table = promotions.match_promo_sales(runner, *streams)
    return table.read()


def stream_ewma_levels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each SKU's EWMA demand level, updating it for late-arriving rows."""
    with _create_runner(spark, output_dir, "stream_ewma_levels", interval) as runner:
        table = levels.track_levels(runner, SALES.stream(spark, data_dir))
    return table.read()


def stream_demand_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Alert on weeks that deviate from the SKU's recent level, revising alerts for late data."""
    with _create_runner(spark, output_dir, "stream_demand_alerts", interval) as runner:
        table = levels.track_alerts(runner, SALES.stream(spark, data_dir))
    return table.read()


def stream_promo_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score planned promotions as they arrive, using random forests persisted on the first run."""
    with _create_runner(
        spark, output_dir, "stream_promo_forecasts", interval
    ) as runner:
        try:
            models = Run.latest(spark, runner.folder, "forests").read("models")
        except FileNotFoundError:
            with Run.start(spark, runner.folder, "forests") as run:
                models = run.write(
                    "models", fit_models(load_model_input(spark, data_dir), ["rf"])
                )
        last_week = models.select(F.max("last_week")).first()[0]
        promo_stream = PROMOS.stream(spark, data_dir)
        calendar = CALENDAR.read(spark, data_dir)
        table = promotions.score_planned_promos(
            runner, promo_stream, models, calendar, last_week
        )
    return table.read()


def stream_silent_skus(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    silent_days: int = 28,
) -> DataFrame:
    """Alert once when a SKU has no reports for over `silent_days`, and record when they resume."""
    with _create_runner(spark, output_dir, "stream_silent_skus", interval) as runner:
        sales_stream = SALES.plus(loaded_at="timestamp_ntz").stream(spark, data_dir)
        table = InactivityMonitor(runner, timedelta(days=silent_days)).start(
            sales_stream
        )
    return table.read()


def stream_load_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    pause_hours: int = 6,
) -> DataFrame:
    """Sessionize each week's rows by load time into the main load and later incremental loads."""
    with _create_runner(spark, output_dir, "stream_load_sessions", interval) as runner:
        sales_stream = SALES.plus(loaded_at="timestamp_ntz").stream(spark, data_dir)
        table = LoadSessionizer(runner, timedelta(hours=pause_hours)).start(
            sales_stream
        )
    return table.read()


def _create_runner(
    spark: SparkSession, output_dir: str | None, job: str, interval: str | None
) -> StreamRunner:
    return StreamRunner(spark, get_job_folder(spark, output_dir, job), interval)
