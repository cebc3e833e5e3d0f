"""Jobs that incrementally update stored tables as new loads and restatements arrive.

When rerun with the same `output_dir`, each job resumes from its saved state.
"""

import hashlib
from collections.abc import Sequence
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from demandkit.operators.panel import build_panel, fill_gaps
from demandkit.operators.refresh import IncrementalForecasts, IncrementalPanel
from demandkit.operators.reports import week_seasons, weekly_reports
from demandkit.operators.restatements import (
    RestatedSales,
    restate_reports,
    get_weeks_after_restatement,
    build_version_history,
)
from demandkit.operators.week_axis import week_axis
from demandkit.plans.inputs import read_feeds
from demandkit.sources.folders import get_job_folder
from demandkit.sources.runs import Run
from demandkit.sources.tables import CALENDAR, PROMOS, RESTATEMENTS, SALES


def incremental_panel_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[str] = ("2024-10-01", "2025-01-01"),
) -> DataFrame:
    """Store the panel as of the first cutoff date, then merge each later load into it in order.

    Rows are assigned to loads by loaded_at. Subsequent runs read and merge only new or modified
    input files, regardless of their rows' timestamps. Returns the stored panel, with each row's
    change status since the first load.
    """
    store = IncrementalPanel(
        spark, get_job_folder(spark, output_dir, "incremental_panel_refresh")
    )
    file_lists = (table.files(spark, data_dir) for table in (SALES, PROMOS, CALENDAR))
    if new_files := store.unmerged(list(chain.from_iterable(file_lists))):
        timestamped_tables = (
            table.plus(loaded_at="timestamp_ntz") for table in (SALES, PROMOS)
        )
        sales, promos = (
            table.read(spark, data_dir, only=new_files) for table in timestamped_tables
        )
        calendar = CALENDAR.read(spark, data_dir)
        # Load labels include a hash of the file list, so a load with new files is never skipped.
        batch_id = hashlib.sha256("\n".join(new_files).encode()).hexdigest()[:16]
        start = "start"
        end_dates = [] if store.files.last_label() else map(date.fromisoformat, cutoffs)
        for end in sorted(end_dates):
            before_cutoff = expr(f"loaded_at < TIMESTAMP_NTZ '{end}'")
            load_dfs = sales.filter(before_cutoff), promos.filter(before_cutoff)
            store.merge(f"{start}_to_{end}_of_{batch_id}", *load_dfs, calendar)
            start = end
            sales = sales.filter(~before_cutoff)
            promos = promos.filter(~before_cutoff)
        store.merge(f"{start}_to_end_of_{batch_id}", sales, promos, calendar)
        store.mark_merged(new_files)
    return store.changes_since(store.panel.first_label())


def apply_restatements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the weekly sales, apply restatements as upserts and deletes, and return the table."""
    store = RestatedSales(
        spark, get_job_folder(spark, output_dir, "apply_restatements")
    )
    store.start_from(SALES.read(spark, data_dir))
    store.apply(RESTATEMENTS.read(spark, data_dir))
    return store.current()


def sales_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each restated SKU-week with its validity interval (SCD Type 2)."""
    history = build_version_history(
        SALES.read(spark, data_dir), RESTATEMENTS.read(spark, data_dir)
    )
    with Run.start(spark, output_dir, "sales_version_history") as run:
        return run.write("history", history)


def refresh_changed_forecasts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the hold-out forecasts, then refit only the SKUs changed by restatements."""
    sales, promos, calendar = read_feeds(spark, data_dir)
    store = IncrementalForecasts(
        spark, get_job_folder(spark, output_dir, "refresh_changed_forecasts")
    )
    if not store.exists():
        store.refresh(build_panel(sales, promos, calendar))
    restatements = RESTATEMENTS.read(spark, data_dir)
    reports = restate_reports(weekly_reports(sales, promos), restatements)
    axis = week_axis(get_weeks_after_restatement(sales, restatements))
    store.refresh(fill_gaps(reports, axis, week_seasons(calendar)))
    return store.current()
