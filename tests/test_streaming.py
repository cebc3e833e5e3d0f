"""Test that streaming results match batch results regardless of arrival order or restarts."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from demandkit.plans import forecasting, live, sql
from demandkit.sources.keyed_table import KeyedTable
from demandkit.sources.tables import SALES
from demandkit.streaming.files import SalesFileLoader
from demandkit.streaming.levels import track_levels
from demandkit.streaming.runner import StreamRunner
from tests.awkward_tables import FUTURE_WEEKS, make_edge_case_tables
from tests.support import (
    add_file,
    assert_tables_equal,
    to_sorted_pandas,
    interruptible,
    recorded,
    count_scanned_rows,
    run_reference_sql,
    write_tables,
)

# Maps each job to its streaming inputs and the table it commits last in a micro-batch.
JOBS = {
    "stream_first_sales": (["weekly_sales"], "first_sales"),
    "stream_weekly_totals": (["weekly_sales"], "weekly_totals"),
    "stream_promo_sales": (["weekly_promos", "weekly_sales"], "promo_sales"),
    "stream_ewma_levels": (["weekly_sales"], "levels"),
    "stream_demand_alerts": (["weekly_sales"], "alerts"),
    "stream_sales_files": (["sales_files"], "load_log"),
    "stream_promo_forecasts": (["weekly_promos"], "promo_forecasts"),
    "stream_silent_skus": (["weekly_sales"], "clock"),
    "stream_load_sessions": (["weekly_sales"], "sessions"),
}


def run_in_three_parts(spark, name, folder, blocked):
    """Run the job on three random input splits, restarting each time and failing the second run."""
    (stream_inputs, last_table), tables, job = (
        JOBS[name],
        make_edge_case_tables(),
        getattr(live, name),
    )

    def should_stream(row):
        # The random forests are trained on the first run, so past promotions must be preloaded.
        return name != "stream_promo_forecasts" or row[2] in FUTURE_WEEKS

    pending_rows = {
        table: list(filter(should_stream, tables[table])) for table in stream_inputs
    }
    for table in stream_inputs:
        random.Random(2).shuffle(pending_rows[table])
        tables[table] = [row for row in tables[table] if not should_stream(row)]
    write_tables(folder, **tables)
    for part in range(3):
        for table in stream_inputs:
            add_file(folder, table, pending_rows[table][part::3])
        if part == 1:
            blocked.add(str(folder / name / last_table))
            with pytest.raises(StreamingQueryException):
                job(spark, str(folder), str(folder))
            blocked.remove(str(folder / name / last_table))
        else:
            result = job(spark, str(folder), str(folder))
    return to_sorted_pandas(result), folder / name


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Run all jobs concurrently and return a future of (final table, output folder) per job."""
    with interruptible() as blocked, ThreadPoolExecutor(len(JOBS)) as pool:
        return {
            name: pool.submit(run_in_three_parts, spark, name, folder, blocked)
            for name, folder in zip(JOBS, map(tmp_path_factory.mktemp, JOBS))
        }


@pytest.mark.parametrize("name", [name for name in JOBS if name in sql.list_queries()])
def test_streaming_result_matches_reference_sql(outcomes, awkward_dir, name):
    assert_tables_equal(
        outcomes[name].result()[0], run_reference_sql(name, awkward_dir)
    )


def test_first_sales_rejects_null_key_rows_exactly_once(spark, outcomes):
    _, folder = outcomes["stream_first_sales"].result()
    rejected_df = spark.read.parquet(str(folder / "rejected_sales"))
    null_key_ids = [
        row[0] for row in make_edge_case_tables()["weekly_sales"] if None in row[1:3]
    ]
    assert sorted(row.row_no for row in rejected_df.collect()) == sorted(null_key_ids)


def test_each_distinct_file_is_loaded_once(spark, outcomes, awkward_dir):
    load_log, folder = outcomes["stream_sales_files"].result()
    assert load_log.deliveries.max() > 1
    loader = SalesFileLoader(StreamRunner(spark, str(folder)))
    lines = run_reference_sql("ingest_sales_csv", awkward_dir).merge(
        load_log[["file_id"]]
    )
    accepted = lines[lines.status == "ok"].drop(columns="status")
    loaded_df = (
        loader.sales.read()
        .join(loader.log.read(), "file_key")
        .select(*accepted.columns)
    )
    assert_tables_equal(loaded_df, accepted)
    assert loader.rejected.read().count() == len(lines) - len(accepted)


def test_planned_promotions_are_scored_with_persisted_models(
    spark, outcomes, awkward_dir
):
    forecasts, folder = outcomes["stream_promo_forecasts"].result()
    panel = run_reference_sql("prepare_panel", awkward_dir)
    last_week = panel.iso_week.max()
    promos = run_reference_sql("first_promos", awkward_dir).drop(columns="n_rows")
    assert_tables_equal(forecasts[promos.columns], promos[promos.iso_week > last_week])
    assert (
        list(forecasts.has_model)
        == list(forecasts.sku.isin(panel.sku))
        == list(forecasts.predicted_rf.notna())
    )
    batch_forecasts = to_sorted_pandas(
        forecasting.forecast_future_weeks(spark, awkward_dir)
    )
    joined = forecasts.merge(batch_forecasts, on=["sku", "iso_week"])
    assert len(joined) > 20 and joined.predicted_rf_x.equals(joined.predicted_rf_y)
    assert joined.season_x.equals(joined.season_y)
    assert len(list((folder / "forests").glob("run-*"))) == 1


def test_inactive_sku_levels_account_for_weeks_reported_by_other_skus(spark, tmp_path):
    folder = write_tables(tmp_path)
    batches = [
        [(1, "old", 1, 8.0), (2, "old", 3, 4.0), (3, "young", 3, 6.0)],
        [(4, "other", 5, 1.0), (5, "other", 6, 0.0)],
        [
            (6, "never sold", 2, 0.0),
            (7, "never sold", 0, 0.0),
            (8, "never sold", 7, 0.0),
        ],
    ]
    for rows in batches:
        add_file(folder, "weekly_sales", rows)
        levels = live.stream_ewma_levels(spark, folder, folder)
        assert_tables_equal(levels, run_reference_sql("stream_ewma_levels", folder))


def test_running_query_processes_one_file_per_batch(spark, tmp_path):
    folder = write_tables(tmp_path, weekly_sales=[(2, "a", 2, 4.0)])
    runner = StreamRunner(spark, str(tmp_path / "job"), interval="1 second")
    levels = track_levels(runner, SALES.stream(spark, folder, files_per_batch=1))
    (query,) = runner.queries
    try:
        query.processAllAvailable()
        add_file(folder, "weekly_sales", [(1, "a", 1, 2.0)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert levels.labels() == ["batch-0", "batch-1"]
    assert_tables_equal(levels.read(), run_reference_sql("stream_ewma_levels", folder))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize("name", ["stream_ewma_levels", "stream_demand_alerts"])
def test_single_row_batch_scans_small_fraction_of_stored_rows(spark, tmp_path, name):
    history = [(k + 1, str(k // 50), k % 50, float(k % 7 + 1)) for k in range(60_000)]
    folder = write_tables(tmp_path, weekly_sales=history)
    getattr(live, name)(spark, folder, folder)
    add_file(folder, "weekly_sales", [(0, "77", 30, 900.0)])
    with recorded(KeyedTable, "_newest") as reads:
        result = getattr(live, name)(spark, folder, folder)
    # Exclude the last read, which returns the job's result.
    assert (
        0 < sum(count_scanned_rows(df) for *_, df in reads[:-1]) < 0.05 * len(history)
    )
    assert_tables_equal(result, run_reference_sql(name, folder))
