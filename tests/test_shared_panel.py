"""Test that the stored panel matches feed-based results, avoids shuffles and is fully replaced."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from demandkit.plans import diagnostics, forecasting, inputs
from demandkit.plans.shared_panel import run_panel_jobs, shared_panel_jobs, store_panel
from demandkit.sources.runs import Run
from demandkit.sources.sku_tables import choose_bucket_count, open_table
from tests.awkward_tables import EDGE_CASE_CODES
from tests.support import (
    assert_tables_equal,
    to_sorted_pandas,
    collect_plan_metrics,
    get_physical_plan,
    recorded,
    count_scanned_rows,
    make_series_tables,
    run_reference_sql,
    write_tables,
)


@pytest.fixture(scope="module")
def summary(spark, awkward_dir):
    return to_sorted_pandas(
        shared_panel_jobs(spark, awkward_dir, table="awkward_panel")
    )


def test_downstream_jobs_read_panel_by_name_without_shuffle_and_match_reference(
    spark, awkward_dir, summary
):
    with recorded(Run, "write_by_sku") as write_calls:
        run = run_panel_jobs(spark.newSession(), "awkward_panel")
    plans = [get_physical_plan(df) for _, _, df, *_ in write_calls]
    assert len(plans) == 3
    assert all("Bucketed: true" in plan and "Exchange" not in plan for plan in plans)
    assert_tables_equal(
        spark.table("awkward_panel"), run_reference_sql("prepare_panel", awkward_dir)
    )
    assert_tables_equal(
        run.read("ewma"), run_reference_sql("ewma_smoothing", awkward_dir)
    )
    assert_tables_equal(
        run.read("stationarity"), diagnostics.stationarity_report(spark, awkward_dir)
    )
    assert_tables_equal(
        run.read("forecasts"),
        forecasting.forecast_demand(spark, awkward_dir),
        tolerance=0,
    )


def test_summary_matches_written_tables(spark, awkward_dir, summary):
    run = Run.latest(spark, None, "awkward_panel_jobs")
    panel = run_reference_sql("prepare_panel", awkward_dir).groupby("sku")
    forecasts = to_sorted_pandas(run.read("forecasts")).groupby("sku")
    expected = panel.sales.agg(n="size", total_sales="sum").assign(
        last_ewma_13=to_sorted_pandas(run.read("ewma")).groupby("sku").ewma_13.last(),
        is_stationary=to_sorted_pandas(run.read("stationarity").where("d = 1"))
        .set_index("sku")
        .is_stationary,
        forecast_rows=forecasts.size(),
        last_rf=forecasts.predicted_rf.last(),
        last_xgb=forecasts.predicted_xgb.last(),
    )
    expected = expected.fillna({"forecast_rows": 0})
    dtypes = {"is_stationary": float}
    assert_tables_equal(summary.astype(dtypes), expected.reset_index().astype(dtypes))


def test_bucket_files_hold_complete_sorted_series_and_support_edge_case_skus(
    spark, awkward_dir, summary
):
    table = open_table(spark, "awkward_panel")
    panel = run_reference_sql("prepare_panel", awkward_dir)
    file_dfs = [pq.read_table(path).to_pandas() for path in table.rows.inputFiles()]
    assert len(file_dfs) <= table.buckets and sum(
        df.sku.nunique() for df in file_dfs
    ) == len(summary)
    assert all(df.equals(df.sort_values(["sku", "iso_week"])) for df in file_dfs)
    for sku in EDGE_CASE_CODES[::3]:
        assert [row.t for row in table.series(sku).collect()] == list(
            panel.t[panel.sku == sku]
        )


def test_sku_lookup_scans_smaller_fraction_as_table_grows(
    spark, sample_dir, larger_dir, tmp_path
):
    scanned_fractions = []
    for data_dir in (sample_dir, larger_dir):
        table = store_panel(
            *inputs.read_feeds(spark, data_dir), "growing", str(tmp_path)
        )
        series_df = table.series(table.rows.first().sku)
        assert (
            collect_plan_metrics(series_df, "Exchange", "shuffleRecordsWritten") == []
        )
        assert f"SelectedBucketsCount: 1 out of {table.buckets}" in get_physical_plan(
            series_df
        )
        scanned_fractions.append(
            count_scanned_rows(table.series(table.rows.first().sku))
            / table.rows.count()
        )
    assert scanned_fractions[1] < scanned_fractions[0] < 0.6
    assert [choose_bucket_count(10**power) for power in (1, 3, 5, 7, 9)] == [
        2,
        16,
        256,
        4096,
        65536,
    ]


def test_store_panel_replaces_all_rows_and_data_survives_drop_table(spark, tmp_path):
    output_dir = str(tmp_path / "planner's output")

    def store_single_sku(sku):
        data_dir = write_tables(tmp_path / sku, **make_series_tables({sku: [1.0, 2.0]}))
        return store_panel(*inputs.read_feeds(spark, data_dir), "replaced", output_dir)

    old_table = store_single_sku("old")
    _ = store_single_sku("new")
    assert list(to_sorted_pandas(spark.table("replaced")).sku) == ["new", "new"]
    assert list(to_sorted_pandas(open_table(spark, "replaced").rows).sku) == [
        "new",
        "new",
    ]
    assert list(to_sorted_pandas(old_table.rows).sku) == ["old", "old"]
    spark.sql("DROP TABLE replaced")
    assert open_table(spark, "replaced", output_dir).series("new").count() == 2
    assert len(list(Path(output_dir, "replaced").glob("run-*"))) == 2


def test_store_panel_rejects_conflicting_or_invalid_table_name(spark, sample_dir):
    spark.range(3).write.saveAsTable("taken")
    for name in ("taken", "a; DROP TABLE taken"):
        with pytest.raises(ValueError, match="name"):
            store_panel(*inputs.read_feeds(spark, sample_dir), name)
    assert spark.table("taken").count() == 3
