"""Test that the published path serves revised forecasts and none that failed the quality gate."""

from datetime import datetime

import pytest

from demandkit.plans import forecasting, full_run
from demandkit.sources import csv_feeds
from demandkit.sources.tables import PROMO_FILES, SALES_FILES, SEASON_FILES
from tests.awkward_tables import FUTURE_WEEKS, make_edge_case_tables
from tests.support import (
    assert_tables_equal,
    read_published_table,
    to_sorted_pandas,
    add_row_ids,
    recorded,
    run_reference_sql,
    weeks,
    write_tables,
)


def test_published_forecasts_include_previous_values(spark, tmp_path):
    tables = make_edge_case_tables()
    # Extra weeks shift every train/test split, so some rows from the first run must be removed.
    later_sales = (
        ("A", week, 5.0, None, None, datetime(2025, 1, 1)) for week in FUTURE_WEEKS[:9]
    )
    tables["weekly_sales"] += add_row_ids(later_sales, start=10**6)
    data_dir = write_tables(tmp_path / "all", **tables)
    for name in ("weekly_sales", "weekly_promos"):
        tables[name] = [row for row in tables[name] if row[-1] < datetime(2024, 10, 1)]
    previous = to_sorted_pandas(
        forecasting.forecast_demand(spark, write_tables(tmp_path / "early", **tables))
    )
    previous.columns = [
        "sku",
        "iso_week",
        "previous_sales",
        "previous_rf",
        "previous_xgb",
    ]
    current = to_sorted_pandas(forecasting.forecast_demand(spark, data_dir))
    assert current.merge(previous, "outer", indicator="side").side.nunique() == 3
    published = forecasting.publish_current_forecasts(spark, data_dir, str(tmp_path))
    assert_tables_equal(published, current.merge(previous, "left"), tolerance=0)
    assert_tables_equal(
        read_published_table(tmp_path / "publish_current_forecasts", "forecasts"),
        current,
    )


def test_quality_gate_counts_and_results_match_ingested_lines(spark, awkward_dir):
    backfill = [("2020-01-01", 100), ("2020-01-02", 100)]
    report = to_sorted_pandas(
        full_run.gated_forecast_publish(spark, awkward_dir, None, 1, backfill)
    )
    forecasts = to_sorted_pandas(full_run.demand_run(spark, awkward_dir))
    for feed, attempts in report.groupby("feed"):
        status = run_reference_sql(f"ingest_{feed}_csv", awkward_dir).status
        assert list(attempts.n_lines) == [0, *[len(status)] * 2]
        assert list(attempts.rejected_lines) == [0, *[(status != "ok").sum()] * 2]
        assert list(attempts.passed) == [feed != "sales", True, False]
        assert list(attempts.published) == [False, True, False]
        assert list(attempts.current_attempt.fillna(0)) == [0, 2, 2]
        assert list(attempts.current_rows) == [0, *[len(forecasts)] * 2]
        assert list(attempts.current_sales) == pytest.approx(
            [0, *[forecasts.sales.sum()] * 2]
        )


def test_rejected_attempt_is_quarantined_and_leaves_published_files_unchanged(
    spark, tmp_path
):
    def try_publish(sku, n_bad):
        # Synthetic lines, deliberately corrupted for this test.
        values = ["12 pcs"] * n_bad + ["5"] * (20 - n_bad)
        body = "\n".join(
            f"{sku},{week},{value}" for week, value in zip(weeks(20), values)
        )
        data_dir = write_tables(
            tmp_path / sku, sales_files=[(1, f"SKU,ISO_week,Sales\n{body}")]
        )
        tables = (SALES_FILES, PROMO_FILES, SEASON_FILES)
        return publisher.attempt(
            [table.read(spark, data_dir) for table in tables], limit_pct=10
        )

    def get_published_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.glob("out/forecasts/**/*")
        }

    publisher = full_run.GatedPublisher(spark, str(tmp_path / "out"))
    assert try_publish("at the limit", n_bad=2)
    mtimes_before = get_published_mtimes()
    with recorded(csv_feeds, "parse_deliveries") as parse_calls:
        assert not try_publish("over it", n_bad=3)
    assert get_published_mtimes() == mtimes_before and len(parse_calls) == 3
    assert set(read_published_table(tmp_path / "out/forecasts", "forecasts").sku) == {
        "at the limit"
    }
    assert (
        list(to_sorted_pandas(publisher.load(2).read("rejected_sales")).status)
        == ["bad_value"] * 3
    )
    assert (
        publisher.current() == (1, 5, 25.0) and publisher.attempts.read().count() == 6
    )
