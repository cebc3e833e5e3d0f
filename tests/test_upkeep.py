"""Test that incremental updates match a full rebuild regardless of load order or interruptions."""

import random
from datetime import datetime

import numpy as np
import pytest

from demandkit.operators.refresh import IncrementalForecasts, IncrementalPanel
from demandkit.operators.restatements import RestatedSales
from demandkit.plans import forecasting, inputs, upkeep
from demandkit.sources.tables import RESTATEMENTS, SALES
from tests.awkward_tables import make_edge_case_tables
from tests.support import (
    add_file,
    assert_tables_equal,
    to_sorted_pandas,
    interruptible,
    add_row_ids,
    count_scanned_rows,
    make_series_tables,
    run_reference_sql,
    weeks,
    write_tables,
)


def test_incremental_refresh_matches_full_rebuild_and_reports_changes(
    spark, awkward_dir, tmp_path
):
    tables = make_edge_case_tables()
    for name in ("weekly_sales", "weekly_promos"):
        tables[name] = [row for row in tables[name] if row[-1] < datetime(2024, 10, 1)]
    initial = run_reference_sql("prepare_panel", write_tables(tmp_path, **tables))
    expected = run_reference_sql("prepare_panel", awkward_dir).drop(columns="n")
    previous = expected[["sku", "iso_week"]].merge(initial, "left")
    is_unchanged = (previous.sales == expected.sales) & (
        previous.promo_flag == expected.promo_flag
    )
    expected["outcome"] = np.select(
        [previous.t.isna(), is_unchanged], ["inserted", "unchanged"], "updated"
    )
    assert expected.outcome.nunique() == 3
    for _ in range(2):
        assert_tables_equal(
            upkeep.incremental_panel_refresh(spark, awkward_dir, str(tmp_path)),
            expected,
        )


def test_new_files_are_merged_exactly_once_regardless_of_timestamps(spark, tmp_path):
    def make_sale(row_no, sku, timestamp):
        return row_no, sku, 202501, 1.0, None, None, timestamp

    recent_ts = datetime(2025, 1, 9)
    old_ts = datetime(2019, 1, 1)
    folder = write_tables(
        tmp_path / "in 100%",
        weekly_sales=[make_sale(1, "a", recent_ts), make_sale(2, "b", recent_ts)],
    )
    store = IncrementalPanel(spark, str(tmp_path / "incremental_panel_refresh"))
    batches = [
        {},
        {},
        {
            "weekly_sales": [make_sale(3, "c", old_ts)],
            "weekly_promos": [(1, "a", 202501, 1)],
        },
        {"season_calendar": [(1, 202501, "WINTER")]},
    ]
    for batch in batches:
        for table, rows in batch.items():
            add_file(folder, table, rows)
        panel = upkeep.incremental_panel_refresh(
            spark, folder, str(tmp_path), cutoffs=[]
        )
        assert_tables_equal(
            panel.drop("outcome"),
            run_reference_sql("prepare_panel", folder).drop(columns="n"),
        )
    merged_skus = [
        set(to_sorted_pandas(store.reports.changes(label)).sku)
        for label in store.reports.labels()
    ]
    assert merged_skus == [{"a", "b"}, {"a", "c"}, set()]
    single_file_df = SALES.read(spark, folder, only=SALES.files(spark, folder)[:1])
    assert count_scanned_rows(single_file_df) == single_file_df.count() < 3


def test_file_added_after_interruption_keeps_rows_before_cutoff(spark, tmp_path):
    folder = write_tables(tmp_path, weekly_sales=[(1, "a", 202001, 1.0)])
    with interruptible() as blocked, pytest.raises(InterruptedError):
        blocked.add(str(tmp_path / "incremental_panel_refresh" / "panel"))
        upkeep.incremental_panel_refresh(spark, folder, folder, ["2024-10-01"])
    add_file(folder, "weekly_sales", [(2, "b", 202001, 2.0)])
    panel = upkeep.incremental_panel_refresh(spark, folder, folder, ["2024-10-01"])
    assert list(to_sorted_pandas(panel).sku) == ["a", "b"]


def test_merge_rewrites_only_changed_rows(spark, tmp_path):
    calendar = add_row_ids((week, f"season {week % 2}") for week in range(1, 9))
    loads = {
        "first": (
            [(10, "a", 2, 5.0), (11, "a", 4, 6.0), (12, "b", 4, 1.0)],
            [(1, "b", 6, 1)],
            3,
        ),
        "new-last-week": ([(13, "c", 6, 0.0)], [], 2),
        "displaced-row": ([(5, "a", 4, 9.0)], [(2, "unknown", 4, 1)], 1),
        "week-in-between": ([(14, "c", 5, 2.0)], [], 6),
        "earlier-launch": ([(15, "b", 2, 3.0), (4, "b", 4, 0.0)], [], 4),
    }

    def write_feeds(name, sales, promos):
        feeds = dict(weekly_sales=sales, weekly_promos=promos, season_calendar=calendar)
        return write_tables(tmp_path / name, **feeds)

    store = IncrementalPanel(spark, str(tmp_path / "stored"))
    all_sales = []
    all_promos = []
    for name, (sales, promos, n_rewritten) in loads.items():
        all_sales = all_sales + sales
        all_promos = all_promos + promos
        load_dir = write_feeds(name, sales, promos)
        cumulative_dir = write_feeds(f"all-to-{name}", all_sales, all_promos)
        store.merge(name, *inputs.read_feeds(spark, load_dir))
        assert_tables_equal(
            store.panel.read(),
            run_reference_sql("prepare_panel", cumulative_dir).drop(columns="n"),
        )
        assert store.panel.changes(name).count() == n_rewritten
    assert store.panel.labels() == list(loads)


@pytest.mark.parametrize(
    "stop_at, resumed_as", [("panel", "late"), ("weeks", "renamed")]
)
def test_interrupted_merge_can_be_resumed(
    spark, awkward_dir, tmp_path, stop_at, resumed_as
):
    sales, promos, calendar = inputs.read_feeds(spark, awkward_dir)
    store = IncrementalPanel(spark, str(tmp_path))
    store.merge("early", sales.where("iso_week % 3 = 0"), promos.limit(0), calendar)
    with interruptible() as blocked, pytest.raises(InterruptedError):
        blocked.add(str(tmp_path / stop_at))
        store.merge("late", sales, promos, calendar)
    assert store.panel.labels() == ["early"]
    store.merge(resumed_as, sales, promos, calendar)
    assert_tables_equal(
        store.panel.read(),
        run_reference_sql("prepare_panel", awkward_dir).drop(columns="n"),
    )


def test_restatements_are_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path
):
    store = RestatedSales(spark, str(tmp_path / "stored"))
    store.start_from(SALES.read(spark, awkward_dir))
    changes = make_edge_case_tables()["sales_restatements"]
    random.Random(1).shuffle(changes)
    for batch_id, batch in enumerate(
        [changes[:50], changes[30:100], changes[100:], changes[:60]]
    ):
        folder = write_tables(tmp_path / str(batch_id), sales_restatements=batch)
        store.apply(RESTATEMENTS.read(spark, folder))
    assert_tables_equal(
        store.current(), run_reference_sql("apply_restatements", awkward_dir)
    )
    assert len(store.table.labels()) == 1 + 3
    null_key_ids = {
        change_id for change_id, sku, week, *_ in changes if None in (sku, week)
    }
    assert sorted(row.change_id for row in store.rejected.read().collect()) == sorted(
        null_key_ids
    )


@pytest.mark.parametrize("adds_a_week", [False, True])
def test_only_changed_skus_are_refitted(spark, tmp_path, adds_a_week):
    skus = ("untouched", "same figure", "restated", "shortened")
    series = {
        sku: [float(3 + (t * k) % 7) for t in range(20)]
        for k, sku in enumerate(skus, 1)
    }
    tables = make_series_tables(series | {"vanishing": [4.0, 0.0, 0.0]})
    iso_weeks = weeks(21)
    changes = [
        ("same figure", iso_weeks[0], 3.0, False),
        ("restated", iso_weeks[5], 50.0, None),
        *(("shortened", week, None, True) for week in iso_weeks[:10]),
        ("vanishing", iso_weeks[17], None, True),
        ("appearing", iso_weeks[16], 8.0, False),
        *([("appearing", iso_weeks[20], 9.0, False)] if adds_a_week else []),
    ]
    folder = write_tables(
        tmp_path / "in", **tables, sales_restatements=add_row_ids(changes)
    )
    unchanged_rows = [
        row[1:]
        for row in tables["weekly_sales"]
        if row[1:3] not in {c[:2] for c in changes}
    ]
    restated_rows = add_row_ids(
        unchanged_rows + [change[:3] for change in changes if not change[3]]
    )
    restated_dir = write_tables(tmp_path / "restated", weekly_sales=restated_rows)
    expected = forecasting.forecast_demand(spark, restated_dir)

    refitted_skus = {
        "restated",
        "shortened",
        "appearing",
        *(skus if adds_a_week else ()),
    }
    for _ in range(2):
        actual = to_sorted_pandas(
            upkeep.refresh_changed_forecasts(spark, folder, str(tmp_path))
        )
        assert_tables_equal(actual.drop(columns="refreshed"), expected, tolerance=0)
        assert list(actual.refreshed) == list(actual.sku.isin(refitted_skus))
    table = IncrementalForecasts(
        spark, str(tmp_path / "refresh_changed_forecasts")
    ).table
    rewritten_skus = [
        set(to_sorted_pandas(table.changes(label)).sku) for label in table.labels()[1:]
    ]
    assert rewritten_skus == [refitted_skus]
