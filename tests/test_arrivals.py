"""Test inactivity alerts and load sessions with late data, restarts and boundary values."""

from datetime import datetime, timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from demandkit.plans import live
from demandkit.sources.keyed_table import KeyedTable
from demandkit.streaming.arrivals import InactivityMonitor
from demandkit.streaming.runner import StreamRunner
from tests.support import (
    add_file,
    assert_tables_equal,
    interruptible,
    recorded,
    count_scanned_rows,
    run_reference_sql,
    write_tables,
)

START = datetime(1969, 12, 1)
TICK = timedelta(microseconds=1)
DAY, HOUR = timedelta(days=1), timedelta(hours=1)
ROW_NUMBERS = count()


def append_reports_and_run(spark, job, folder, reports, stop_at=None):
    """Append (sku, offset from START) rows and run the job, failing first at `stop_at` if set."""
    rows = [
        (next(ROW_NUMBERS), sku, 1, 1.0, None, None, START + offset)
        for sku, offset in reports
    ]
    add_file(folder, "weekly_sales", rows)
    if stop_at:
        with interruptible() as blocked_folders, pytest.raises(StreamingQueryException):
            blocked_folders.add(f"{folder}/{job.__name__}/{stop_at}")
            job(spark, folder, folder)
    result = job(spark, folder, folder).toArrow()
    assert_tables_equal(result, run_reference_sql(job.__name__, folder))
    return sorted(tuple(row.values()) for row in result.to_pylist())


def test_inactive_sku_alerts_once_and_late_data_corrects_the_alert(spark, tmp_path):
    job = live.stream_silent_skus
    folder = write_tables(tmp_path)
    assert (
        append_reports_and_run(
            spark, job, folder, [("quiet", 0 * DAY), ("busy", 28 * DAY)]
        )
        == []
    )
    expected_alerts = [("quiet", START, START + 28 * DAY, None)]
    assert (
        append_reports_and_run(
            spark, job, folder, [("busy", 28 * DAY + TICK)], stop_at="timeouts"
        )
        == expected_alerts
    )
    assert (
        append_reports_and_run(
            spark, job, folder, [("busy", 50 * DAY)], stop_at="spells"
        )
        == expected_alerts
    )
    split_alerts = append_reports_and_run(
        spark, job, folder, [("quiet", 70 * DAY), ("quiet", 35 * DAY)]
    )
    assert [alert[3] - START for alert in split_alerts] == [35 * DAY, 70 * DAY]
    assert (
        append_reports_and_run(
            spark, job, folder, [("quiet", 28 * DAY), ("quiet", 42 * DAY)]
        )
        == []
    )
    with pytest.raises(ValueError, match="patience"):
        job(spark, folder, folder, silent_days=7)


def test_advancing_event_time_processes_only_timed_out_skus(spark, tmp_path):
    job = live.stream_silent_skus
    folder = write_tables(tmp_path)
    append_reports_and_run(
        spark,
        job,
        folder,
        [("due", 0 * DAY), *((str(k), 9 * DAY) for k in range(30_000))],
    )
    with recorded(KeyedTable, "_newest") as reads:
        append_reports_and_run(spark, job, folder, [("0", 30 * DAY)])
    assert sum(count_scanned_rows(df) for *_, df in reads) < 6000
    monitor = InactivityMonitor(
        StreamRunner(spark, f"{folder}/stream_silent_skus"), 28 * DAY
    )
    assert [row.sku for row in monitor.alerts.changes("batch-1").collect()] == ["due"]


def test_late_data_extends_and_merges_sessions_with_distinct_sku_counts(
    spark, tmp_path
):
    def run_sessions(*reports, stop_at=None):
        sessions = append_reports_and_run(
            spark, live.stream_load_sessions, folder, reports, stop_at
        )
        return [
            (first - START, last - START, *counts)
            for _, first, last, *counts, _ in sessions
        ]

    folder = write_tables(tmp_path)
    after_gap = 12 * HOUR + TICK
    assert run_sessions(
        ("a", 0 * HOUR), ("b", 6 * HOUR), ("a", after_gap), ("a", after_gap)
    ) == [
        (0 * HOUR, 6 * HOUR, 2, 2),
        (after_gap, after_gap, 2, 1),
    ]
    assert run_sessions(("a", 9 * HOUR), ("a", 9 * DAY), stop_at="visits") == [
        (0 * HOUR, after_gap, 5, 2),
        (9 * DAY, 9 * DAY, 1, 1),
    ]
    assert run_sessions(("c", -HOUR), ("b", -7 * HOUR))[0] == (
        -7 * HOUR,
        after_gap,
        7,
        3,
    )
