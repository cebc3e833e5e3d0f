"""Tests for published runs and keyed tables: replacement, recovery and lossless round trips."""

import os
from unittest import mock

import pytest

from demandkit.plans.inputs import load_sales_panel
from demandkit.session import TASK_BYTES_SETTING, task_count
from demandkit.sources import folders, keyed_table
from demandkit.sources.keyed_table import KeyedTable
from demandkit.sources.runs import BUCKETS_SETTING, Run
from tests.awkward_tables import EDGE_CASE_CODES
from tests.support import read_published_table, get_physical_plan, count_scanned_rows

SCHEMA = "sku string, value int"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA).coalesce(1)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), SCHEMA, ["sku"])


def test_run_replaces_previous_run_only_on_success(spark, rows, tmp_path):
    output_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        Run.latest(spark, output_dir, "job")
    with Run.start(spark, output_dir, "job") as first_run:
        first_run.write_by_sku("result", rows(("old", 1), ("both", 1)))
    with pytest.raises(KeyboardInterrupt), Run.start(
        spark, output_dir, "job"
    ) as interrupted_run:
        interrupted_run.write_by_sku("result", rows(("partial", 2)))
        raise KeyboardInterrupt
    assert Run.latest(spark, output_dir, "job").folder == first_run.folder

    with Run.start(spark, output_dir, "job") as second_run:
        second_run.write_by_sku("result", rows(("both", 3)))
    assert Run.latest(spark, output_dir, "job").read("result").collect() == [
        ("both", 3)
    ]
    assert Run.superseded(spark, output_dir, "job") == [first_run.folder]


def test_stable_path_resolves_to_last_successful_run_with_stored_layout(
    spark, rows, tmp_path
):
    def publish(session, *values, stop=False):
        with Run.start(session, str(tmp_path), "job") as run:
            run.write_by_sku("result", rows(*values), file_format="csv")
            if stop:
                raise KeyboardInterrupt

    two_bucket_session = spark.newSession()
    two_bucket_session.conf.set(BUCKETS_SETTING, "2")
    publish(two_bucket_session, ("first", 1))
    publish(spark, *((f"second {k}", 2) for k in range(30)))
    with pytest.raises(KeyboardInterrupt):
        publish(spark, ("third", 3), stop=True)
    assert list(read_published_table(tmp_path / "job", "result").value) == [2] * 30
    assert len(list(tmp_path.glob("job/run-00000002-*/result/sku_bucket=*"))) == 2


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_round_trip_preserves_edge_case_codes_and_numbers(spark, file_format):
    codes = [
        *EDGE_CASE_CODES,
        "007",
        "null",
        "NA",
        "sku",
        "#x",
        "a\\",
        'b\\"',
        "c\r",
        "\nd",
        '""',
        "\t",
    ]
    codes += ["\x00", "e\x00f", "\ufeffg", "\uffff", "'"]
    values = [
        (code, t, x) for code in codes for t, x in enumerate([0.1 + 0.2, -1e-300, None])
    ]
    input_df = spark.createDataFrame(values, "sku string, t int, x double")
    with Run.start(spark, None, "job") as run:
        stored_df = run.write_by_sku("result", input_df, ["t"], file_format)
    assert sorted(stored_df.collect()) == sorted(values)
    for code in ("", " A ", "two\r\nlines"):
        assert run.read("result", code).collect() == [
            row for row in values if row[0] == code
        ]


def test_sku_lookup_scans_one_partition(spark, rows):
    with Run.start(spark, None, "job") as run:
        run.write_by_sku(
            "result", rows(*((str(k), k) for k in range(100))), file_format="csv"
        )
    lookup_df = run.read("result", "42")
    assert lookup_df.collect() == [("42", 42)]
    scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 1 < len(lookup_df.inputFiles())


@pytest.mark.parametrize("chosen", [None, 2])
def test_bucket_count_scales_with_input_unless_specified(
    spark, sample_dir, tmp_path, chosen
):
    session = spark.newSession()
    n_bytes = os.path.getsize(f"{sample_dir}/weekly_sales.parquet")
    session.conf.set(TASK_BYTES_SETTING, n_bytes // 20)
    panel = load_sales_panel(session, sample_dir)
    with Run.start(session, str(tmp_path), "job", chosen) as run:
        stored_rows = run.write_by_sku("panel", panel, ["iso_week"], "csv").collect()
    run = Run.latest(spark, str(tmp_path), "job")
    sku = stored_rows[-1].sku
    n_tasks = task_count(panel)
    assert n_tasks >= 20 and run.tables["panel"]["buckets"] == (chosen or n_tasks)
    assert run.read("panel", sku).collect() == [
        row for row in stored_rows if row.sku == sku
    ]
    files = list(tmp_path.glob("job/*/panel/*/*.csv"))
    assert chosen or len(files) == len({file.parent for file in files}) > 8
    repartitioned_df = panel.repartition(n_tasks, "sku")
    assert get_physical_plan(repartitioned_df).count("Exchange") == get_physical_plan(
        panel
    ).count("Exchange")


def test_output_defaults_to_shared_folder(spark):
    assert folders.get_job_folder(spark, None, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_falls_back_to_warehouse_without_setting_checkpoint_dir():
    session = mock.Mock()
    session.conf = {"spark.sql.warehouse.dir": "hdfs://store/warehouse"}
    session.sparkContext.getCheckpointDir.return_value = None
    assert folders.get_shared_folder(session) == "hdfs://store/warehouse/demandkit"
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_atomic_write_overwrites_file_on_non_local_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.test.link./in", tmp_path.as_uri()
    )
    for run_number in range(2):
        folders.write_text_atomic(
            spark, "viewfs://test/in/CURRENT", f'{{"run": {run_number}}}'
        )
        assert folders.read_json(spark, "viewfs://test/in/CURRENT") == {
            "run": run_number
        }


def test_scratch_deletes_only_its_own_tables_on_release_or_exit(spark, rows):
    def exists(file):
        return os.path.exists(file.removeprefix("file://"))

    unrelated_df = folders.materialize(rows(("other", 0)))
    with folders.Scratch(spark) as scratch:
        tables = [
            scratch.write(rows(("a", 1))),
            scratch.write(rows(("b", 2))),
            unrelated_df,
        ]
        files = [table.inputFiles()[0] for table in tables]
        scratch.release(tables[0], unrelated_df)
        assert list(map(exists, files)) == [False, True, True]
    assert list(map(exists, files)) == [False, False, True]


def test_commits_insert_update_and_delete(table, rows):
    assert table.read().collect() == []
    table.commit(rows(("a", 1), ("b", 1), ("c", 1), ("c", 2)), "first")
    table.commit(rows(("a", 2), ("b", -1), ("d", 1)), "second", remove_if="value < 0")
    assert sorted(table.read().collect()) == [("a", 2), ("c", 1), ("c", 2), ("d", 1)]
    table.replace(rows(("a", 0), ("c", 0)), rows(("b", 3), ("c", 3)), "third")
    assert sorted(table.read().collect()) == [("b", 3), ("c", 3), ("d", 1)]
    assert table.read(as_of="first").count() == 4
    assert sorted(table.changes("second").collect()) == [("a", 2), ("d", 1)]
    assert (
        table.changes_after("first").count() == 4
        and table.changes_after("third").count() == 0
    )


def test_duplicate_label_is_skipped_and_incomplete_commit_is_ignored(
    table, rows, tmp_path
):
    assert table.commit(rows(("a", 1)), "load")
    assert not table.commit(rows(("a", 2)), "load")
    previous_state = (tmp_path / "CURRENT").read_text()
    table.commit(rows(("a", 3)), "stopped")
    (tmp_path / "CURRENT").write_text(previous_state)
    table = KeyedTable(table.spark, table.folder, SCHEMA, table.key)
    assert table.labels() == ["load"] and table.read().collect() == [("a", 1)]
    assert table.commit(rows(("a", 4)), "stopped") and table.read().collect() == [
        ("a", 4)
    ]
    with pytest.raises(ValueError, match="label"):
        table.commit(rows(("a", 5)), "../elsewhere")


def test_small_commits_are_compacted_without_rewriting_base_files(
    table, rows, monkeypatch
):
    monkeypatch.setattr(keyed_table, "FREE_LAYERS", 2)
    base_rows = {f"bulk {k}": k for k in range(100)}
    table.commit(rows(*base_rows.items()))
    base_files = set(table.read().inputFiles())
    for k in range(8):
        batch_df = rows((f"only {k}", k), ("always", k), (f"bulk {k}", -1))
        table.commit(batch_df, f"load-{k}", remove_if="value < 0")
        del base_rows[f"bulk {k}"]
    assert dict(table.read().collect()) == base_rows | {
        f"only {k}": k for k in range(8)
    } | {"always": 7}
    files = set(table.read().inputFiles())
    assert base_files < files and len(files) <= 4 and len(table.labels()) == 9
    assert table.read(as_of="load-3").count() == 101


def test_lookup_skips_pages_without_requested_keys(spark, table, rows):
    table.commit(spark.range(200_000).selectExpr("string(id) AS sku", "1 AS value"))
    table.commit(rows(("0", 2), ("1", -1), ("other", 2)), remove_if="value < 0")
    lookup_df = table.look_up(
        rows(*((str(k), 0) for k in range(20)), ("unknown", 0), (None, 0))
    )
    assert count_scanned_rows(lookup_df) < 25_000
    assert dict(lookup_df.collect()) == {str(k): 1 for k in range(2, 20)} | {"0": 2}


def test_lookup_cost_scales_with_key_count_beyond_max_ranges(spark, table, monkeypatch):
    def measure_lookup_scan(n_keys):
        lookup_df = table.look_up(spark.range(n_keys).selectExpr("string(id) AS sku"))
        assert lookup_df.count() == n_keys
        return count_scanned_rows(lookup_df)

    monkeypatch.setattr(keyed_table, "_MAX_RANGES", 40)
    table.commit(spark.range(400_000).selectExpr("string(id) AS sku", "1 AS value"))
    at_limit, just_over_limit, well_over_limit = map(measure_lookup_scan, (40, 41, 60))
    assert (
        at_limit <= just_over_limit < 1.1 * at_limit and well_over_limit < 0.3 * 400_000
    )


@pytest.mark.parametrize("n_keys", [40, 10_000])
def test_lookup_omits_range_filter_when_most_pages_match(spark, table, n_keys):
    table.commit(spark.range(50_000).selectExpr("string(id) AS sku", "1 AS value"))
    lookup_df = table.look_up(spark.range(n_keys).selectExpr("string(id) AS sku"))
    assert lookup_df.count() == n_keys
    assert "_bucket" not in get_physical_plan(lookup_df)


def test_large_commit_keys_are_not_broadcast(spark, table, rows):
    table.commit(rows(("0", 1), ("other", 1)))
    table.commit(spark.range(250_000).selectExpr("string(id) AS sku", "2 AS value"))
    assert "Broadcast" not in get_physical_plan(table.read())
    assert dict(table.read().groupBy("value").count().collect()) == {1: 1, 2: 250_000}


def test_short_lived_context_deletes_materialized_results_on_exit(spark, rows):
    with folders.short_lived(spark):
        temp_files = folders.materialize(rows(("a", 1))).inputFiles()
    files = [*temp_files, *folders.materialize(rows(("b", 2))).inputFiles()]
    assert [os.path.exists(file.removeprefix("file://")) for file in files] == [
        False,
        True,
    ]


def test_warns_when_cluster_uses_local_warehouse():
    session = mock.Mock(
        conf={"spark.sql.warehouse.dir": "file:/home/me/spark-warehouse"}
    )
    session.sparkContext.configure_mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.warns(UserWarning, match="spark.checkpoint.dir"):
        folders.get_shared_folder(session)


def test_empty_commit_leaves_no_files(table, rows, tmp_path):
    assert not table.commit(rows()) and not any(tmp_path.iterdir())


def test_table_without_key_retains_duplicates_and_compacts_layers(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "FREE_LAYERS", 1)
    for _ in range(4):
        KeyedTable(spark, str(tmp_path), SCHEMA).commit(rows(("same", 1)))
    stored_df = KeyedTable(spark, str(tmp_path), SCHEMA).read()
    assert stored_df.collect() == [("same", 1)] * 4 and len(stored_df.inputFiles()) == 1
