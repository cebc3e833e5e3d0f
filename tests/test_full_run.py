"""Test CSV feed ingestion and end-to-end pipeline runs."""

from pathlib import Path

import pytest

from demandkit.plans import diagnostics, forecasting, full_run, ingestion
from demandkit.sources import csv_feeds
from demandkit.sources.runs import Run
from tests.support import (
    assert_tables_equal,
    to_sorted_pandas,
    add_row_ids,
    make_series_tables,
    run_reference_sql,
    write_tables,
)


def to_csv_text(header, rows, line_sep="\n"):
    return (
        line_sep.join([header, *(",".join(map(str, row[1:])) for row in rows)])
        + line_sep
    )


@pytest.fixture(scope="module")
def feeds():
    sales = {
        "007": [float(10 + t * t % 13) for t in range(30)],
        "7": [2.0] * 9,
        "new": [1.0],
    }
    return make_series_tables(
        sales, {"007": [t % 4 // 3 for t in range(30)]}, ["A"] * 12 + ["B"] * 18
    )


@pytest.fixture(scope="module")
def texts(feeds):
    headers = ("SKU,ISO_week,Sales", "EAN,ISO_week,Promo_flag", "ISO_week,SEASON")
    return [to_csv_text(header, rows) for header, rows in zip(headers, feeds.values())]


@pytest.fixture(scope="module")
def expected_run(spark, feeds, tmp_path_factory):
    folder = write_tables(tmp_path_factory.mktemp("typed"), **feeds)
    stationarity = diagnostics.stationarity_report(spark, folder).where("d = 1")
    df = forecasting.forecast_demand(spark, folder).join(stationarity, "sku")
    return to_sorted_pandas(
        df["sku", "iso_week", "sales", "is_stationary", "predicted_rf", "predicted_xgb"]
    )


def test_invalid_lines_are_rejected_with_status_and_raw_text(spark, tmp_path):
    # Synthetic lines, deliberately corrupted for this test.
    status_by_line = {
        '1.5e1,202001," 0""7, "': "ok",
        "NA,202001,x": "ok",
        '1,202001,"open': "malformed",
        '1,202001, "padded"': "malformed",
        "1,202001": "malformed",
        "1,null,x": "missing_key",
        "Y,2020-W01,x": "bad_week",
        '"1,250",202001,x': "bad_value",
        "inf,202001,x": "bad_value",
    }
    content = '\ufeffsales,"ISO_WEEK", SKU \r\n\r\n' + "\r\n".join(status_by_line)
    folder = write_tables(
        tmp_path, sales_files=[(1, content), (2, "SKU;ISO_week;Sales\na;202001;1")]
    )
    parsed = to_sorted_pandas(ingestion.ingest_sales_csv(spark, folder, folder))
    assert list(parsed.status) == [*status_by_line.values(), "bad_header"]
    run = Run.latest(spark, folder, "ingest_sales_csv")
    expected_sales = [(1, 3, '0"7,', 202001, 15.0), (1, 4, "x", 202001, None)]
    assert sorted(run.read("sales").collect()) == expected_sales
    assert list(to_sorted_pandas(run.read("rejected_sales")).line) == [
        *list(status_by_line)[2:],
        "a;202001;1",
    ]


def test_promo_ingestion_removes_duplicates(spark, awkward_dir, tmp_path):
    ingestion.ingest_promo_csv(spark, awkward_dir, str(tmp_path))
    run = Run.latest(spark, str(tmp_path), "ingest_promo_csv")
    lines = run_reference_sql("ingest_promo_csv", awkward_dir)
    deduplicated = lines[lines.is_repeat.eq(False)].drop(
        columns=["status", "is_repeat"]
    )
    assert_tables_equal(run.read("promos"), deduplicated)
    assert run.read("rejected_promos").count() == (lines.status != "ok").sum()


def test_line_numbers_are_consistent_across_chunks_and_file_splits(
    spark, tmp_path, monkeypatch
):
    rows = add_row_ids(
        (f"sku {k % 50}", 202001 + k % 7, k if k % 99 else "x") for k in range(3000)
    )
    large_csv = "\ufeff" + to_csv_text("SKU,ISO_week,Sales", rows, "\r\n")
    contents = [large_csv, "Sales,SKU,ISO_week\n\n1,a,202001"]
    for i, content in enumerate(contents):
        (tmp_path / f"sales {i}.csv").write_bytes(content.encode())
    folder = write_tables(
        tmp_path / "delivered", sales_files=list(enumerate(contents, 1))
    )
    expected = run_reference_sql("ingest_sales_csv", folder)

    monkeypatch.setattr(csv_feeds, "LINES_PER_PIECE", 100)
    assert_tables_equal(ingestion.ingest_sales_csv(spark, folder), expected)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 5000)
    from_files = csv_feeds.CsvFiles(session, str(tmp_path / "*.csv")).parse(
        csv_feeds.SALES_FEED
    )
    assert_tables_equal(from_files.drop("line"), expected)


def test_sales_feed_from_order_lines_round_trips(spark, awkward_dir, tmp_path):
    totals = ingestion.order_lines_to_weekly_sales(spark, awkward_dir, str(tmp_path))
    feed_path = Run.latest(spark, str(tmp_path), "order_lines_to_weekly_sales").path(
        "sales_feed"
    )
    assert (
        next(Path(feed_path).glob("*.csv"))
        .read_text()
        .startswith("SKU,ISO_week,Sales\n")
    )
    parsed = csv_feeds.CsvFiles(spark, feed_path).parse(csv_feeds.SALES_FEED)
    assert_tables_equal(
        parsed.select("sku", "iso_week", "sales"), totals.drop("n_lines"), tolerance=0
    )


def test_demand_run_ignores_duplicate_files_and_invalid_lines(
    spark, texts, expected_run, tmp_path
):
    sales, promos, seasons = texts
    later_sales = 'Sales,"SKU",ISO_week\r\n999,"007",202003\r\noops,007,202004\r\n'
    folder = write_tables(
        tmp_path,
        sales_files=[(2**62, later_sales), (-5, sales), (2**40, sales)],
        promo_files=[(1, promos), (2, promos)],
        season_files=[(1, seasons), (2, None)],
    )
    assert_tables_equal(
        full_run.demand_run(spark, folder, folder), expected_run, tolerance=0
    )
    run = Run.latest(spark, folder, "demand_run")
    tables = set(run.tables)
    assert {
        "panel",
        "trend",
        "season_boxes",
        "stationarity",
        "acf",
        "pacf",
        "ewma",
    } < tables
    assert run.read("rejected_sales").collect() == [
        (2**62, 3, "bad_value", "oops,007,202004")
    ]
    header = (
        next(Path(run.path("forecasts")).glob("*/*.csv")).read_text().splitlines()[0]
    )
    assert header == "sku,iso_week,sales,predicted_rf,predicted_xgb"


def test_demand_run_from_files_publishes_atomically_when_interrupted(
    spark, texts, expected_run, tmp_path, monkeypatch
):
    output_dir = str(tmp_path)
    paths = [tmp_path / f"{name}.csv" for name in ("sales", "promo", "season")]
    for path, text in zip(paths, texts):
        path.write_text(text)

    def run_pipeline():
        return full_run.demand_run_from_files(spark, *map(str, paths), output_dir)

    def read_published_skus():
        latest_run = Run.latest(spark, output_dir, "demand_run")
        return [
            set(to_sorted_pandas(latest_run.read(name)).sku)
            for name in ("sales", "panel", "forecasts")
        ]

    def raise_interrupted(*_):
        raise InterruptedError

    assert_tables_equal(run_pipeline(), expected_run, tolerance=0)
    before = read_published_skus()
    paths[0].write_text("SKU,ISO_week,Sales\nother,202001,1\nother,202002,2\n")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(full_run, "write_diagnostics", raise_interrupted)
        run_pipeline()
    assert read_published_skus() == before
    run_pipeline()
    assert read_published_skus() == [{"other"}] * 3


def test_extra_numeric_columns_are_detected_and_used_by_both_models(spark, tmp_path):
    def make_sales_csv(weeks, *column_order):
        rows = [("SKU", "ISO_week", "Sales", "Price", "Note", "Blank")]
        prices = ((k, k * k % 5) for k in weeks)
        rows += [
            ("a", 202000 + k, 50 - 10 * price, price, k % 9 or "x", "")
            for k, price in prices
        ]
        rows += [("a", "no week", 1, "no price", 1, 1)]
        return "".join(
            ",".join(str(row[i]) for i in column_order) + "\n" for row in rows
        )

    (tmp_path / "sales-1.csv").write_text(
        make_sales_csv(range(1, 30), 0, 1, 2, 3, 4, 5)
    )
    (tmp_path / "sales-2.csv").write_text(make_sales_csv(range(30, 61), 3, 2, 1, 0))
    (tmp_path / "promos.csv").write_text(
        "EAN,ISO_week,Promo_flag,Cut\na,202060,0,2.5\n"
    )
    (tmp_path / "seasons.csv").write_text("ISO_week,SEASON,Note\n202001,W,cold\n")
    paths = (
        str(tmp_path / name) for name in ("sales-*.csv", "promos.csv", "seasons.csv")
    )
    rows = to_sorted_pandas(full_run.forecast_from_files(spark, *paths))
    assert set(zip(rows.found_features, rows.skipped_columns)) == {
        ("Cut,Price", "Blank,Note")
    }
    assert list(rows.missing_features) == [1] * 17 + [0]
    errors = rows[["predicted_rf", "predicted_xgb"]].sub(rows.sales, axis=0)
    assert (errors.abs() < 2).all(axis=None)
