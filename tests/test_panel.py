"""Test panel preparation and feature engineering on small worked examples."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, count_if, expr

from demandkit.functions.numbers import finalize_prediction
from demandkit.functions.weeks import week_label, week_start_date
from demandkit.operators import week_axis
from demandkit.operators.differences import difference_series
from demandkit.operators.features import with_split
from demandkit.operators.ordering import scan_in_order
from demandkit.operators.panel import select_series
from demandkit.plans import diagnostics, inputs, live, preparation, quality
from demandkit.sources.runs import Run
from demandkit.sources.tables import SchemaError
from tests.support import (
    assert_tables_equal,
    to_sorted_pandas,
    add_row_ids,
    make_series_tables,
    write_tables,
)


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    sales = [("A", 202001, 0), ("A", 202002, 5), ("A", 202002, 7), ("A", 202005, 0)]
    sales += [("B", 202003, -2), ("B", 202005, None), ("C", 202001, 0)]
    sales += [("D", 202003, 0), ("D", 202003, 4), (None, 202004, 1), ("A", None, 1)]
    promos = [("A", 202002, 1), ("A", 202002, 1), ("B", 202003, 0), ("B", 202003, 1)]
    promos += [("Z", 202001, 1), ("D", 202005, 2), (None, 202002, 1)]
    seasons = [
        (202001, "WINTER"),
        (202002, "WINTER"),
        (202003, "SPRING"),
        (202003, "SUMMER"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("example"),
        weekly_sales=add_row_ids(sales),
        weekly_promos=add_row_ids(promos),
        season_calendar=add_row_ids(seasons),
    )


def test_panel_fills_gaps_trims_prelaunch_weeks_and_deduplicates(spark, example_dir):
    assert sorted(preparation.prepare_panel(spark, example_dir).collect()) == [
        ("A", 202002, 5, 1, "WINTER", 0, 3),
        ("A", 202003, 0, 0, "SPRING", 1, 3),
        ("A", 202005, 0, 0, None, 2, 3),
        ("B", 202003, -2, 0, "SPRING", 0, 2),
        ("B", 202005, 0, 0, None, 1, 2),
        ("D", 202003, 4, 0, "SPRING", 0, 2),
        ("D", 202005, 0, 2, None, 1, 2),
    ]


def test_rows_with_null_keys_are_rejected(spark, example_dir, tmp_path):
    preparation.prepare_panel(spark, example_dir, str(tmp_path))
    rejected = to_sorted_pandas(
        Run.latest(spark, str(tmp_path), "prepare_panel").read("rejected_rows")
    )
    assert rejected.iloc[:, :2].values.tolist() == [
        ["promo", 7],
        ["sales", 10],
        ["sales", 11],
    ]
    assert '"iso_week":202004' in rejected.record[1]


def test_select_series_keeps_weeks_reported_only_by_other_skus(spark, example_dir):
    series = select_series(inputs.load_full_panel(spark, example_dir), "A")
    assert [row.iso_week for row in series.collect()] == [202002, 202003, 202005]


@pytest.mark.parametrize(
    "job", [preparation.prepare_panel, quality.feed_quality_report]
)
def test_schema_mismatch_fails_fast(spark, tmp_path, job):
    invalid_df = spark.sql("SELECT 1L AS row_no, 7.5D AS sku, 202001 AS iso_week")
    invalid_df.write.parquet(str(tmp_path / "weekly_sales.parquet"))
    with pytest.raises(
        SchemaError, match="sku should be string but is double; sales .* is absent"
    ):
        job(spark, str(tmp_path))


def test_week_axis_over_limit_raises_instead_of_truncating(
    spark, example_dir, monkeypatch
):
    monkeypatch.setattr(week_axis, "MAX_WEEKS", 3)
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="over 3 distinct values"
    ):
        inputs.load_sales_panel(spark, example_dir).collect()


def test_feature_matrix_writes_season_dummies_and_feature_names(spark, tmp_path):
    seasons = ["SPRING", "AUTUMN", "SUMMER", None, "WINTER"]
    tables = make_series_tables({"old": [1.0] * 5, "new": [1.0] * 3}, seasons=seasons)
    preparation.feature_matrix(spark, write_tables(tmp_path, **tables), str(tmp_path))
    run = Run.latest(spark, str(tmp_path), "feature_matrix")
    dummies = [
        row.season_dummies for row in run.read("matrix", "old").orderBy("t").collect()
    ]
    assert dummies == [[1, 0, 0], [0, 0, 0], [0, 1, 0], [0, 0, 0], [0, 0, 1]]
    assert dict(run.read("model_features", "new").drop("sku").collect()) == {
        "rf": ["promo_flag", "season_WINTER"],
        "xgb": ["promo_flag", "lag_1", "lag_2", "lag_3", "lag_4", "season_WINTER"],
    }


@pytest.mark.parametrize(
    "overlap, expected",
    [
        (
            True,
            [
                (1, 1, 0),
                (5, 5, 1),
                (15, 11, 5),
                (25, 19, 7),
                (35, 25, 11),
                (45, 33, 13),
            ],
        ),
        (
            False,
            [
                (1, 1, 0),
                (5, 4, 1),
                (15, 10, 5),
                (25, 18, 7),
                (35, 24, 11),
                (45, 32, 13),
            ],
        ),
    ],
)
def test_split_rounds_half_to_even(spark, overlap, expected):
    lengths = spark.sql("SELECT explode(array(1, 5, 15, 25, 35, 45)) AS n")
    split = with_split(
        lengths.selectExpr("n", "explode(sequence(0, n - 1)) t"), overlap=overlap
    )
    sizes = split.groupBy("n").agg(count_if("is_train"), count_if("is_test"))
    assert sorted(sizes.collect()) == expected


def test_seasonal_difference_requires_more_than_100_rows(spark):
    lengths = spark.sql("SELECT 'a' AS sku, explode(array(2, 100, 101)) AS n")
    differenced_df = difference_series(
        lengths.selectExpr("*", "array_repeat(1D, n) AS sales")
    )
    assert sorted(differenced_df.selectExpr("n", "d", "size(values)").collect()) == [
        *[(2, 1, 1), (2, 4, 0), (100, 1, 99), (100, 4, 96)],
        *[(101, 1, 100), (101, 4, 97), (101, 13, 88)],
    ]


def test_diagnostics_match_known_values(spark, tmp_path):
    sales = {"a": [10.0, 12, 9, 15, 14, 20, 18, 17, 25, 22, 21, 100]}
    data_dir = write_tables(
        tmp_path, **make_series_tables(sales, seasons=["WINTER"] * 12)
    )

    def get_values(job, condition, *columns):
        values = to_sorted_pandas(job(spark, data_dir).where(condition))[
            list(columns)
        ].values
        return pytest.approx(values.ravel().tolist(), abs=1e-6)

    last_week = "sales = 100"
    first_lags = "d <= 2 AND lag BETWEEN 1 AND 3"
    box_columns = ("q1", "median", "q3", "whisker_low", "whisker_high", "n_fliers")
    assert get_values(diagnostics.season_box_stats, "true", *box_columns) == [
        13.5,
        17.5,
        21.25,
        9,
        25,
        1,
    ]
    assert get_values(diagnostics.cap_outliers, last_week, "capped_3sd") == [97.262151]
    assert get_values(diagnostics.ewma_smoothing, last_week, "ewma_2", "ewma_13") == [
        73.794246,
        32.398432,
    ]
    assert get_values(diagnostics.difference_acf, first_lags, "acf") == [
        -0.051957,
        -0.07959,
        0.065852,
    ]
    assert get_values(diagnostics.difference_acf, first_lags, "band") == [
        0.590951,
        0.592545,
        0.596266,
    ]
    assert get_values(diagnostics.difference_pacf, "d = 2 AND lag = 3", "pacf") == [
        0.032086
    ]
    assert get_values(
        diagnostics.difference_pacf_adjusted, "d = 2 AND lag = 3", "pacf"
    ) == [0.046108]


def test_published_predictions_round_half_to_even_and_keep_nulls(spark):
    raw_df = spark.sql(
        "SELECT explode(array(-3.2D, -0.001D, 0.125D, 0.375D, NULL)) AS x"
    )
    published = [
        str(value) for value, in raw_df.select(finalize_prediction(col("x"))).collect()
    ]
    assert published == ["0.0", "0.0", "0.12", "0.38", "None"]


def test_week_labels_handle_year_boundaries_and_invalid_values(spark):
    assert (
        spark.range(1).select(week_label(expr("DATE '2021-01-01'"))).first()[0]
        == 202053
    )
    labels = (
        "202053, 202101, 190001, 202153, 202100, 189952, 220001, -5, 2147483647, NULL"
    )
    mondays = spark.sql(f"SELECT explode(array({labels})) AS w").select(
        week_start_date(col("w"))
    )
    valid_dates = ["2020-12-28", "2021-01-04", "1900-01-01"]
    assert [str(monday) for monday, in mondays.collect()] == valid_dates + ["None"] * 7


@pytest.mark.parametrize("keys", [["hot_key"], ["even_key"], []])
def test_scan_in_order_matches_window_functions(spark, keys):
    df = spark.range(5000).selectExpr(
        "IF(id % 3 = 0, id % 400, 200) AS hot_key",
        "id % 1000 AS even_key",
        "xxhash64(id) AS place",
        "id % 7 AS amount",
        "IF(id % 2 = 0, id, NULL) AS note",
    )
    window = f"OVER ({'PARTITION BY ' + keys[0] if keys else ''} ORDER BY place)"
    expected = df.selectExpr(
        "*",
        f"row_number() {window} AS position",
        f"sum(amount) {window} AS running_total",
        f"lead(note) {window} AS next_value",
    )
    assert_tables_equal(
        scan_in_order(df, keys, ["place"], "amount", "note"), expected, tolerance=0
    )


def test_numeric_skus_and_integer_sales_are_upcast(spark, tmp_path):
    integer_df = spark.sql(
        f"SELECT 1 AS row_no, {2**63 - 1} AS sku, 202001L AS iso_week, 3 AS sales"
    )
    integer_df.write.parquet(str(tmp_path / "weekly_sales.parquet"))
    panel = inputs.load_sales_panel(spark, str(tmp_path))
    assert panel.collect() == [(str(2**63 - 1), 202001, 3.0, 0, 1)]
    assert live.stream_ewma_levels(spark, str(tmp_path)).first().sku == str(2**63 - 1)
