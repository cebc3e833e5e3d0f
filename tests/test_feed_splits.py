"""Test that large feeds use fixed-size splits, bounding the panel's first aggregation per task."""

import pytest

from demandkit.plans import forecasting, inputs
from demandkit.session import TASK_BYTES_SETTING, task_count
from demandkit.sources.tables import CALENDAR, PROMOS, SALES
from tests.support import get_physical_plan


def write_feeds(spark, folder, n_skus):
    sales_df = spark.range(0, 20 * n_skus, numPartitions=1).selectExpr(
        "id AS row_no",
        f"string(id % {n_skus}) AS sku",
        f"int(202401 + id DIV {n_skus}) AS iso_week",
        "double(id % 97 + 1) AS sales",
        "double(id % 7) AS unit_price",
    )
    sales_df.write.option("parquet.block.size", 1).parquet(
        f"{folder}/{SALES.name}.parquet"
    )
    for table in (PROMOS, CALENDAR):
        spark.createDataFrame([], table.schema).write.parquet(
            f"{folder}/{table.name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    return [write_feeds(spark, tmp_path_factory.mktemp("feeds"), n) for n in (100, 400)]


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set(TASK_BYTES_SETTING, 16_000)
    return session


def test_rows_per_scan_task_stay_bounded_as_feed_grows(session, folders):
    def get_max_rows_per_task(folder):
        task_ids_df = inputs.read_feeds(session, folder)[0].selectExpr(
            "spark_partition_id() AS task"
        )
        return max(count for _, count in task_ids_df.groupBy("task").count().collect())

    small_feed_max, large_feed_max = map(get_max_rows_per_task, folders)
    assert large_feed_max <= 1.5 * small_feed_max


def test_small_splits_preserve_results_filter_pushdown_and_session_config(
    spark, session, folders
):
    original_conf = session.conf.getAll
    sales_df = inputs.read_feeds(session, folders[0])[0]
    assert sales_df.sparkSession is session and session.conf.getAll == original_conf
    assert task_count(sales_df) == task_count(SALES.read(session, folders[0]))
    assert "EqualTo(sku,7)" in get_physical_plan(sales_df.filter("sku = '7'"))
    split_df, unsplit_df = (
        forecasting.forecast_extra_features(s, folders[0]) for s in (session, spark)
    )
    assert sorted(split_df.collect()) == sorted(unsplit_df.collect()) != []


def test_small_splits_are_read_with_caller_session_config(session, folders):
    session.conf.set("spark.sql.parquet.enableVectorizedReader", "false")
    assert "Batched: false" in get_physical_plan(
        inputs.read_feeds(session, folders[0])[0]
    )
