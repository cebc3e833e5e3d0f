"""Test that fitted models are written without a shuffle or sort and still support SKU lookups."""

import re

from pyspark.sql import DataFrameWriter

from demandkit.plans import forecasting
from demandkit.session import TASK_BYTES_SETTING
from demandkit.sources.runs import DEFAULT_BUCKETS, Run
from tests.support import (
    get_physical_plan,
    recorded,
    count_scanned_rows,
    make_series_tables,
    write_tables,
)


def assert_written_directly(spark, tmp_path, job, table_name):
    session = spark.newSession()
    session.conf.set(TASK_BYTES_SETTING, "400")
    sales = {sku: [3.0, 5.0, 4.0] for sku in "abc"}
    data_dir = write_tables(tmp_path, **make_series_tables(sales))
    output_dir = str(tmp_path / "output")
    with recorded(DataFrameWriter, "save") as save_calls:
        job(session, data_dir, output_dir)
    post_fit_plan, fit_node, _ = get_physical_plan(save_calls[0][0]._df).partition(
        "ArrowEvalPython"
    )
    assert fit_node and not re.search("Sort|Exchange", post_fit_plan)
    run = Run.latest(session, output_dir, job.__name__)
    assert run.tables[table_name]["buckets"] > DEFAULT_BUCKETS
    assert [
        row.sku for sku in sales for row in run.read(table_name, sku).collect()
    ] == list(sales)
    assert count_scanned_rows(run.read(table_name, "a")) < len(sales)


def test_boosted_models_are_written_without_shuffle_or_sort(spark, tmp_path):
    assert_written_directly(
        spark, tmp_path, forecasting.explain_boosted_forecasts, "models"
    )


def test_forests_are_written_without_shuffle_or_sort(spark, tmp_path):
    assert_written_directly(
        spark, tmp_path, forecasting.explain_forest_forecasts, "forests"
    )
