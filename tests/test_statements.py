"""Test that exact jobs match their reference SQL and all jobs handle empty and extreme input."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from demandkit.plans import sql
from demandkit.plans.catalog import discover_jobs
from tests.support import assert_tables_equal, run_reference_sql

JOBS_WITH_REFERENCE_SQL = [
    name for name in discover_jobs() if name in sql.list_queries()
]
EXPECTED_JOB_COLUMNS = (
    Path(__file__).with_name("job_columns.txt").read_text().splitlines()
)


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures for the selected tests' jobs, run concurrently as small jobs leave cores idle."""
    cases = (
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    )
    unique_cases = dict.fromkeys((case["name"], case["tables"]) for case in cases)

    def run_job(name, data_dir):
        return discover_jobs()[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {
        (name, tables): pool.submit(run_job, name, request.getfixturevalue(tables))
        for name, tables in unique_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(results, request, name, tables):
    expected = run_reference_sql(name, request.getfixturevalue(tables))
    assert len(expected) > 0
    assert_tables_equal(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", discover_jobs())
def test_job_accepts_empty_tables(results, empty_dir, name, tables):
    actual = results[name, tables].result()
    if name == "feed_quality_report":
        assert_tables_equal(actual, run_reference_sql(name, empty_dir))
    elif name == "gated_forecast_publish":
        assert actual["n_lines"].to_pylist() == [0] * 6 and not any(
            actual["published"].to_pylist()
        )
    else:
        assert len(actual) == 0


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", discover_jobs())
def test_job_output_matches_declared_schema(results, name, tables):
    schema = from_arrow_schema(
        results[name, tables].result().schema, prefer_timestamp_ntz=True
    )
    actual_ddl = ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )
    assert actual_ddl == dict(line.split(": ") for line in EXPECTED_JOB_COLUMNS)[name]


@pytest.mark.parametrize("tables", ["extreme_dir"])
@pytest.mark.parametrize("name", discover_jobs())
def test_overflow_in_one_sku_does_not_fail_job_or_affect_other_skus(
    results, name, tables
):
    actual = results[name, tables].result()
    # Skip ABC classes: a SKU's share of total volume depends on all SKUs by definition.
    if "sku" in actual.column_names and name != "abc_volume_classes":
        for column in actual.filter(pc.field("sku") == "plain").columns:
            assert column.type != pa.float64() or np.isfinite(column.drop_null()).all()
