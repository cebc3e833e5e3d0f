"""Performance regression tests for forecasting from CSV files with extra feature columns."""

import re

import numpy as np
import pyarrow as pa

from demandkit.learners import trees
from demandkit.learners.forest import Forest, forest_forecast
from demandkit.sources.csv_feeds import SALES_FEED, CsvFiles
from tests.support import get_physical_plan, recorded


def test_forest_scores_only_features_sampled_at_each_node():
    rng, n_rows = np.random.default_rng(0), 50
    columns = {"sales": rng.random(n_rows), "season_code": np.zeros(n_rows, np.int32)}
    columns |= {f"x{i}": rng.random(n_rows) for i in range(16)}
    rows = pa.ListArray.from_arrays(
        [0, n_rows], pa.record_batch(columns).to_struct_array()
    )
    stumps = Forest(trees=10, max_depth=1)
    with recorded(trees, "first_best") as split_searches:
        forest_forecast.__wrapped__(
            rows, rows, pa.array([0]), n_numeric=16, settings=stumps
        )
    assert (
        0
        < sum(len(scores) for scores, *_ in split_searches)
        <= stumps.trees * 4 * n_rows
    )


def test_header_join_does_not_shuffle_lines(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    (tmp_path / "sales.csv").write_text("SKU,ISO_week,Sales\na,202401,3\n")
    parsed = CsvFiles(session, str(tmp_path)).parse(SALES_FEED)
    assert parsed.collect() == [(1, 2, "ok", "a", 202401, 3.0, None)]
    assert not re.search(
        r"Join \[path#\d+, split#", get_physical_plan(parsed).replace("HashJoin", "")
    )
