"""Test that unit root tests batch NumPy calls and EWMA columns share interpreted expressions."""

import numpy as np

from demandkit.functions.time_series import dickey_fuller, dickey_fuller_each
from demandkit.operators.smoothing import with_ewma
from tests.support import get_physical_plan, recorded


def test_batched_dickey_fuller_matches_per_series_results():
    rng = np.random.default_rng(2)
    series = [
        rng.normal(size=n).cumsum() for n in (0, 3, 4, 5, 9, 60, 61, 62, 63, 64, 200)
    ]
    series[6:6] = [np.ones(61), np.arange(62.0)]
    batch_results = dickey_fuller_each(series)
    assert batch_results == list(map(dickey_fuller, series))
    assert {result.status for result in batch_results} == {
        "too_short",
        "constant",
        "singular",
        "ok",
    }


def test_qr_factorisations_are_batched_for_similar_length_series():
    rng = np.random.default_rng(3)
    with recorded(np.linalg, "qr") as calls:
        dickey_fuller_each([rng.normal(size=n) for n in range(200, 220)])
    assert len(calls) == 2


def test_ewma_spans_share_one_collect_list(spark):
    panel = spark.range(5).selectExpr(
        "string(id % 2) AS sku", "int(id) AS t", "1D AS sales"
    )
    assert get_physical_plan(with_ewma(panel)).count("collect_list(") == 1
