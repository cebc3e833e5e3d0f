"""Test jobs on small inputs against hand-computed results, independently of the reference SQL."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import numpy as np
import pytest

from demandkit.plans import diagnostics
from demandkit.plans.catalog import discover_jobs
from tests.support import (
    to_sorted_pandas,
    add_row_ids,
    make_series_tables,
    write_tables,
)

MARCH = datetime(2020, 3, 1)
APRIL = datetime(2020, 4, 1)
BIG = 2**63 - 1

# The panel is A: 4, 10, 0, 0 from week 2, and 0a: -1, 0, 5 from week 3. No SKU reports week 4.
SALES = [("A", 202001, 0), ("A", 202002, 0), ("A", 202002, 4), ("A", 202002, 6)]
SALES += [("A", 202003, 10), ("A", 202003, 10), ("A", 202006, None), ("0a", 202003, -1)]
SALES += [("0a", 202006, 5), ("Z", 202000, 0), (None, 202004, 1), ("Z", 202005, 0)]
PROMOS = [
    ("A", 202003, 1),
    ("A", 202003, 0),
    ("A", 202005, 2),
    ("A", 202001, 1),
    ("A", 202004, 1),
]
PROMOS += [("A", 202007, 1), ("A", 202007, 1), ("Z", 202002, 1), ("Q", 202002, 1)]
PROMOS += [(None, 202002, 1)]
SEASONS = [(202002, "W"), (202003, "W"), (202005, "S "), (202005, "W")]
RESTATEMENTS = [(2, "A", 202003, 7, None, MARCH, "recount")] * 2
RESTATEMENTS += [
    (1, "A", 202003, 9, True, APRIL, "void"),
    (3, "N", 202001, None, False, MARCH, None),
]
ORDER_LINES = [(BIG, datetime(2020, 1, 1), 2.5), (BIG, datetime(2020, 1, 5, 23), 3.5)]
ORDER_LINES += [
    (7, MARCH, 1.0),
    (7, MARCH, np.inf),
    (8, MARCH, 0.4),
    (None, APRIL, 1.0),
]

EXPECTED = {
    "continuous_sales": [
        ("A", 202002, 1, 3, 4),
        ("A", 202002, 2, 4, 6),
        ("A", 202003, 1, 5, 10),
        ("A", 202003, 2, 6, 10),
        ("A", 202005, 1, None, 0),
        ("A", 202006, 1, 7, 0),
        ("0a", 202003, 1, 8, -1),
        ("0a", 202005, 1, None, 0),
        ("0a", 202006, 1, 9, 5),
    ],
    "merge_promo_season": [
        ("A", 202002, 3, 4, 0, "W"),
        ("A", 202002, 4, 6, 0, "W"),
        *(("A", 202003, row_no, 10, flag, "W") for row_no in (5, 6) for flag in (0, 1)),
        ("A", 202005, None, 0, 2, "S "),
        ("A", 202005, None, 0, 2, "W"),
        ("A", 202006, 7, 0, 0, None),
        ("0a", 202003, 8, -1, 0, "W"),
        ("0a", 202005, None, 0, 0, "S "),
        ("0a", 202005, None, 0, 0, "W"),
        ("0a", 202006, 9, 5, 0, None),
    ],
    "select_series": [
        ("A", 202002, 4, 0, "W", 0, 4),
        ("A", 202003, 10, 1, "W", 1, 4),
        ("A", 202005, 0, 2, "S ", 2, 4),
        ("A", 202006, 0, 0, None, 3, 4),
    ],
    "native_key_panel": [
        (BIG, date(2019, 12, 30), 6, 0, 2),
        (BIG, date(2020, 2, 24), 0, 1, 2),
        (7, date(2020, 2, 24), 1, 0, 1),
    ],
    "promo_episodes": [("A", 202003, 202005, 2, 10, 4, 0, 2)],
    "promo_lift": [
        ("A", 2, 2, 5, 2, 2.5, 1, 6),
        ("0a", 0, 3, None, 4 / 3, None, 0, None),
    ],
    "zero_sales_runs": [
        ("A", 202005, 202006, 2, 1, 1, 7, True),
        ("0a", 202005, 202005, 1, 1, 0, -1, False),
    ],
    "intermittent_forecast": [("A", 2, 4.6, 1, 4.6, 2), ("0a", 1, 5, 3, 5 / 3, 0)],
    "sales_version_history": [
        ("A", 202003, 0, None, 10, False, None, None, MARCH),
        ("A", 202003, 1, 2, 7, False, "recount", MARCH, APRIL),
        ("A", 202003, 2, 1, None, True, "void", APRIL, None),
        ("N", 202001, 1, 3, 0, False, None, MARCH, None),
    ],
    "duplicate_sales_audit": [
        ("A", 202002, 3, 3, 0, 6, 10, 4, 6),
        ("A", 202003, 2, 1, 10, 10, 20, 10, 10),
    ],
    "week_coverage_audit": [
        (202000, "not_a_week", None, 1, 1, None),
        (202001, "ok", date(2019, 12, 30), 1, 1, None),
        (202002, "ok", date(2020, 1, 6), 3, 1, "W"),
        (202003, "ok", date(2020, 1, 13), 3, 2, "W"),
        (202004, "unreported", date(2020, 1, 20), 0, 0, None),
        (202005, "ok", date(2020, 1, 27), 1, 1, "S "),
        (202006, "ok", date(2020, 2, 3), 2, 2, None),
    ],
    "unmatched_promotions": [
        ("A", 202001, 1, 1, "before_launch"),
        ("A", 202004, 1, 1, "week_absent"),
        ("A", 202007, 1, 2, "future"),
        ("Z", 202002, 1, 1, "never_sold"),
        ("Q", 202002, 1, 1, "unknown_sku"),
    ],
    "sku_code_variants": [("A", "a", "A", 7, 7), ("0a", "a", "A", 2, 0)],
    "feed_quality_report": [
        ("sales", 12, 1, 8, 1, 1, 1, 1),
        ("promo", 10, 1, 7, 0, 1, 1, 1),
        ("season", 4, 0, 3, 0, 1, 0, 1),
    ],
}


def tally(rows):
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )


def collected(spark, name, folder):
    return discover_jobs()[name](spark, folder).collect()


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    folder = write_tables(
        tmp_path_factory.mktemp("worked"),
        weekly_sales=add_row_ids(SALES),
        weekly_promos=add_row_ids(PROMOS),
        season_calendar=add_row_ids(SEASONS),
        sales_restatements=RESTATEMENTS,
        lineitem=add_row_ids(ORDER_LINES),
    )
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(collected, spark, name, folder) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_worked_example(results, name):
    assert tally(results[name].result()) == tally(EXPECTED[name])


def test_decomposition_recovers_linear_trend_and_yearly_seasonality(spark, tmp_path):
    t = np.arange(130)
    trend = 100 + 2.0 * t
    seasonal = (t % 52 == 10) * 52.0 - 1
    tables = make_series_tables({"long": trend + seasonal, "short": [1.0] * 103})
    actual = to_sorted_pandas(
        diagnostics.seasonal_decomposition(spark, write_tables(tmp_path, **tables))
    )
    np.testing.assert_allclose(
        actual.trend, np.where((26 <= t) & (t < 104), trend, np.nan)
    )
    np.testing.assert_allclose(actual.seasonal, seasonal)
    np.testing.assert_allclose(actual.remainder[26:104], 0, atol=1e-9)


def test_ewma_preserves_large_constants_and_uses_full_history(spark, tmp_path):
    sales = {
        "huge": [1e170] * 313,
        "largest": [1.7e308] * 313,
        "once": [1e250] + [0.0] * 1999,
    }
    actual = to_sorted_pandas(
        diagnostics.ewma_smoothing(
            spark, write_tables(tmp_path, **make_series_tables(sales))
        )
    )
    constant = actual[actual.sku != "once"]
    impulse = actual[actual.sku == "once"]
    assert all(
        constant[f"ewma_{span}"].equals(constant.sales) for span in (2, 4, 8, 13)
    )
    weights = (6 / 7) ** np.arange(2000)
    np.testing.assert_allclose(impulse.ewma_13, 1e250 * weights / weights.cumsum())
