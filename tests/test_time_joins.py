"""Test interval and as-of joins against nested loops, and their jobs on hand-computed examples."""

import math
import random
import re
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from demandkit.operators.asof import asof_join
from demandkit.operators.intervals import interval_join, overlap_join
from demandkit.plans import planning, quality
from tests.support import (
    add_row_ids,
    collect_plan_metrics,
    get_physical_plan,
    write_tables,
)

TICK = timedelta(microseconds=1)


def test_interval_join_matches_nested_loop_for_any_interval_length(spark):
    rng = random.Random(0)

    def random_value():
        bound = 2 ** rng.choice([3, 7, 12, 40, 63])
        return rng.choice(
            [None, -bound, bound - 1, *[rng.randrange(-bound, bound)] * 9]
        )

    keys = ["a", "b", None]
    intervals = [
        (rng.choice(keys), random_value(), random_value()) for _ in range(300)
    ] * 2
    points = [(rng.choice(keys), random_value()) for _ in range(200)]
    joined = interval_join(
        spark.createDataFrame(intervals, "key string, start long, end long"),
        spark.createDataFrame(points, "key string, at long"),
        "start",
        "end",
        "at",
        on=["key"],
    )
    assert Counter(joined.collect()) == Counter(
        (key, start, end, point)
        for key, start, end in intervals
        for point_key, point in points
        if None not in (key, start, point) and key == point_key and start <= point
        if end is None or point < end
    )
    assert not re.search("CartesianProduct|NestedLoopJoin", get_physical_plan(joined))
    assert max(collect_plan_metrics(joined, "Generate", "numOutputRows")) < 128 * len(
        intervals
    )


@pytest.mark.parametrize("on", [["key"], []])
def test_overlap_join_matches_nested_loop_without_duplicate_pairs(spark, on):
    rng = random.Random(2)

    def random_intervals(count):
        bounds = (2 ** rng.choice([2, 2, 7, 12, 40, 63]) for _ in range(count))
        candidates = (
            [None, -n, n - 1, *(rng.randrange(-n, n) for _ in range(9))] for n in bounds
        )
        return [
            (rng.choice(["a", "a", "b", None]), *rng.sample(values, 2))
            for values in candidates
        ]

    def get_overlap(a, b):
        if None in (a[1], b[1]) or (on and (a[0] is None or a[0] != b[0])):
            return None
        start = max(a[1], b[1])
        ends = {a[2], b[2]} - {None}
        return (
            (start, min(ends, default=None))
            if all(start < end for end in ends)
            else None
        )

    left = random_intervals(150) * 2
    right = random_intervals(150)
    schema = "key string, start long, end long"
    dfs = [spark.createDataFrame(side, schema) for side in (left, right)]
    joined = overlap_join(
        dfs[0].withColumn("MATCH", lit(0)), dfs[1], "start", "end", on
    )
    assert Counter(joined.collect()) == Counter(
        (*a, b, *overlap) for a in left for b in right if (overlap := get_overlap(a, b))
    )
    assert not re.search("CartesianProduct|NestedLoopJoin", get_physical_plan(joined))


def test_overlap_join_on_hot_key_pairs_only_adjacent_intervals(spark):
    intervals = spark.range(100_000).selectExpr(
        "'hot' AS key", "2 * id AS start", "2 * id + 3 AS end"
    )
    joined = overlap_join(intervals, intervals, "start", "end", ["key"])
    assert joined.count() == 3 * 100_000 - 2
    assert max(collect_plan_metrics(joined, "Generate", "numOutputRows")) == 3 * 100_000


def test_overlap_join_limits_row_explosion_and_avoids_broadcast(spark):
    intervals = spark.range(1000).selectExpr(
        "'a' AS key", "20 * id AS start", "20 * id + 30 AS end"
    )
    joined = overlap_join(intervals, intervals, "start", "end", ["key"])
    assert joined.count() == 3 * 1000 - 2
    assert max(collect_plan_metrics(joined, "Generate", "numOutputRows")) <= 2 * 1000
    assert "Broadcast" not in get_physical_plan(joined)


def test_reference_prices_avoid_broadcast_joins(spark, tmp_path):
    sales = add_row_ids(("a", week, 1.0, 8.0) for week in (202401, 202410))
    promos = add_row_ids([("a", 202410, 1, 30.0)])
    folder = write_tables(tmp_path, weekly_sales=sales, weekly_promos=promos)
    prices = planning.promo_reference_prices(spark, folder)
    assert prices.collect() == [("a", 202410, 30, 30, 8, 8, 8, 0)]
    assert "Broadcast" not in get_physical_plan(prices)


def test_true_discount_accounts_for_price_increase_before_promotion(spark, tmp_path):
    prices = [
        (202401, 8.0),
        (202409, math.nan),
        (202409, 10.0),
        (202409, 1.0),
        (202410, 7.0),
    ]
    sales = add_row_ids(("a", week, 1.0, price) for week, price in prices)
    flags = [
        (202401, 1),
        (202409, 0),
        (202409, 1),
        (202410, 1),
        (202452, 1),
        (202453, 1),
    ]
    promos = add_row_ids(("a", week, flag, 30.0) for week, flag in flags)
    folder = write_tables(tmp_path, weekly_sales=sales, weekly_promos=promos)
    launch, after_increase, planned = sorted(
        planning.promo_reference_prices(spark, folder).collect()
    )
    assert launch[1:] == (202401, 30, 0, None, None, 8, None)
    assert after_increase[1:] == pytest.approx(
        (202410, 30, 30, 8, (23 * 8 + 7 * 10) / 30, 7, 12.5)
    )
    assert planned[1:] == (202452, 30, 30, 7, 7, None, None)


def test_open_orders_by_week_matches_worked_example(spark, tmp_path):
    def day(day_number, hour=0):
        return datetime(1969, 12, 1, hour) + timedelta(days=day_number - 1)

    orders = [(1, day(7, 23)), (2, day(8)), (3, None), (4, day(30))]
    line_items = [(1, 7, day(8), 1.0), (1, 7, day(29), -2.0), (1, 7, day(29), math.nan)]
    line_items += [
        (2, 7, day(14, 23), 8.0),
        (2, 7, day(31), 16.0),
        (4, 7, day(1), 32.0),
    ]
    line_items += [(3, 7, day(17), 1.0), (9, 7, day(17), 1.0), (1, None, day(24), 1.0)]
    folder = write_tables(tmp_path, orders=orders, lineitem=line_items)
    backlog = planning.open_orders_by_week(spark, folder)
    assert sorted(backlog.collect()) == [
        (7, date(1969, 12, 1), 3, 1, -1.0, 0),
        (7, date(1969, 12, 8), 3, 2, 14.0, 7),
    ]
    assert not re.search("CartesianProduct|NestedLoopJoin", get_physical_plan(backlog))
    assert not re.search(
        r"hashpartitioning\(product#\d+L, week", get_physical_plan(backlog)
    )


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("strict, tolerance", [(False, None), (True, 40)])
def test_asof_join_matches_nested_loop_with_ties_nulls_and_hot_key(
    spark, strict, tolerance, forward
):
    rng, sign = random.Random(1), -1 if forward else 1

    def random_rows(count, times):
        keys = ["hot"] * 8 + ["a", "A", "", None]
        ids = rng.sample(range(-count, count), count)
        return [
            (row_id, rng.choice(keys), rng.choice([None, *times])) for row_id in ids
        ]

    # Most of the hot key's range partitions contain no right-side rows.
    left = random_rows(900, range(300)) * 2
    right = random_rows(200, [20, 21, 22, 150, 290])
    schema = "id long, key string, time int"
    dfs = (spark.createDataFrame(side, schema) for side in (left, right))
    joined = asof_join(*dfs, ["key"], "time", "id", tolerance, strict, forward)

    def find_match(key, time):
        candidates = (
            row for row in right if None not in (key, time, row[2]) and row[1] == key
        )
        in_range = (
            row
            for row in candidates
            if strict <= sign * (time - row[2]) <= (tolerance or math.inf)
        )
        return max(in_range, key=lambda row: (sign * row[2], -row[0]), default=None)

    assert Counter(joined.collect()) == Counter(
        (*row, find_match(*row[1:])) for row in left
    )


@pytest.mark.parametrize(
    "time, tolerance",
    [
        ("-9223372036854775808 + id", 2),
        ("id / 4", 0.5),
        ("date_add(DATE '1969-12-29', int(id))", timedelta(days=2)),
        ("timestamp_micros(id - 3)", 2 * TICK),
    ],
)
def test_forward_asof_join_supports_numeric_and_temporal_types(spark, time, tolerance):
    left = spark.range(8).selectExpr("id", "'a' AS key", f"{time} AS time")
    right = left.filter("id IN (0, 5)")
    joined = asof_join(left, right, ["key"], "time", "id", tolerance, forward=True)
    matched_ids = [row.match and row.match.id for row in sorted(joined.collect())]
    assert matched_ids == [0, None, None, 5, 5, 5, None, None]


def test_asof_join_spreads_hot_key_across_partitions_with_identical_times(spark):
    left = spark.range(60_000).selectExpr("id", "'hot' AS key", "7 AS time")
    right = spark.range(60_000).selectExpr("id", "'hot' AS key", "5 AS time")
    joined = asof_join(left, right, ["key"], "time", "id")
    partition_counts = (
        joined.groupBy(spark_partition_id(), "match.id").count().collect()
    )
    assert {row.id for row in partition_counts} == {0} and len(partition_counts) > 1
    assert max(row["count"] for row in partition_counts) < 0.75 * 60_000
    assert len(re.findall("Exchange hashpartitioning", get_physical_plan(joined))) <= 3


def test_promo_prices_asof_matches_worked_example(spark, tmp_path):
    noon = datetime(2024, 3, 1, 12)
    prices = [
        (9, 4.0, noon),
        (3, 2.0, noon),
        (1, math.nan, noon),
        (2, 0.0, noon + TICK),
    ]
    sales = [
        (row_no, "a", None, None, price, None, timestamp)
        for row_no, price, timestamp in prices
    ]
    expiry = noon + timedelta(days=91)
    announcements = [
        (10.0, noon),
        (25.0, noon + 2 * TICK),
        (101.0, expiry),
        (0.0, expiry + TICK),
    ]
    promos = [("a", 202410, 1, *row) for row in announcements] + [
        (None, None, 1, 5.0, expiry)
    ]
    folder = write_tables(
        tmp_path, weekly_sales=sales, weekly_promos=add_row_ids(promos)
    )
    # The 91-day window crosses a DST transition in this time zone, which must not affect results.
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    actual = [
        row[3:] for row in sorted(planning.promo_prices_asof(session, folder).collect())
    ]
    no_match = (None,) * 4
    assert actual == [
        no_match,
        (3, noon, 2.0, 1.5),
        (3, noon, 2.0, None),
        no_match,
        no_match,
    ]
    assert (
        planning.promo_prices_asof(session, folder, 92)
        .filter("price_row_no = 3")
        .count()
        == 3
    )


def test_correction_delays_match_worked_example(spark, tmp_path):
    def day(day_number):
        return datetime(2024, 3, day_number)

    loads = [
        ("a", 10.0, day(1)),
        ("a", 12.0, day(6)),
        ("a", 9.0, day(21)),
        ("b", 1.0, day(1)),
    ]
    sales = add_row_ids(
        (sku, 202409, units, None, None, timestamp) for sku, units, timestamp in loads
    )
    changes = [(1, 99.0, False, day(5) - TICK), *[(2, 14.0, None, day(5) - TICK)] * 2]
    changes = [
        (change_id, "a", 202409, *row)
        for change_id, *row in [*changes, (3, 0.0, True, day(20))]
    ]
    folder = write_tables(tmp_path, weekly_sales=sales, sales_restatements=changes)
    actual = quality.correction_delays(spark, folder).collect()
    assert actual == [(202409, 4, 2, 1, 8.5, 14, 14, 4.0)]
