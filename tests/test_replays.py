"""Test point-in-time forecasts, replenishment and reconciliation against loops and invariants."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd

from demandkit.plans import backtests, planning
from tests.awkward_tables import make_edge_case_tables
from tests.support import (
    assert_tables_equal,
    to_sorted_pandas,
    add_row_ids,
    get_sales_by_sku,
    run_reference_sql,
    write_tables,
)


def reference_ewma(values):
    return pd.Series(values, dtype=float).ewm(span=13).mean().clip(lower=0).to_numpy()


def test_point_in_time_forecasts_use_only_data_loaded_before_week_start(
    spark, awkward_dir
):
    tables = make_edge_case_tables()
    reports = defaultdict(list)
    restatements = defaultdict(list)
    for row_no, sku, week, sales, *_, loaded_at in tables["weekly_sales"]:
        reports[sku, week].append((row_no, loaded_at, sales))
    for change_id, sku, week, sales, withdrawn, changed_at, *_ in tables[
        "sales_restatements"
    ]:
        restatements[sku, week].append(
            (changed_at, change_id, 0 if withdrawn else sales)
        )

    def get_sales_as_of(key, as_of=datetime.max):
        versions = sorted((row for row in reports[key] if row[1] < as_of), reverse=True)
        versions += sorted(
            (row for row in restatements[key] if row[0] < as_of),
            key=lambda row: row[:2],
        )
        return (
            versions[-1][2]
            if versions and math.isfinite(versions[-1][2] or math.inf)
            else 0.0
        )

    expected = []
    for sku, weeks in (
        run_reference_sql("prepare_panel", awkward_dir).groupby("sku").iso_week
    ):
        keys = [(sku, week) for week in weeks]
        final_sales = np.array([get_sales_as_of(key) for key in keys])
        for t, (_, week) in list(enumerate(keys))[2:]:
            try:
                monday = datetime.fromisocalendar(*divmod(week, 100), 1)
            except ValueError:
                continue
            as_of_history = [get_sales_as_of(key, monday) for key in keys[: t - 1]]
            final_history = final_sales[: t - 1]
            forecasts = (
                reference_ewma(as_of_history)[-1],
                reference_ewma(final_history)[-1],
            )
            expected.append(
                (
                    sku,
                    week,
                    monday,
                    final_sales[t],
                    *forecasts,
                    (as_of_history != final_history).sum(),
                )
            )
    actual = to_sorted_pandas(backtests.point_in_time_backtest(spark, awkward_dir))
    assert actual.revised_weeks.max() > 0
    assert_tables_equal(
        actual, pd.DataFrame(expected, columns=actual.columns).astype(actual.dtypes)
    )


def test_updates_take_effect_on_first_monday_strictly_after_arrival(spark, tmp_path):
    monday = datetime(2020, 1, 13)
    load_times = [
        monday - timedelta(microseconds=1),
        monday + timedelta(weeks=1),
        *[monday] * 3,
    ]
    sales = [
        ("a", 202001 + k, 13.0, None, None, loaded_at)
        for k, loaded_at in enumerate(load_times)
    ]
    restatement = (1, "a", 202001, None, True, monday + timedelta(days=8))
    data_dir = write_tables(
        tmp_path, weekly_sales=add_row_ids(sales), sales_restatements=[restatement]
    )
    actual = to_sorted_pandas(backtests.point_in_time_backtest(spark, data_dir))
    assert list(actual.revised_weeks) == [1, 2, 0]
    np.testing.assert_allclose(
        actual.known_forecast, [13, 6, reference_ewma([0, 13, 13])[-1]]
    )


def test_replenishment_backtest_matches_weekly_simulation(spark, awkward_dir):
    expected = []
    for sku, sales in get_sales_by_sku(awkward_dir).items():
        cutoff, forecast = round(len(sales) * 70 / 100), 4 * reference_ewma(sales)
        if cutoff + 1 >= len(sales):
            continue
        shortfalls = [
            sales[t + 1 : t + 5].sum() - forecast[t] for t in range(cutoff - 3)
        ]
        safety_stock = max(np.quantile(shortfalls, 0.95), 0) if shortfalls else 0
        stock = forecast[cutoff] + safety_stock
        orders = [0] * 4
        lost_sales = []
        closing_stock = []
        for t in range(cutoff + 1, len(sales)):
            net_stock = stock + orders[-4] - max(sales[t], 0)
            stock = max(net_stock, 0)
            lost_sales.append(stock - net_stock)
            closing_stock.append(stock)
            orders.append(max(forecast[t] + safety_stock - stock - sum(orders[-3:]), 0))
        demand = sales[cutoff + 1 :].clip(0).sum()
        service_metrics = (
            sum(np.array(lost_sales) > 1e-6),
            np.mean(closing_stock),
            1 - sum(lost_sales) / (demand or np.nan),
        )
        expected.append(
            (
                sku,
                len(lost_sales),
                safety_stock,
                demand,
                sum(lost_sales),
                sum(orders),
                *service_metrics,
            )
        )
    actual = to_sorted_pandas(backtests.replenishment_backtest(spark, awkward_dir))
    assert actual.lost_sales.max() > 0
    assert_tables_equal(
        actual, pd.DataFrame(expected, columns=actual.columns), tolerance=1e-6
    )


def test_reconciled_forecasts_are_coherent_and_optimal(spark, tmp_path):
    rng = random.Random(0)
    start = datetime(2020, 1, 6)
    # Most products stop selling early, so their base forecasts far exceed the group forecasts.
    line_items = [
        (key, start + timedelta(weeks=week), rng.random() * (key + 1))
        for key in range(40)
        for week in range(key % 7, 30 if key % 4 == 0 else 12)
    ]
    parts = [
        (key, rng.choice(["x", "X", None]), rng.choice("abc")) for key in range(3, 45)
    ]
    data_dir = write_tables(
        tmp_path, lineitem=add_row_ids([*line_items, (99, start, -1.0)]), part=parts
    )
    rows = planning.reconcile_hierarchy_forecasts(spark, data_dir).collect()
    products = {int(row.member): row for row in rows if row.level == "product"}
    assert set(products) == set(range(40)) and len(rows) == 40 + 3 + 4 + 1

    groups_by_product = {
        key: {"brand": brand, "type": part_type} for key, brand, part_type in parts
    }
    gradients = {
        key: row.reconciled - row.base_forecast for key, row in products.items()
    }
    for group in (row for row in rows if row.level != "product"):
        keys = [
            key
            for key in products
            if groups_by_product.get(key, {}).get(group.level) == group.member
        ]
        weekly_totals = np.zeros(30)
        for key, day, quantity in line_items:
            weekly_totals[(day - start).days // 7] += quantity * (key in keys)
        reconciled_total = sum(products[key].reconciled for key in keys)
        base_forecast = reference_ewma(np.trim_zeros(weekly_totals, "f"))[-1]
        np.testing.assert_allclose(
            group[2:], [len(keys), base_forecast, reconciled_total]
        )
        for key in keys:
            gradients[key] += (
                group.reconciled - group.base_forecast
            ) / group.n_products
    zero_forecast_keys = {key for key, row in products.items() if row.reconciled == 0}
    assert zero_forecast_keys and all(row.reconciled >= 0 for row in rows)
    assert all(
        gradient > -1e-8 and (key in zero_forecast_keys or gradient < 1e-8)
        for key, gradient in gradients.items()
    )
