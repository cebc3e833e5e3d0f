"""Test cross-SKU regression, clustering, similarity search and sketches against exact results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import rand

from demandkit.operators import assortment, neighbours, profiles
from demandkit.plans import planning
from tests.support import (
    assert_tables_equal,
    to_sorted_pandas,
    make_series_tables,
    run_reference_sql,
    write_tables,
)


def normalize_series(wide):
    centred = (
        wide[np.ptp(wide.values, axis=1) > 1e-9].sub(wide.mean(axis=1), axis=0).dropna()
    )
    return centred.div(np.linalg.norm(centred, axis=1), axis=0)


def assert_neighbour_quality(actual, wide, share):
    normalized = normalize_series(wide)
    correlations = normalized.values @ normalized.values.T
    top_k = min(5, len(normalized) - 1)
    sku_idx, neighbour_idx = (
        normalized.index.get_indexer(actual[column])
        for column in ("sku", "similar_sku")
    )
    assert actual.groupby("sku").similar_sku.nunique().to_dict() == dict.fromkeys(
        normalized.index, top_k
    )
    assert len(actual) == top_k * len(normalized) and (sku_idx != neighbour_idx).all()
    np.testing.assert_allclose(
        actual.correlation, correlations[sku_idx, neighbour_idx], atol=1e-7
    )
    ranked = actual.sort_values(
        ["sku", "correlation", "similar_sku"], ascending=[True, False, True]
    )
    assert list(ranked.place) == list(range(1, top_k + 1)) * len(normalized)
    top_k_thresholds = np.sort(correlations)[:, -top_k - 1]
    assert (actual.correlation >= top_k_thresholds[sku_idx] - 0.05).mean() >= share


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_weekly_demand_index_matches_least_squares_fit(spark, request, tables):
    folder = request.getfixturevalue(tables)
    panel = run_reference_sql("prepare_panel", folder)
    week_dummies = pd.get_dummies(panel.iso_week)
    design_matrix = (
        np.hstack([week_dummies, pd.get_dummies(panel.sku, drop_first=True)]) * 1.0
    )
    week_effects = np.linalg.lstsq(design_matrix, np.log1p(panel.sales.clip(lower=0)))[
        0
    ][: week_dummies.shape[1]]
    demand_index = np.exp(week_effects - week_effects.mean())
    expected = (
        panel.groupby("iso_week")
        .size()
        .reset_index(name="n_skus")
        .assign(week_index=demand_index)
    )
    assert_tables_equal(planning.market_week_index(spark, folder), expected)


def test_clusters_are_a_fixed_point_of_k_means(spark, larger_dir):
    panel = run_reference_sql("prepare_panel", larger_dir)
    panel = panel.assign(week=panel.iso_week % 100, sales=panel.sales.clip(lower=0))
    weekly_means = (
        panel.query("week <= 52").pivot_table("sales", "sku", "week").dropna()
    )
    normalized = normalize_series(weekly_means)
    actual = to_sorted_pandas(
        planning.seasonal_profile_clusters(spark, larger_dir)
    ).set_index("sku")
    assert list(actual.index) == list(normalized.index) and set(
        actual.cluster_no
    ) == set(range(8))
    assert list(actual.peak_week) == list(normalized.round(9).idxmax(axis=1))
    centroids = normalized.groupby(actual.cluster_no).mean().values
    distances = np.linalg.norm(normalized.values[:, None] - centroids, axis=2)
    assigned_distances = distances[range(len(actual)), actual.cluster_no]
    np.testing.assert_allclose(actual.distance, assigned_distances, atol=1e-7)
    assert (actual.distance <= distances.min(axis=1) + 0.01).mean() >= 0.99


def test_proportional_series_share_a_cluster_and_cap_the_cluster_count(spark, tmp_path):
    patterns = np.random.default_rng(0).uniform(1, 9, (3, 52))
    sales = {
        f"{k} x {scale}": patterns[k] * scale
        for k in range(3)
        for scale in (1, 0.3, 70)
    }
    sales |= {"flat": [2.0] * 52, "young": patterns[0][:40]}
    folder = write_tables(tmp_path, **make_series_tables(sales))
    actual = to_sorted_pandas(planning.seasonal_profile_clusters(spark, folder))
    assert sorted(map(tuple, actual.cluster_no.values.reshape(3, 3))) == [
        (k,) * 3 for k in range(3)
    ]
    assert actual.distance.max() < 1e-7


def test_empty_clusters_are_reseeded(spark):
    vectors = np.eye(52)[[0, 0, 0, 1, 1, 2]].tolist()
    assignments_df = spark.createDataFrame(
        [(5, v) for v in vectors], "cluster_no int, shape array<double>"
    )
    actual = to_sorted_pandas(
        profiles.fill_empty_clusters(assignments_df, 3).drop("shape")
    )
    assert (
        sorted(np.bincount(actual.cluster_no)) == [1, 2, 3]
        and actual.distance.max() == 0
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "larger_dir"])
def test_similar_skus_approximate_exact_nearest_neighbours(spark, request, tables):
    folder = request.getfixturevalue(tables)
    recent = run_reference_sql("prepare_panel", folder).query("n >= 52 and t >= n - 52")
    wide = recent.pivot(index="sku", columns="iso_week", values="sales")
    assert_neighbour_quality(
        to_sorted_pandas(planning.similar_demand_skus(spark, folder)), wide, share=0.95
    )


@pytest.mark.parametrize("n_skus, max_anchors", [(3, 100), (900, 1000), (900, 16)])
def test_neighbour_search_handles_noise_small_cells_and_duplicate_series(
    spark, monkeypatch, n_skus, max_anchors
):
    monkeypatch.setattr(neighbours, "MAX_ANCHORS", max_anchors)
    sales = np.random.default_rng(1).normal(size=(n_skus, 52))
    sales[: n_skus // 3] = sales[0]
    wide = pd.DataFrame(
        sales, index=pd.Index([f"{k:04d}" for k in range(n_skus)], name="sku")
    )
    panel = (
        wide.rename_axis(columns="t").stack().rename("sales").reset_index().assign(n=52)
    )
    actual = to_sorted_pandas(
        neighbours.find_similar_skus(spark.createDataFrame(panel), cell_size=100)
    )
    assert_neighbour_quality(actual, wide, share=0.92)


@pytest.mark.parametrize("max_passes", [0, 1])
def test_neighbour_search_falls_back_to_exact_search_after_max_passes(
    spark, max_passes
):
    noise_df = spark.range(52 * 300).selectExpr(
        "string(id DIV 52) AS sku",
        "id % 52 AS t",
        "52 AS n",
        "double(hash(id)) AS sales",
    )
    actual = to_sorted_pandas(
        neighbours.find_similar_skus(
            noise_df, slack=0, cell_size=30, max_passes=max_passes
        )
    )
    correlations = (
        to_sorted_pandas(noise_df)
        .pivot(index="t", columns="sku", values="sales")
        .corr()
    )
    nearest = (correlations[sku].drop(sku).nlargest(5).index for sku in correlations)
    assert list(actual.similar_sku) == [sku for top_skus in nearest for sku in top_skus]


def test_approx_quantiles_are_within_rank_error_bound(spark, larger_dir):
    panel = run_reference_sql("prepare_panel", larger_dir)
    groups = panel.groupby(["season", panel.promo_flag != 0]).sales
    actual = to_sorted_pandas(planning.approx_season_quantiles(spark, larger_dir))
    for row, (key, sales) in zip(actual.values, groups, strict=True):
        assert tuple(row[:5]) == (*key, len(sales), sales.min(), sales.max())
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.99), row[5:], strict=True):
            assert (sales < estimate).sum() <= (quantile + 0.003) * len(sales) + 1
            assert (sales <= estimate).sum() >= (quantile - 0.003) * len(sales) - 1


def test_active_sku_counts_are_exact_for_a_small_assortment(spark, awkward_dir):
    sales = run_reference_sql("valid_sales", awkward_dir)
    weeks = sorted(set(sales.iso_week))
    positive_sales = sales.query("sales > 0")
    actual = to_sorted_pandas(planning.approx_active_skus(spark, awkward_dir))
    assert list(actual.iso_week) == weeks
    for end, (week, n_rows, *counts) in enumerate(actual.values, 1):
        assert n_rows == (positive_sales.iso_week == week).sum()
        window_masks = (
            positive_sales.iso_week.isin(weeks[:end][-length:])
            for length in (1, 13, 52)
        )
        assert counts == [positive_sales.sku[mask].nunique() for mask in window_masks]


def test_active_sku_estimates_are_accurate_and_ignore_duplicates_and_row_order(spark):
    sales_df = spark.range(90_000).selectExpr(
        "string(id DIV 2) AS sku",
        "int(id DIV 30000) AS iso_week",
        "double(id < 60000) AS sales",
    )
    baseline = to_sorted_pandas(
        assortment.active_sku_counts(sales_df.coalesce(1), (1, 2))
    )
    np.testing.assert_allclose(baseline.skus_1, [15_000, 15_000, 0], rtol=0.04)
    np.testing.assert_allclose(baseline.skus_2, [15_000, 30_000, 15_000], rtol=0.04)
    with_duplicates = assortment.active_sku_counts(
        sales_df.union(sales_df).repartition(40, rand(0)), (1, 2)
    )
    assert_tables_equal(
        with_duplicates.drop("selling_rows"),
        baseline.drop(columns="selling_rows"),
        tolerance=0,
    )
