"""Clustering of SKUs by their yearly sales profile."""

import json

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, max_by, when

from demandkit.functions.numbers import TOLERANCE
from demandkit.sources.folders import materialize

WEEKS_PER_YEAR = 52


def with_normalized_shape(df: DataFrame, array_col: str) -> DataFrame:
    """Add `shape`: `array_col` mean-centered and L2-normalized. Constant arrays are dropped.

    Values are first divided by their maximum absolute value to avoid overflow. Shapes are rounded
    to 9 decimals, so that proportional series get identical shapes.
    """
    normalization_steps = (
        "0D, (peak, x) -> greatest(peak, abs(x)), peak -> transform(shape, x -> x / peak)",
        "0D, (total, x) -> total + x, total -> transform(shape, x -> x - total / size(shape))",
        "0D, (sum, x) -> sum + x * x, sum -> transform(shape, x -> x / sqrt(sum))",
    )
    value_range = f"array_max({array_col}) - array_min({array_col})"
    df = df.filter(
        f"{value_range} > {TOLERANCE} AND array_max({array_col}) < double('infinity')"
    )
    df = df.withColumn("shape", col(array_col))
    for step in normalization_steps:
        df = df.withColumn("shape", expr(f"aggregate(shape, {step})"))
    return df.withColumn(
        "shape", expr("transform(shape, x -> rint(x * 1e9) / 1e9 + 0)")
    )


def yearly_profiles(panel: DataFrame) -> DataFrame:
    """Return (sku, peak_week, shape) of mean sales by week of year, for SKUs with all 52 weeks."""
    weekly_means = (
        panel.selectExpr(
            "sku", "pmod(iso_week, 100) AS week", "greatest(sales, 0) AS sales"
        )
        .filter(f"week BETWEEN 1 AND {WEEKS_PER_YEAR}")
        .groupBy("sku", "week")
        .agg(avg("sales").alias("sales"))
        .groupBy("sku")
        .agg(
            expr("sort_array(collect_list(struct(week, sales))).sales AS means"),
            F.max("sales").alias("peak"),
        )
        .filter(f"size(means) = {WEEKS_PER_YEAR}")
    )
    peak_week = (
        f"int(array_position(transform(means, x -> x >= peak - {TOLERANCE}), true))"
    )
    return with_normalized_shape(weekly_means, "means").selectExpr(
        "sku", f"{peak_week} AS peak_week", "shape"
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 8, seed: int = 0
) -> DataFrame:
    """Cluster `yearly_profiles` with k-means, returning cluster_no and the distance to the centroid.

    No cluster is empty. There are fewer than `n_clusters` only if there are fewer distinct shapes.
    """
    profiles = materialize(profiles)
    k = profiles.select("shape").distinct().limit(n_clusters).count()
    assignments = profiles.withColumn("cluster_no", lit(0))
    if k > 1:
        features_df = profiles.withColumn("features", array_to_vector(col("shape")))
        kmeans = KMeans(
            predictionCol="cluster_no", k=k, seed=seed, maxIter=300, tol=2e-3
        )
        assignments = kmeans.fit(features_df).transform(features_df)
    return fill_empty_clusters(assignments, k).select(
        "sku", "peak_week", "cluster_no", "distance"
    )


def fill_empty_clusters(assignments: DataFrame, n_clusters: int) -> DataFrame:
    """Renumber the clusters consecutively and add each shape's `distance` to its centroid.

    k-means can leave a cluster empty. While there are fewer than `n_clusters`, the shape farthest
    from its centroid is moved to a new cluster.
    """
    centroid_agg = expr(
        f"array({', '.join(f'avg(shape[{i}])' for i in range(WEEKS_PER_YEAR))})"
    )
    while True:
        centroids = dict(
            sorted(assignments.groupBy("cluster_no").agg(centroid_agg).collect())
        )
        cluster_ids_sql = f"from_json('{json.dumps(list(centroids))}', 'array<int>')"
        centroids_sql = f"from_json('{json.dumps(list(centroids.values()))}', 'array<array<double>>')"
        offsets_sql = f"zip_with(shape, get({centroids_sql}, cluster_no), (x, centre) -> x - centre)"
        assignments = assignments.withColumn(
            "cluster_no",
            expr(f"int(array_position({cluster_ids_sql}, cluster_no)) - 1"),
        ).withColumn(
            "distance",
            expr(f"sqrt(aggregate({offsets_sql}, 0D, (sum, x) -> sum + x * x))"),
        )
        if len(centroids) >= n_clusters:
            return assignments
        outlier = assignments.select(max_by("shape", "distance")).first()[0]
        new_cluster_no = when(col("shape") == lit(outlier), len(centroids))
        assignments = assignments.withColumn(
            "cluster_no", new_cluster_no.otherwise(col("cluster_no"))
        )
