"""Approximate nearest-neighbour search for SKUs with highly correlated recent demand.

An all-pairs comparison doesn't scale to a large assortment. Instead, a sample of SKUs serves as
anchors, and each SKU is assigned to the cells of its nearest anchors and compared only within those
cells, whose size is bounded. Recall is estimated by an exact search on a fresh sample of SKUs. If
it is below target, the search is repeated with new anchors and more cells, keeping the best
neighbours so far. After a few unsuccessful passes, it falls back to an exact blockwise search.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, expr

from demandkit.functions.batches import to_list_array, arrow_batch_udf, chunk_slices
from demandkit.operators.profiles import with_normalized_shape
from demandkit.operators.series import pack_sales
from demandkit.session import prepare_for_skew_join, task_count
from demandkit.sources.folders import Scratch, materialize, empty_dataframe

# These limits bound driver and per-task memory, regardless of the number of SKUs.
MAX_ANCHORS = 16_384
CELL_SIZE = 2048
AUDITED_SKUS = 400

_PAIR_SCHEMA = "sku string, distance double, similar_sku string"
_NEIGHBOURS_SCHEMA = (
    "sku string, neighbours array<struct<distance double, similar_sku string>>"
)


def find_similar_skus(
    panel: DataFrame,
    top_k: int = 5,
    weeks: int = 52,
    slack: float = 0.05,
    recall: float = 0.96,
    cell_size: int = CELL_SIZE,
    max_passes: int = 6,
) -> DataFrame:
    """Find each SKU's `top_k` neighbours by correlation over the last `weeks` weeks.

    Returns (sku, place, similar_sku, correlation). Correlations are exact, but neighbour selection
    is approximate: at least a fraction `recall` of the audited rows are within `slack` of their
    SKU's true k-th highest correlation. Constant series and those shorter than `weeks` are
    excluded. If that recall isn't reached within `max_passes`, or `max_passes` is 0, the search is
    exact instead, at a cost quadratic in the number of SKUs.
    """
    if not (0 < recall <= 1 and slack >= 0):
        raise ValueError(
            "recall must lie above 0 and at most 1, and slack must not be negative"
        )
    recent_sales = pack_sales(panel.filter(f"n >= {weeks} AND t >= n - {weeks}"))
    with Scratch(panel.sparkSession, "neighbours") as scratch:
        shapes = scratch.write(
            with_normalized_shape(recent_sales, "sales").select("sku", "shape")
        )
        n_skus = shapes.count()
        top_k = min(top_k, n_skus - 1)
        neighbours, attempt, estimated_recall = (
            empty_dataframe(panel.sparkSession, _NEIGHBOURS_SCHEMA),
            0,
            0.0,
        )
        while top_k > 0 and estimated_recall < recall:
            if attempt == max_passes:
                neighbours = _merge_top_neighbours(
                    _assign_block_pairs(shapes, n_skus, cell_size),
                    neighbours.limit(0),
                    top_k,
                )
                break
            thresholds = scratch.write(
                _compute_exact_thresholds(shapes, n_skus, top_k, attempt)
            )
            neighbours = scratch.write(
                _refine_neighbours(
                    neighbours, shapes, n_skus, top_k, cell_size, attempt
                )
            )
            attempt, estimated_recall = attempt + 1, _estimate_recall(
                neighbours, thresholds, n_skus * top_k, slack
            )
        neighbours = materialize(neighbours)
    return neighbours.selectExpr(
        "sku", "posexplode(neighbours) AS (index, other)"
    ).selectExpr(
        "sku",
        "index + 1 AS place",
        "other.similar_sku",
        "-other.distance AS correlation",
    )


def _refine_neighbours(
    neighbours: DataFrame,
    shapes: DataFrame,
    n_skus: int,
    top_k: int,
    cell_size: int,
    attempt: int,
) -> DataFrame:
    """Run another search pass and keep each SKU's `top_k` of the existing and new neighbours."""
    n_probes = max(4, round(math.log2(n_skus) / 2.5)) * (attempt + 1)
    target_size = min(
        cell_size // 2, 4 * (attempt + 1) * math.isqrt(n_skus) + 4 * top_k
    )
    n_cells = math.ceil(n_skus * n_probes / target_size)
    anchors = _to_matrix(
        _sample_skus(shapes, n_skus, min(n_cells, MAX_ANCHORS), attempt)["shape"]
    )
    # Beyond MAX_ANCHORS cells, each random hyperplane splits every cell in two.
    n_planes = max(0, math.ceil(math.log2(n_cells / MAX_ANCHORS)))
    planes = np.random.default_rng(attempt).normal(size=(n_planes, anchors.shape[1]))
    cells = _cells("shape", anchors=anchors, planes=planes, n_probes=n_probes)
    members = shapes.withColumn("cell", explode(cells))

    # Salt oversized cells, which occur when many SKUs share a shape. Their members are all close
    # to each other, and each attempt uses a different salt.
    oversized_cells = members.groupBy("cell").count().filter(f"count > {cell_size}")
    salt = f"pmod(xxhash64(sku, cell, {attempt}), coalesce(ceil(count / {cell_size}), 1)) AS part"
    assignments = members.join(prepare_for_skew_join(oversized_cells), "cell", "left")
    return _merge_top_neighbours(
        assignments.selectExpr("sku", "shape", "cell", salt), neighbours, top_k
    )


def _assign_block_pairs(shapes: DataFrame, n_skus: int, cell_size: int) -> DataFrame:
    """Hash SKUs into blocks and form a group per pair of blocks, so all SKU pairs are compared."""
    n_blocks = max(2, math.ceil(2 * n_skus / cell_size))
    own_block = f"pmod(xxhash64(sku), {n_blocks})"
    other_block = f"explode(sequence(0, {n_blocks - 1}))"
    return (
        shapes.selectExpr("*", f"{own_block} AS own", f"{other_block} AS other")
        .filter("own != other")
        .selectExpr(
            "sku", "shape", "least(own, other) AS cell", "greatest(own, other) AS part"
        )
    )


def _merge_top_neighbours(
    assignments: DataFrame, neighbours: DataFrame, top_k: int
) -> DataFrame:
    """Return each SKU's `top_k` among its existing `neighbours` and its (cell, part) groups."""
    candidates = (
        assignments.repartition(task_count(assignments), "cell", "part")
        .groupBy("cell", "part")
        .applyInArrow(lambda cell: _find_nearest_in_cell(cell, top_k), _PAIR_SCHEMA)
    )
    ranked = "sort_array(collect_list(struct(distance, similar_sku)))"
    return (
        candidates.unionByName(neighbours.selectExpr("sku", "inline(neighbours)"))
        .repartition("sku")
        .groupBy("sku", "similar_sku")
        .agg(F.min("distance").alias("distance"))
        .groupBy("sku")
        .agg(expr(f"slice({ranked}, 1, {top_k}) AS neighbours"))
    )


def _compute_exact_thresholds(
    shapes: DataFrame, n_skus: int, top_k: int, attempt: int
) -> DataFrame:
    """Compute each audited SKU's exact k-th highest correlation in one pass, as column `bar`."""
    audit_sample = _sample_skus(shapes, n_skus, AUDITED_SKUS, seed=-1 - attempt)
    queries = _to_matrix(audit_sample["shape"])

    def top_correlations_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        best = np.empty((len(queries), 0))
        for batch in batches:
            best = np.hstack([best, queries @ _to_matrix(batch["shape"]).T])
            best = np.partition(best, -min(top_k + 1, best.shape[1]))[:, -top_k - 1 :]
        best_lists = to_list_array(best.ravel(), [best.shape[1]] * len(best))
        yield pa.record_batch(
            {"sku": audit_sample["sku"].combine_chunks(), "best": best_lists}
        )

    # A SKU's best match is itself, so its k-th neighbour has rank k + 1.
    return (
        shapes.select("shape")
        .mapInArrow(top_correlations_in_partition, "sku string, best array<double>")
        .selectExpr("sku", "explode(best) AS bar")
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY sku ORDER BY bar DESC) AS place"
        )
        .filter(f"place = {top_k + 1}")
    )


def _estimate_recall(
    neighbours: DataFrame, thresholds: DataFrame, n_rows: int, slack: float
) -> float:
    """Return the fraction of audited rows that reach their threshold, allowing for `slack`.

    Returns 0 if any SKU is missing a neighbour.
    """
    actual_rows, recall = (
        neighbours.join(broadcast(thresholds), "sku", "left")
        .selectExpr("bar", "inline(neighbours)")
        .selectExpr("count(*)", f"avg(int(-distance >= bar - {slack} - 1e-9))")
        .first()
    )
    return recall if actual_rows == n_rows else 0.0


def _sample_skus(shapes: DataFrame, n_skus: int, count: int, seed: int) -> pa.Table:
    """Sample up to `count` SKUs by a hash of the SKU code, so that reruns are deterministic."""
    hash_bucket = f"pmod(xxhash64(sku, {seed}), {n_skus})"
    candidates = shapes.filter(f"{hash_bucket} < {2 * count + 50}")
    return candidates.orderBy(expr(hash_bucket), "sku").limit(count).toArrow()


@arrow_batch_udf("array<bigint>")
def _cells(
    shapes: pa.Array, *, anchors: np.ndarray, planes: np.ndarray, n_probes: int
) -> pa.Array:
    """Return each shape's cell IDs: its nearest anchors, subdivided by hyperplanes through each."""
    count, results = min(n_probes, len(anchors)), []
    for chunk in chunk_slices(np.full(len(shapes), len(anchors)), 1_000_000):
        points = _to_matrix(shapes[chunk])
        similarity = points @ anchors.T
        nearest = similarity.argpartition(-count)[:, -count:]
        projections = (
            np.take_along_axis(similarity, nearest, axis=1)[..., None]
            * anchors[nearest]
        )
        residuals = points[:, None] - projections
        hash_codes = (residuals @ planes.T > 0) @ (1 << np.arange(len(planes)))
        results.append((nearest + hash_codes * len(anchors)).ravel())
    return to_list_array(np.concatenate(results), [count] * len(shapes))


def _find_nearest_in_cell(cell: pa.Table, top_k: int) -> pa.Table:
    """Return each SKU's `top_k` neighbours in the cell, with negated correlation as distance."""
    points = _to_matrix(cell["shape"])
    top_k = min(top_k, len(cell) - 1)
    distances = -points @ points.T
    np.fill_diagonal(distances, np.inf)
    sku_idx = np.arange(len(cell)).repeat(top_k)
    neighbour_idx = distances.argpartition(top_k)[:, :top_k].ravel()
    rounded = distances[sku_idx, neighbour_idx].round(9).clip(-1, 1)
    return pa.table(
        {
            "sku": cell["sku"].take(sku_idx),
            "distance": rounded,
            "similar_sku": cell["sku"].take(neighbour_idx),
        }
    )


def _to_matrix(shapes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(shapes).to_numpy().reshape(len(shapes), -1)
