"""Connected components by randomised contraction (Bögeholz et al., 2020), using Spark joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from demandkit.sources.folders import Scratch


def connected_components(
    nodes: DataFrame, edges: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add a `label` column identifying the component of each `node`, given `edges` (one, other).

    Each iteration relabels every node with the lowest-hashing id among itself and its neighbours.
    The number of remaining edges shrinks by a constant fraction, even on a path graph.
    """
    labelled = nodes.withColumn("label", col("node"))
    iteration = 0
    while True:
        endpoints = (
            least("one", "other").alias("one"),
            greatest("one", "other").alias("other"),
        )
        edges = scratch.write(
            edges.filter("one != other").select(*endpoints).distinct()
        )
        if not edges.count():
            return labelled
        # A star graph needs two iterations with the same seed to contract to a single node.
        label_mapping = scratch.write(_min_hash_neighbours(edges, seed=iteration // 2))
        edges = _relabel(_relabel(edges, "one", label_mapping), "other", label_mapping)
        labelled = _relabel(labelled, "label", label_mapping)
        iteration = iteration + 1


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return xxhash64(column, lit(seed))

    min_node = when(hash_node("one") < hash_node("other"), col("one")).otherwise(
        col("other")
    )
    candidates = edges.select(
        explode(array("one", "other")).alias("old"), min_node.alias("new")
    )
    return candidates.groupBy("old").agg(min_by("new", hash_node("new")).alias("new"))


def _relabel(df: DataFrame, column: str, label_mapping: DataFrame) -> DataFrame:
    joined = df.join(label_mapping.toDF(column, "new"), column, "left")
    return joined.withColumn(column, coalesce("new", column)).drop("new")
