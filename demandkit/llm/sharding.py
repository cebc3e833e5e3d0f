"""Shard assignment over a weighted hierarchy of regions and racks, using only built-in functions.

At each level, every child gets an exponential draw from the key's hash, divided by its weight, and
the smallest draw is selected (CRUSH; Weil et al., 2006). A child is thus chosen in proportion to
its weight, and changing one child's weight never moves a row between two of its siblings.

Weights are planned capacity. If a key maps to an out-of-service shard, that region adds a new draw
to its running total, and placement is retried in the region with the smallest total. Regions draw
independently, so when a shard enters service, even in a new region, rows move only to that shard.
"""

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    coalesce,
    col,
    explode,
    floor,
    from_json,
    isnull,
    lit,
    row_number,
    sequence,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from demandkit.llm.columns import hash_exponential, let, pack_columns, unpack_columns
from demandkit.session import task_count
from demandkit.sources.folders import materialize

_HIERARCHY_LEVELS = ("region", "rack", "number")
# Placement is retried until the probability that every attempt misses is below 2**-_MISS_BITS.
_MISS_BITS = 80
_DESCENT_STATE_SCHEMA = (
    "struct<shard: int, entries: array<struct<total: double, at: int, attempt: int>>>"
)


@dataclass(frozen=True)
class Shard:
    """A leaf of the hierarchy. A rack's or region's weight is the sum over its planned shards."""

    number: int
    region: int
    rack: int
    weight: float = 1.0
    in_service: bool = True


def build_uniform_layout(
    n_shards: int, regions: int = 3, racks_per_region: int = 4, shards_per_rack: int = 4
) -> list[Shard]:
    """Build a balanced layout with the first `n_shards` shards in service.

    Shards are assigned round-robin across regions and racks. Whenever the layout is full, it grows
    by another `regions` regions.
    """
    if min(n_shards, regions, racks_per_region, shards_per_rack) < 1:
        raise ValueError("a tree needs at least one region, rack and shard")
    capacity = regions * racks_per_region * shards_per_rack
    layout = []
    for i in range(capacity * math.ceil(n_shards / capacity)):
        region = i // capacity * regions + i % regions
        rack = i // regions % racks_per_region
        layout.append(Shard(i, region, rack, in_service=i < n_shards))
    return layout


def shard_for_key(key: Column, layout: Sequence[Shard], seed: int = 0) -> Column:
    """Return the shard number for `key`. Null is treated like any other key."""
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("shard numbers must be unique")
    if not all(0 < shard.weight < math.inf for shard in layout):
        raise ValueError(
            "weights must be positive; take a shard out of service to empty it"
        )
    active_shards = [shard for shard in layout if shard.in_service]
    if not active_shards:
        raise ValueError("at least one shard must be in service")
    miss_rate = 1 - sum(shard.weight for shard in active_shards) / sum(
        shard.weight for shard in layout
    )
    max_attempts = math.ceil(_MISS_BITS / -math.log2(miss_rate)) if miss_rate > 0 else 1
    regions = from_json(
        lit(json.dumps(_build_subtrees(layout, _HIERARCHY_LEVELS))),
        _tree_schema(_HIERARCHY_LEVELS),
    )

    def weighted_draw(node: Column, attempt: Column) -> Column:
        return hash_exponential(lit(seed), key, attempt, node.path) / node.weight

    def make_entry(total: Column, idx: Column, attempt: Column) -> Column:
        return struct(total.alias("total"), idx.alias("at"), attempt.alias("attempt"))

    def score_nodes(nodes: Column, attempt: Column) -> Column:
        return transform(
            nodes,
            lambda node, idx: make_entry(weighted_draw(node, attempt), idx, attempt),
        )

    def descend(entries: Column, best: Column) -> Column:
        def select_node(nodes: Column) -> Column:
            return nodes[array_min(score_nodes(nodes, best.attempt)).at]

        region = regions[best.at]
        next_attempt = best.attempt + 1
        leaf = let(let(region.children, select_node).children, select_node)
        retry_entry = make_entry(
            best.total + weighted_draw(region, next_attempt), best.at, next_attempt
        )
        entries = transform(
            entries,
            lambda entry: when(entry.at == best.at, retry_entry).otherwise(entry),
        )
        return struct(leaf.serving_number.alias("shard"), entries.alias("entries"))

    def try_placement(state: Column, _: Column) -> Column:
        next_state = let(
            array_min(state.entries), lambda best: descend(state.entries, best)
        )
        return when(isnull(state.shard), next_state).otherwise(state)

    initial_state = struct(lit(None), score_nodes(regions, lit(1))).cast(
        _DESCENT_STATE_SCHEMA
    )
    final_state = aggregate(
        sequence(lit(1), lit(max_attempts)), initial_state, try_placement
    )
    return coalesce(
        final_state.shard, lit(min(shard.number for shard in active_shards))
    )


def assign_shards(
    df: DataFrame,
    layout: Sequence[Shard],
    key: str = "doc_id",
    tie_break: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Add `shard` and `slot` columns, where `slot` is a contiguous 0-based index within the shard.

    The shard depends only on the key and the layout, so rows with equal or null keys are
    co-located. Slots are ordered by a hash of the key and the `tie_break` columns, which gives each
    shard a deterministic pseudo-random order. Rows that tie on all of these get adjacent slots.
    Other columns may hold any values, and existing `shard` or `slot` columns are replaced.

    No task sorts a whole shard: hash ranges are numbered separately and offset by cumulative count.
    """
    range_bits = task_count(df).bit_length()
    identity = struct(key, *tie_break)
    sort_hash = xxhash64(lit(seed), identity)
    sharded = pack_columns(
        df,
        shard=explode(array(shard_for_key(col(key), layout, seed))),
        hash_range=shiftright(sort_hash, 64 - range_bits),
        draw=sort_hash,
        identity=identity,
    )
    range_cols = ["shard", "hash_range"]
    running_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy("hash_range")
    )
    counts = sharded.groupBy(*range_cols).count()
    offsets = materialize(
        counts.select(*range_cols, (running_count - col("count")).alias("offset"))
    )
    row_in_range = row_number().over(
        Window.partitionBy(*range_cols).orderBy("draw", "identity")
    )
    numbered = sharded.join(offsets, range_cols).withColumn(
        "slot", col("offset") + row_in_range - 1
    )
    return unpack_columns(numbered, "shard", "slot")


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of `assign_shards` to a new directory as shard=<n>/part=<k>, in slot order.

    An existing `part` column is preserved, and the partition column is then named `part_`.
    """
    part_col = "part"
    while part_col in map(str.lower, sharded_df.columns):
        part_col += "_"
    with_part = sharded_df.withColumn(part_col, floor(col("slot") / rows_per_file))
    ordered = with_part.repartition("shard", part_col).sortWithinPartitions(
        "shard", part_col, "slot"
    )
    ordered.write.partitionBy("shard", part_col).parquet(path)


def _build_subtrees(
    shards: Sequence[Shard], levels: Sequence[str], parent_path: str = ""
) -> list[dict]:
    groups = defaultdict(list)
    for shard in shards:
        groups[f"{parent_path}/{getattr(shard, levels[0])}"].append(shard)
    return [
        {"path": path, "weight": sum(shard.weight for shard in members)}
        | (
            {"children": _build_subtrees(members, levels[1:], path)}
            if levels[1:]
            else {
                "serving_number": members[0].number if members[0].in_service else None
            }
        )
        for path, members in sorted(groups.items())
    ]


def _tree_schema(levels: Sequence[str]) -> str:
    last_field = (
        f"children: {_tree_schema(levels[1:])}" if levels[1:] else "serving_number: int"
    )
    return f"array<struct<path: string, weight: double, {last_field}>>"
