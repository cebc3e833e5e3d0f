"""Skew-tolerant window functions for groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    inline,
    lead,
    lit,
    min_by,
    spark_partition_id,
    struct,
    zeroifnull,
)

from demandkit.session import task_count
from demandkit.sources.folders import materialize


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    running: str | None = None,
    following: str | None = None,
) -> DataFrame:
    """Add window columns per group of non-null `keys`, or over all rows if there are no keys.

    `order_by` must order each group's rows uniquely. Adds `position`, the 1-based row number. With
    `running` it adds running_total, that column's cumulative sum, and with `following` it adds
    next_value, that column's value in the next row.

    A plain window sends a whole group to one task, so it is used only if no group exceeds the
    average rows per task. Otherwise the rows are range-partitioned into even blocks, each block is
    scanned independently, and the results are corrected for groups that cross a block boundary.
    """
    df = materialize(df)
    n_blocks = task_count(df)
    increments = {"position": lit(1)} | (
        {"running_total": col(running)} if running else {}
    )
    # Wrap in a struct to distinguish a null value in the next row from there being no next row.
    value_struct = struct(col(following or order_by[0]).alias("value"))

    def with_window_columns(
        source: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        running_window = window.rowsBetween(Window.unboundedPreceding, 0)
        totals = {
            name: F.sum(increment).over(running_window)
            for name, increment in increments.items()
        }
        return source.withColumns(
            totals | {"next_row": lead(value_struct).over(window)}
        )

    if keys and _largest_group_share(df, keys) <= 1 / n_blocks:
        scanned = with_window_columns(df, keys)
    else:
        # Range boundaries come from a random sample, so materialize the blocks before using them.
        partitioned = df.repartitionByRange(n_blocks, *keys, *order_by)
        blocks = materialize(partitioned.withColumn("block", spark_partition_id()))
        boundaries = _compute_block_boundaries(
            blocks, keys, min_by(value_struct, struct(*order_by)), increments
        )
        scanned = (
            with_window_columns(
                blocks.repartitionById(n_blocks, "block"), [*keys, "block"]
            )
            .join(broadcast(boundaries), [*keys, "block"], "left")
            .withColumns(
                {name: col(name) + zeroifnull(f"carried_{name}") for name in increments}
            )
            .withColumn("next_row", coalesce("next_row", "next_head"))
        )
    lead_exprs = ["next_row.value AS next_value"] if following else []
    return scanned.selectExpr(*df.columns, *increments, *lead_exprs)


def _largest_group_share(df: DataFrame, keys: Sequence[str]) -> float:
    return (
        df.groupBy(*keys).count().selectExpr("max(count) / sum(count)").first()[0] or 0
    )


def _compute_block_boundaries(
    blocks: DataFrame,
    keys: Sequence[str],
    first_value: Column,
    increments: dict[str, Column],
) -> DataFrame:
    """Return a group's totals from preceding blocks and its `first_value` in the next block.

    Only a block's first and last group can cross a boundary, so each block yields at most two rows.
    """
    group_key = struct("block", *keys)
    edge_groups = blocks.groupBy("block").agg(
        array(F.min(group_key), F.max(group_key)).alias("edges")
    )
    block_window = Window.partitionBy(*keys).orderBy("block")
    preceding_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        blocks.join(
            broadcast(edge_groups.select(inline("edges"))),
            [*keys, "block"],
            "left_semi",
        )
        .groupBy(*keys, "block")
        .agg(
            first_value.alias("head"),
            *(F.sum(increment).alias(name) for name, increment in increments.items()),
        )
        .select(
            *keys,
            "block",
            lead("head").over(block_window).alias("next_head"),
            *(
                F.sum(name).over(preceding_blocks).alias(f"carried_{name}")
                for name in increments
            ),
        )
    )
