"""Sessionization of events by inactivity gap, using aggregates that late events can be merged into.

Time is split into buckets no longer than the gap, so all events in a bucket belong to one session.
A key then has at most one row per bucket, regardless of its event count.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, floor, lit


def time_bucket(timestamp: Column, bucket_size: timedelta) -> Column:
    """Return the index of the bucket containing a timestamp_ntz, independent of time zone."""
    if bucket_size < timedelta(seconds=1) or bucket_size.microseconds:
        raise ValueError(f"expected one or more whole seconds, not {bucket_size}")
    elapsed = timestamp - expr("TIMESTAMP_NTZ '0001-01-01'")
    seconds = floor(elapsed.cast("interval second").cast("decimal(20, 6)")).cast("long")
    return floor(seconds / bucket_size.total_seconds())


def events_to_spans(events: DataFrame, time_col: str) -> DataFrame:
    """Convert each event to a zero-length span (started_at, ended_at)."""
    return events.withColumns({"started_at": col(time_col), "ended_at": col(time_col)})


def span_bounds_aggregates() -> list[Column]:
    """Return aggregates for a group's earliest started_at and latest ended_at."""
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]


def merge_spans(
    spans: DataFrame,
    key_cols: Sequence[str],
    max_gap: timedelta,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's spans that overlap or are at most `max_gap` apart, summing `sum_cols`.

    The result is also a table of spans, so it can be merged with later ones.
    """
    aggregates = [
        *span_bounds_aggregates(),
        *(F.sum(name).alias(name) for name in sum_cols),
    ]
    buckets = spans.groupBy(
        *key_cols, time_bucket(col("started_at"), max_gap).alias("slot")
    ).agg(*aggregates)
    window = Window.partitionBy(*key_cols).orderBy("slot")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn("opens", col("started_at") - prev_max_end > lit(max_gap))
        .withColumn("run", count_if("opens").over(window))
        .groupBy(*key_cols, "run")
        .agg(*aggregates)
        .drop("run")
    )
