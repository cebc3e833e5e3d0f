"""Helpers for SparkSession creation, partition sizing and running actions concurrently."""

import math
import re
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Capturing the call site of every column expression and recompiling the same generated code for
# each job would take longer than the small jobs themselves.
_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
TASK_BYTES_SETTING = "spark.demandkit.bytesPerTask"
DEFAULT_TASK_BYTES = 32 << 20
_UNKNOWN_SIZE = 2**63 - 1
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
# A row takes 10-20x as much space in a hash table as in a Parquet file.
_SPLITS_PER_TASK = 4


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("demandkit").config(
        map=_DEFAULT_SPARK_CONF | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in one process."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def task_count(source: DataFrame | SparkSession) -> int:
    """Return the number of tasks for a stage whose cost AQE can't infer from its input size.

    Gap filling, parsing and model fitting are CPU-intensive, so coalescing their small input
    partitions would leave most cores idle. They use the session's shuffle partition count instead,
    with at least one task per core. Local mode uses one task per core, because smaller tasks
    would only add overhead.

    Given a DataFrame, return the smallest multiple of that count that keeps the input bytes per
    task within `TASK_BYTES_SETTING`.
    """
    spark = source.sparkSession if isinstance(source, DataFrame) else source
    parallelism = spark.sparkContext.defaultParallelism
    if not is_local(spark):
        parallelism = max(
            parallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
    input_tasks = estimate_input_tasks(source) if isinstance(source, DataFrame) else 0
    return parallelism * max(1, math.ceil(input_tasks / parallelism))


def size_tasks_for(rows: DataFrame) -> AbstractContextManager:
    """Return a context manager in which scans and aggregations use `task_count(rows)` tasks.

    This bounds the hash table size of a high-cardinality aggregation. Unlike `repartition`, it
    allows partial aggregation of a hot key before the shuffle.
    """
    num_partitions = str(task_count(rows))
    settings = {
        "spark.sql.files.minPartitionNum": num_partitions,
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return settings_applied(rows.sparkSession, settings)


def in_small_splits(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Load a table with `read`, capping the input split size regardless of the table's size.

    Like `size_tasks_for`, this bounds the hash table size of a partial aggregation, but for a
    DataFrame that the caller evaluates later. A scan uses the config of the session that created
    it, so a large table is read in a separate session, leaving the caller's config unchanged.
    """
    df = read(spark)
    split_bytes = math.ceil(_get_bytes_per_task(spark) / _SPLITS_PER_TASK)
    if _estimate_input_bytes(df) <= split_bytes * spark.sparkContext.defaultParallelism:
        return df
    read_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - read_session.conf.getAll.items():
        read_session.conf.set(name, value)
    read_session.conf.set(_SPLIT_SETTING, split_bytes)
    # A union inherits the session of its left side, which the optimizer prunes if it is empty.
    return df.filter("false").union(read(read_session))


def estimate_input_tasks(rows: DataFrame) -> int:
    """Estimate the tasks needed to read the input files of `rows`, at `TASK_BYTES_SETTING` each."""
    return math.ceil(
        _estimate_input_bytes(rows) / _get_bytes_per_task(rows.sparkSession)
    )


def _get_bytes_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_BYTES_SETTING, None) or DEFAULT_TASK_BYTES)


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Sum the sizes of a plan's source tables. Tables of equal size are assumed to be the same."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    nodes = (leaves.apply(i) for i in range(leaves.size()))
    relations = (node for node in nodes if node.nodeName() == "LogicalRelation")
    return sum({node.relation().sizeInBytes() for node in relations} - {_UNKNOWN_SIZE})


def prepare_for_skew_join(aggregate_df: DataFrame) -> DataFrame:
    """Rebalance a per-key aggregate before joining it back to potentially skewed rows.

    AQE only splits a skewed partition if both sides of the join come directly from a shuffle.
    """
    return aggregate_df.hint("rebalance")


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently to improve cluster utilization.

    Waits for all of them, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` for the duration of the context, preserving its partitioning.

    Lineage is retained, so partitions on a lost executor can be recomputed.
    """
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def settings_applied(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    to_restore = {
        name: value for name, value in previous.items() if value != settings[name]
    }
    try:
        for name in to_restore:
            spark.conf.set(name, settings[name])
        yield
    finally:
        for name, value in to_restore.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
