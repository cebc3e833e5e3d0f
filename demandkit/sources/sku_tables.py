"""Catalog tables bucketed by SKU, so downstream jobs read each series from a single partition.

A table's files are the output of a `Run` with the same job name. Overwriting a table writes a new
run and then updates the table location, so no files are deleted and readers keep the version they
opened. If the table is missing from a session's catalog (e.g. without a metastore), it is
registered again from the current run.
"""

import math
import re
import threading
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, inline, sort_array, struct
from pyspark.sql.types import StructType

from demandkit.sources.folders import qualify_path
from demandkit.sources.runs import Run

SKUS_PER_BUCKET = 4096
# The largest power of two within Spark's default bucket limit.
MAX_BUCKETS = 1 << 16
_ROWS_PER_PAGE = 5000
_CATALOG_LOCK = threading.RLock()


class SkuTable(NamedTuple):
    """A snapshot of a bucketed catalog table. Grouping `rows` by SKU needs no shuffle."""

    name: str
    rows: DataFrame
    buckets: int

    def series(self, sku: str) -> DataFrame:
        """Return one SKU's rows sorted by week, reading only a few Parquet pages of one bucket."""
        # Spark only prunes buckets when the plan benefits from bucketing, e.g. for a groupBy.
        weeks = sort_array(collect_list(struct("iso_week", struct("*").alias("row"))))
        sku_df = (
            self.rows.filter(col("sku") == sku).groupBy("sku").agg(weeks.alias("weeks"))
        )
        return sku_df.select(inline("weeks.row"))


def choose_bucket_count(n_skus: int) -> int:
    """Return a power-of-two bucket count that depends only on the number of SKUs.

    The count initially grows with the square root of `n_skus`, to balance file count and size.
    """
    target_buckets = max(math.sqrt(n_skus) / 2, n_skus / SKUS_PER_BUCKET, 2)
    return min(1 << math.ceil(math.log2(target_buckets)), MAX_BUCKETS)


def store_table(
    df: DataFrame, name: str, buckets: int, output_dir: str | None = None
) -> SkuTable:
    """Overwrite the table `name` with `df`, bucketed by SKU and sorted by SKU and week.

    Input already hash-partitioned by SKU into `buckets` partitions produces one file per bucket.
    """
    spark = df.sparkSession
    _validate_table_name(spark, name)
    run = Run.start(spark, output_dir, name, buckets)
    staging_table = f"{name}_{run.name.replace('-', '_')}"
    writer = df.write.bucketBy(buckets, "sku").sortBy("sku", "iso_week")
    writer = writer.option("parquet.page.row.count.limit", _ROWS_PER_PAGE)
    try:
        writer.saveAsTable(staging_table, "parquet", path=run.reserve("rows", df))
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {staging_table}")
    with _CATALOG_LOCK:
        run.publish()
        return _register_table(run, name)


def open_table(
    spark: SparkSession, name: str, output_dir: str | None = None
) -> SkuTable:
    """Open the latest version of a table written by `store_table` in any session.

    `output_dir` is only needed if the table is not in the catalog.
    """
    with _CATALOG_LOCK:
        _validate_table_name(spark, name)
        if output_dir is None and spark.catalog.tableExists(name):
            output_dir = _describe_table(spark, name)["Location"].rpartition(
                f"/{name}/run-"
            )[0]
        return _register_table(Run.latest(spark, output_dir, name), name)


def _register_table(run: Run, name: str) -> SkuTable:
    """Point the catalog table at the run. Atomic unless the schema or bucket count changed."""
    spark = run.spark
    schema = StructType.fromJson(run.tables["rows"]["schema"]).toNullable()
    path = re.sub(r"['\\]", r"\\\g<0>", qualify_path(spark, run.path("rows")))
    if (
        spark.catalog.tableExists(name)
        and _describe_table(spark, name).get("Num Buckets") == str(run.buckets)
        and spark.table(name).schema == schema
    ):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(
            f"""CREATE TABLE {name} ({schema.toDDL()}) USING parquet LOCATION '{path}'
                CLUSTERED BY (sku) SORTED BY (sku, iso_week) INTO {run.buckets} BUCKETS"""
        )
    return SkuTable(name, spark.table(name), run.buckets)


def _validate_table_name(spark: SparkSession, name: str) -> None:
    if not re.fullmatch(r"\w+(\.\w+)?", name, re.ASCII):
        raise ValueError(
            f"{name!r} should be a table's name, such as panel or sales.panel"
        )
    # Dropping a managed table would delete its files.
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType != "EXTERNAL"
    ):
        raise ValueError(
            f"{name} is taken by a view or a managed table; choose another name"
        )


def _describe_table(spark: SparkSession, name: str) -> dict[str, str]:
    return {row[0]: row[1] for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()}
