"""Versioned batch job output: a set of tables that atomically replaces the previous set.

Each run writes to its own folder, `<output_dir>/<job>/run-<number>-<id>`. As its last step it
replaces `<output_dir>/<job>/CURRENT`, a JSON manifest with each table's relative path, format and
schema. Any tool can locate the tables through this manifest. Readers never see a partial run or a
mix of two runs, and an interrupted job can simply be rerun.

Earlier run folders are never modified or deleted; `Run.superseded` lists them for cleanup.
"""

import json
import posixpath
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from demandkit.session import settings_applied, task_count, estimate_input_tasks
from demandkit.sources import folders

BUCKETS_SETTING = "spark.demandkit.skuBuckets"
DEFAULT_BUCKETS = 8

# Spark's CSV defaults trim whitespace and read empty strings as null, which would alter SKU codes.
# An unquoted empty field is null regardless of nullValue, so set it to a value that never occurs.
_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}
_KEEP_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {"csv": _CSV_OPTIONS | _KEEP_WHITESPACE_OPTIONS}
_READ_OPTIONS = {
    "csv": _CSV_OPTIONS | {"multiLine": True, "nullValue": uuid.uuid4().hex}
}
# Each task keeps one file open per bucket and buffers one small row group per file in memory.
_UNSORTED_WRITE_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": str(2 * DEFAULT_BUCKETS),
    "parquet.block.size": str(16 << 20),
}


class Run:
    """A single run of a job. As a context manager, it is published unless the block raises."""

    def __init__(
        self, spark: SparkSession, job_folder: str, run: str, buckets: int, tables: dict
    ):
        self.spark = spark
        self.parent = job_folder
        self.name = run
        self.buckets, self.tables = buckets, tables
        self.folder = posixpath.join(job_folder, run)
        self.may_grow = False

    @classmethod
    def start(
        cls,
        spark: SparkSession,
        output_dir: str | None,
        job: str,
        buckets: int | None = None,
    ) -> "Run":
        """Start a new run. `output_dir` defaults to the library's shared folder.

        The number of SKU `buckets` falls back to `BUCKETS_SETTING`, then to the current run's.
        Only in that last case can a table's bucket count scale up with its input size.
        """
        job_folder = _get_job_folder(spark, output_dir, job)
        manifest = folders.read_json(spark, posixpath.join(job_folder, folders.CURRENT))
        manifest = manifest or {"run": "run-0", "buckets": DEFAULT_BUCKETS}
        name = (
            f"run-{int(manifest['run'].split('-')[1]) + 1:08d}-{uuid.uuid4().hex[:8]}"
        )
        configured_buckets = buckets or spark.conf.get(BUCKETS_SETTING, None)
        run = cls(
            spark, job_folder, name, int(configured_buckets or manifest["buckets"]), {}
        )
        run.may_grow = not configured_buckets
        return run

    @classmethod
    def latest(cls, spark: SparkSession, output_dir: str | None, job: str) -> "Run":
        """Return the job's most recently published run."""
        job_folder = _get_job_folder(spark, output_dir, job)
        manifest = folders.read_json(spark, posixpath.join(job_folder, folders.CURRENT))
        if not manifest:
            raise FileNotFoundError(
                f"{posixpath.dirname(job_folder)} holds no finished run of {job}"
            )
        return cls(spark, job_folder, **manifest)

    @classmethod
    def superseded(
        cls, spark: SparkSession, output_dir: str | None, job: str
    ) -> list[str]:
        """Return the folders of superseded runs, oldest first."""
        current = cls.latest(spark, output_dir, job)
        names = folders.list_completed_subfolders(spark, current.parent, "run-*")
        return [
            posixpath.join(current.parent, name)
            for name in names
            if name < current.name
        ]

    def __enter__(self) -> "Run":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_value is None:
            self.publish()

    def publish(self) -> None:
        """Atomically make this run the job's current output."""
        folders.write_success_marker(self.spark, self.folder)
        manifest = json.dumps(
            dict(run=self.name, buckets=self.buckets, tables=self.tables)
        )
        folders.write_text_atomic(
            self.spark, posixpath.join(self.parent, folders.CURRENT), manifest
        )

    def reserve(self, name: str, df: DataFrame) -> str:
        """Register a Parquet table with `df`'s schema and return the path for the caller to write."""
        self._record(name, name, df, "parquet")
        return self._at(name)

    def write(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Write a table and return a DataFrame that reads the written files."""
        df.write.save(
            self._at(name), file_format, **_WRITE_OPTIONS.get(file_format, {})
        )
        self._record(name, name, df, file_format)
        return self.read(name)

    def write_by_sku(
        self,
        name: str,
        df: DataFrame,
        sort_cols: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> DataFrame:
        """Like `write`, but partition by SKU hash bucket and sort each SKU's rows by `sort_cols`.

        Partitioning by SKU would create millions of files, so SKUs are bucketed with the panel's
        hash function. Rows derived from the panel therefore need no shuffle and produce few files.
        A table that outgrows the run's bucket count gets one bucket per task, which keeps lookup
        cost independent of table size.
        """
        buckets = self._buckets_for(df)
        if buckets != self.buckets:
            # Spark skips this shuffle if the data is already partitioned this way.
            df = df.repartition(buckets, "sku")
        bucketed_df = df.withColumn("sku_bucket", _bucket(col("sku"), buckets))
        sorted_df = bucketed_df.sortWithinPartitions("sku_bucket", "sku", *sort_cols)
        return self._write_buckets(name, sorted_df, buckets, file_format)

    def write_models(self, name: str, models: DataFrame) -> DataFrame:
        """Like `write_by_sku`, for data with one large row per SKU, partitioned like the panel.

        Each row is written directly to its bucket's file, since a shuffle or sort would write
        every model to disk an extra time.
        """
        buckets = self._buckets_for(models)
        bucketed_df = models.withColumn("sku_bucket", _bucket(col("sku"), buckets))
        with settings_applied(self.spark, _UNSORTED_WRITE_CONF):
            return self._write_buckets(name, bucketed_df, buckets, "parquet")

    def write_routed(
        self,
        name: str,
        df: DataFrame,
        route: Column,
        table_columns: dict[str, Sequence[str]],
    ) -> DataFrame:
        """Like `write`, but partition by `route` and register each partition as its own table.

        `table_columns` maps each of those table names to its columns. All are written in one pass.
        """
        df.withColumn("part", route).write.partitionBy("part").parquet(self._at(name))
        self._record(name, name, df, "parquet")
        for partition, columns in table_columns.items():
            self._record(
                partition, f"{name}/part={partition}", df.select(*columns), "parquet"
            )
        return self.read(name)

    def read(self, name: str, sku: str | None = None) -> DataFrame:
        """Read a table from this run, optionally filtered to a single SKU."""
        table = self.tables[name]
        schema = StructType.fromJson(table["schema"])
        file_format = table["format"]
        if not folders.is_folder(self.spark, self.path(name)):
            return folders.empty_dataframe(self.spark, schema)
        options = _READ_OPTIONS.get(file_format, {})
        df = self.spark.read.load(self.path(name), file_format, schema, **options)
        if sku is not None:
            df = df.filter(col("sku") == sku)
            if "sku_bucket" in df.columns:
                sku_bucket = _bucket(lit(sku), table.get("buckets", self.buckets))
                df = df.filter(col("sku_bucket") == sku_bucket)
        return df.select(*schema.names)

    def path(self, name: str) -> str:
        """Return the folder that contains a table's files."""
        return posixpath.join(self.parent, self.tables[name]["path"])

    def _buckets_for(self, df: DataFrame) -> int:
        needs_more_buckets = self.may_grow and estimate_input_tasks(df) > self.buckets
        return task_count(df) if needs_more_buckets else self.buckets

    def _write_buckets(
        self, name: str, bucketed_df: DataFrame, buckets: int, file_format: str
    ) -> DataFrame:
        writer = bucketed_df.write.partitionBy("sku_bucket")
        writer.save(self._at(name), file_format, **_WRITE_OPTIONS.get(file_format, {}))
        self._record(name, name, bucketed_df.drop("sku_bucket"), file_format)
        self.tables[name]["buckets"] = buckets
        return self.read(name)

    def _record(self, name: str, path: str, df: DataFrame, file_format: str) -> None:
        path = posixpath.join(self.name, path)
        schema = df.schema.jsonValue()
        self.tables[name] = dict(path=path, format=file_format, schema=schema)

    def _at(self, path: str) -> str:
        return posixpath.join(self.folder, path)


def _get_job_folder(spark: SparkSession, output_dir: str | None, job: str) -> str:
    return posixpath.join(output_dir or folders.get_shared_folder(spark), job)


def _bucket(sku: Column, buckets: int) -> Column:
    return pmod(F.hash(sku), lit(buckets))
