"""Helpers for the cluster's shared file system: scratch space, listings and small text files."""

import json
import posixpath
import uuid
import warnings
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from demandkit.session import is_local, settings_applied

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Pointer file listing the folders in the current version of a job's output or a table.
CURRENT = "CURRENT"
_SUCCESS_MARKER = "_SUCCESS"
# A step's shuffle files are never read again once its output is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_RESULTS_SCRATCH: ContextVar["Scratch | None"] = ContextVar("results", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The library's place in the folder that `spark.checkpoint.dir` names, or in the warehouse."""
    base_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        base_dir = spark.conf.get("spark.sql.warehouse.dir")
        if base_dir.startswith(("file:", "/")) and not is_local(spark):
            warnings.warn(
                f"executors may not share {base_dir}; set {SHARED_FOLDER_SETTING}"
            )
    return posixpath.join(base_dir, "demandkit")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under scratch/<application id> in the shared folder."""
    app_id = spark.sparkContext.applicationId
    name = f"{prefix}-{uuid.uuid4().hex}"
    return posixpath.join(get_shared_folder(spark), "scratch", app_id, name)


def get_job_folder(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return a job's state folder under `output_dir`, or a new scratch folder if that is unset."""
    return (
        posixpath.join(output_dir, job_name)
        if output_dir
        else new_scratch_folder(spark, job_name)
    )


class Scratch:
    """Stores a job's intermediate tables in a new shared folder, so they survive executor loss.

    As a context manager, it deletes the folder on exit. Any result that is needed afterwards must
    be written elsewhere first, for example with `materialize`.
    """

    def __init__(self, spark: SparkSession, prefix: str = "scratch"):
        self.spark = spark
        self._folder = new_scratch_folder(spark, prefix)
        self._tables: dict[str, DataFrame] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        self._remove(self._folder)

    def write(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as Parquet and return a DataFrame over the written files."""
        path = posixpath.join(self._folder, uuid.uuid4().hex)
        with settings_applied(self.spark, _SHUFFLE_CLEANUP_CONF):
            df.write.parquet(path)
        self._tables[path] = self.spark.read.schema(df.schema).parquet(path)
        return self._tables[path]

    def release(self, *dfs: DataFrame) -> None:
        """Delete the files backing `dfs`, ignoring any DataFrame not returned by `write`."""
        for path, written_df in list(self._tables.items()):
            if any(written_df is df for df in dfs):
                self._remove(path)

    def _remove(self, path: str) -> None:
        fs, hadoop_path = _resolve_fs_path(self.spark, path)
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared folder and read it back. Only `short_lived` cleans up the files."""
    return (_RESULTS_SCRATCH.get() or Scratch(df.sparkSession)).write(df)


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables created by `materialize` within this context.

    These tables back the DataFrames that operators return, so write those results before exiting.
    """
    with Scratch(spark, "results") as scratch:
        token = _RESULTS_SCRATCH.set(scratch)
        try:
            yield
        finally:
            _RESULTS_SCRATCH.reset(token)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.createDataFrame([], schema).limit(0)


def write_success_marker(spark: SparkSession, folder: str) -> None:
    """Create the _SUCCESS marker in `folder`, unless Spark's committer has already done so."""
    fs, marker_path = _resolve_fs_path(spark, posixpath.join(folder, _SUCCESS_MARKER))
    fs.createNewFile(marker_path)


def list_completed_subfolders(
    spark: SparkSession, folder: str, pattern: str
) -> list[str]:
    """Return the sorted names of subfolders that match `pattern` and have a _SUCCESS marker."""
    fs, marker_glob = _resolve_fs_path(
        spark, posixpath.join(folder, pattern, _SUCCESS_MARKER)
    )
    markers = fs.globStatus(marker_glob) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, as the catalog resolves relative paths in the warehouse."""
    fs, hadoop_path = _resolve_fs_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is a folder."""
    fs, hadoop_path = _resolve_fs_path(spark, path)
    return fs.isDirectory(hadoop_path)


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file by renaming a temp file, so readers never see a partial write."""
    fs, hadoop_path = _resolve_raw_fs_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    # Only a local rename overwrites its target. Other file systems need the OVERWRITE option.
    if hadoop_path.toUri().getScheme() != "file" or not fs.rename(
        temp_path, hadoop_path
    ):
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(hadoop_path.toUri(), fs.getConf())
        context.rename(temp_path, hadoop_path, options)


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Parse a small JSON file, or return None if it doesn't exist."""
    fs, hadoop_path = _resolve_raw_fs_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _resolve_raw_fs_path(spark: SparkSession, path: str) -> tuple:
    """Like `_resolve_fs_path`, but without checksum files, which would make renames non-atomic."""
    fs, hadoop_path = _resolve_fs_path(spark, path)
    hadoop_path = fs.makeQualified(hadoop_path)
    is_local_fs = hadoop_path.toUri().getScheme() == "file"
    return fs.getRawFileSystem() if is_local_fs else fs, hadoop_path


def _resolve_fs_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
