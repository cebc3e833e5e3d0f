"""Run a job's streaming queries and commit their output exactly once."""

import json
import posixpath
import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from demandkit.session import settings_applied, task_count
from demandkit.sources.folders import read_json, write_text_atomic
from demandkit.sources.keyed_table import KeyedTable

# State grows with the data, so keep it off-heap in RocksDB unless the session overrides this.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Settings are session-wide, so only one query at a time may override them during startup.
_QUERY_START_LOCK = threading.Lock()


class StreamRunner:
    """Manages the queries, checkpoints and tables of one streaming job, all under `folder`.

    Without `interval`, queries process the available data and stop; with one, such as '1 minute',
    they keep running. In both cases a new runner on the same folder resumes from the checkpoints.
    As a context manager, it awaits the queries and stops all of them if one fails.

    The queries set no watermark: a late row can correct any week, so none may be dropped.
    """

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        self.spark = spark
        self.folder = folder
        self.interval = interval
        self.queries: list[StreamingQuery] = []

    def __enter__(self) -> "StreamRunner":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        try:
            active_queries = self.queries if exc_value is None else []
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in self.queries:
                query.stop()

    def table(self, name: str, schema: str, key: Sequence[str] = ()) -> KeyedTable:
        """Return the keyed table `name` under the job's folder."""
        return KeyedTable(self.spark, posixpath.join(self.folder, name), schema, key)

    def pin(self, name: str, value: object) -> None:
        """Persist a setting that the stored state depends on, and raise if it differs on resume."""
        path = posixpath.join(self.folder, "settings", f"{name}.json")
        stored = read_json(self.spark, path)
        if stored is None:
            write_text_atomic(self.spark, path, json.dumps({name: str(value)}))
        elif stored[name] != str(value):
            raise ValueError(
                f"{self.folder} was started with {name} {stored[name]}, not {value}"
            )

    def append(self, name: str, stream_df: DataFrame) -> None:
        """Append a stream to the plain Parquet table `name`."""
        path = posixpath.join(self.folder, name)
        self._start(name, stream_df.writeStream.format("parquet").option("path", path))

    def each_batch(
        self, name: str, stream_df: DataFrame, handler: Callable[[DataFrame, str], None]
    ):
        """Call `handler(updated_rows, label)` per micro-batch. Retries reuse the same label."""
        writer = stream_df.writeStream.outputMode("update")
        self._start(
            name,
            writer.foreachBatch(
                lambda batch_df, batch_id: handler(batch_df, f"batch-{batch_id}")
            ),
        )

    def upsert(
        self, stream_df: DataFrame, table: KeyedTable, remove_if: str = "false"
    ) -> None:
        """Upsert a streaming aggregation into `table`, deleting rows that match `remove_if`."""

        def commit_batch(batch_df: DataFrame, label: str) -> None:
            if not table.commit(batch_df, label, remove_if):
                # Spark only saves aggregation state when the batch is consumed, so force a read.
                batch_df.write.format("noop").mode("append").save()

        self.each_batch(posixpath.basename(table.folder), stream_df, commit_batch)

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint = posixpath.join(self.folder, "checkpoints", name)
        # Apply the settings to the session only until the query has copied them at startup.
        with _QUERY_START_LOCK, settings_applied(self.spark, self._state_settings()):
            self.queries.append(
                writer.trigger(**trigger).start(checkpointLocation=checkpoint)
            )

    def _state_settings(self) -> dict[str, str]:
        settings = {
            name: self.spark.conf.get(name, value)
            for name, value in _STATE_STORE_DEFAULTS.items()
        }
        return settings | {"spark.sql.shuffle.partitions": str(task_count(self.spark))}
