"""Streaming ingestion of delivered sales files, loading each distinct file exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from demandkit.session import cached, run_concurrently
from demandkit.sources.csv_feeds import SALES_FEED, parse_deliveries
from demandkit.streaming.runner import StreamRunner

_SALES_SCHEMA = "file_key string, line_no int, sku string, iso_week int, sales double"
_REJECTED_SCHEMA = "file_key string, line_no int, status string, line string"
_LOG_SCHEMA = """file_key string, file_id bigint, file_name string, deliveries bigint,
    ok_lines bigint, rejected_lines bigint, total_sales double, first_week int, last_week int"""


class SalesFileLoader:
    """Loads a stream of (file_id, file_name, body) into the `sales`, `rejected` and `log` tables.

    Deliveries are deduplicated by file_key, a SHA-256 hash of the name and body. Lines reference
    that key because the minimum file_id, stored in the log, can decrease with later deliveries.
    """

    def __init__(self, runner: StreamRunner):
        self.runner = runner
        self.sales = runner.table("sales", _SALES_SCHEMA)
        self.rejected = runner.table("rejected_sales", _REJECTED_SCHEMA)
        self.log = runner.table("load_log", _LOG_SCHEMA, ["file_key"])

    def start(self, deliveries: DataFrame) -> None:
        """Start loading the stream."""
        self.runner.each_batch("load_log", deliveries, self._load)

    def _load(self, deliveries: DataFrame, label: str) -> None:
        """Load one batch. The log is committed last, so a retry detects the same new files."""
        if self.log.has(label):
            return
        file_key = expr(
            "sha2(coalesce(sha2(body, 256), 'null') || file_name, 256) AS file_key"
        )
        files = deliveries.groupBy(file_key, "file_name").agg(
            F.min("file_id").alias("file_id"), count("*").alias("deliveries")
        )
        existing_entries = self.log.look_up(files)
        new_deliveries = deliveries.join(
            files.join(existing_entries, "file_key", "anti"), "file_id"
        )
        with cached(files), cached(
            parse_deliveries(new_deliveries, SALES_FEED, ["file_key"])
        ) as lines:
            run_concurrently(
                self.runner.spark,
                lambda: self.sales.commit(lines.filter("status = 'ok'"), label),
                lambda: self.rejected.commit(lines.filter("status != 'ok'"), label),
            )
            self.log.commit(
                _aggregate_log_entries(files, lines, existing_entries), label
            )


def _aggregate_log_entries(
    files: DataFrame, lines: DataFrame, existing_entries: DataFrame
) -> DataFrame:
    """Aggregate a batch's deliveries and parsed lines with the existing log entries, per file."""
    line_metrics = lines.selectExpr(
        "file_key",
        "int(status = 'ok') AS ok_lines",
        "int(status != 'ok') AS rejected_lines",
        "sales AS total_sales",
        "iso_week AS first_week",
        "iso_week AS last_week",
    )
    sum_cols = ("deliveries", "ok_lines", "rejected_lines", "total_sales")
    return (
        files.unionByName(existing_entries, allowMissingColumns=True)
        .unionByName(line_metrics, allowMissingColumns=True)
        .groupBy("file_key")
        .agg(
            expr("min(file_id) AS file_id"),
            *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in sum_cols),
            expr("min(first_week) AS first_week"),
            expr("max(last_week) AS last_week"),
        )
        .join(files.select("file_key", "file_name"), "file_key")
    )
