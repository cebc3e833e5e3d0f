"""Streaming tables based on load time: SKU inactivity alerts and load sessions per sales week.

Spark's built-in timeouts and session windows require a watermark and drop rows older than it. Late
rows must be counted here, so state is stored in keyed tables and each batch reads only the keys it
affects. A retried batch skips tables it has already committed; the commit order makes this safe.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, try_add, when

from demandkit.operators.reports import SKU_WEEK, clean_sales, has_non_null_key
from demandkit.operators.sessions import (
    events_to_spans,
    merge_spans,
    time_bucket,
    span_bounds_aggregates,
)
from demandkit.session import cached
from demandkit.sources.keyed_table import KeyedTable
from demandkit.streaming.runner import StreamRunner

_SPAN_SCHEMA = "started_at timestamp_ntz, ended_at timestamp_ntz"
_DAY = timedelta(days=1)


class InactivityMonitor:
    """Emits an alert for every gap in a SKU's reports that is longer than `timeout`.

    Event time is loaded_at, and the current time is its maximum over all reports. A SKU's state is
    its spans of continuous activity. Timeouts are indexed by expiry day, so advancing the clock
    re-evaluates only the SKUs that are due, even if they have no new rows.
    """

    def __init__(self, runner: StreamRunner, timeout: timedelta):
        runner.pin("patience", timeout)
        self.runner, self.patience = runner, timeout
        self.spells = runner.table("spells", f"sku string, {_SPAN_SCHEMA}", ["sku"])
        self.timeouts = runner.table(
            "timeouts", "day bigint, sku string", ["day", "sku"]
        )
        self.clock = runner.table("clock", "hand int, now timestamp_ntz", ["hand"])
        timestamp_fields = "last_seen_at timestamp_ntz, alert_at timestamp_ntz, resumed_at timestamp_ntz"
        self.alerts = runner.table("alerts", f"sku string, {timestamp_fields}", ["sku"])

    def start(self, sales: DataFrame) -> KeyedTable:
        """Start the query on a sales stream and return the alerts table."""
        reports = events_to_spans(sales.filter(has_non_null_key()), "loaded_at").select(
            self.spells.columns
        )
        self.runner.each_batch("alerts", reports, self._advance)
        return self.alerts

    def _advance(self, reports: DataFrame, label: str) -> None:
        with cached(merge_spans(reports, ["sku"], self.patience)) as batch_spans:
            event_times = (
                self.clock.read().select("now").union(batch_spans.select("ended_at"))
            )
            clock = event_times.selectExpr("0 AS hand", "max(now) AS now")
            previous_day, current_day = (
                df.select(F.max(time_bucket(col("now"), _DAY))).first()[0]
                for df in (self.clock.read(), clock)
            )
            affected_skus = batch_spans.select("sku")
            if previous_day is not None:
                days = self.runner.spark.range(previous_day, current_day + 1).toDF(
                    "day"
                )
                affected_skus = affected_skus.union(
                    self.timeouts.look_up(days).select("sku")
                )
            with (
                cached(self.spells.look_up(affected_skus)) as stored_spans,
                cached(
                    merge_spans(stored_spans.union(batch_spans), ["sku"], self.patience)
                ) as spans,
            ):
                alerted_skus = self.alerts.look_up(spans).select("sku").distinct()
                self.alerts.replace(alerted_skus, self._silences(spans, clock), label)
                old_timeouts = self._timeouts(stored_spans)
                new_timeouts = self._timeouts(spans)
                self.timeouts.replace(
                    old_timeouts.subtract(new_timeouts),
                    new_timeouts.subtract(old_timeouts),
                    label,
                )
                self.spells.commit(spans.join(batch_spans, "sku", "left_semi"), label)
            self.clock.commit(clock, label)

    def _silences(self, spans: DataFrame, clock: DataFrame) -> DataFrame:
        gaps = spans.select(
            "sku",
            col("ended_at").alias("last_seen_at"),
            try_add("ended_at", lit(self.patience)).alias("alert_at"),
            expr(
                "lead(started_at) OVER (PARTITION BY sku ORDER BY ended_at) AS resumed_at"
            ),
        )
        return gaps.filter(col("alert_at") < clock.select("now").scalar())

    def _timeouts(self, spans: DataFrame) -> DataFrame:
        expires_at = try_add(F.max("ended_at"), lit(self.patience))
        return spans.groupBy("sku").agg(time_bucket(expires_at, _DAY).alias("day"))


class LoadSessionizer:
    """Groups each sales week's rows into sessions of rows loaded at most `session_gap` apart.

    Open sessions are included. Sessions are merged from partial aggregates per week and time slot.
    To make distinct SKU counts additive, each occurrence of a SKU in a slot is grouped by the slot
    of its previous occurrence, and counts only if that slot precedes the session. A batch
    therefore never reads the other SKUs in its weeks.
    """

    _TOTALS = ("n_rows", "n_skus", "total_sales")

    def __init__(self, runner: StreamRunner, session_gap: timedelta):
        runner.pin("pause", session_gap)
        self.runner, self.pause = runner, session_gap
        metric_fields = (
            f"{_SPAN_SCHEMA}, n_rows bigint, n_skus bigint, total_sales double"
        )
        slot_fields = "iso_week int, slot bigint"
        self.visits = runner.table(
            "visits", f"sku string, {slot_fields}", [*SKU_WEEK, "slot"]
        )
        self.tallies = runner.table(
            "tallies", f"{slot_fields}, previous bigint, {metric_fields}", ["iso_week"]
        )
        self.sessions = runner.table(
            "sessions", f"iso_week int, {metric_fields}", ["iso_week"]
        )

    def start(self, sales: DataFrame) -> KeyedTable:
        """Start the query on a sales stream and return the sessions table."""
        self.runner.each_batch(
            "sessions", events_to_spans(clean_sales(sales), "loaded_at"), self._absorb
        )
        return self.sessions

    def _absorb(self, batch_df: DataFrame, label: str) -> None:
        sku_slots = batch_df.groupBy(
            *SKU_WEEK, time_bucket(col("loaded_at"), self.pause).alias("slot")
        ).agg(
            *span_bounds_aggregates(),
            count("*").alias("n_rows"),
            F.sum("sales").alias("total_sales"),
        )
        with cached(sku_slots) as batch_slots:
            self.tallies.commit(self._tallied(batch_slots), label)
            self.visits.commit(batch_slots, label)
        self.sessions.commit(self._merged(self.tallies.changes(label)), label)

    def _tallied(self, batch_slots: DataFrame) -> DataFrame:
        """Update the partial aggregates of a batch's weeks, retracting and re-adding its SKUs."""
        stored_slots = self.visits.look_up(batch_slots).join(
            batch_slots, SKU_WEEK, "left_semi"
        )
        combined_slots = stored_slots.withColumn("is_known", lit(True)).unionByName(
            batch_slots, True
        )
        slot_window = Window.partitionBy(SKU_WEEK).orderBy("slot")
        preceding_window = slot_window.rowsBetween(Window.unboundedPreceding, -1)
        sku_slots = combined_slots.groupBy(*SKU_WEEK, "slot").agg(
            count("is_known").alias("n_known")
        )
        count_deltas = sku_slots.withColumns(
            {
                "was": F.max(when(col("n_known") > 0, col("slot"))).over(
                    preceding_window
                ),
                "is": F.max("slot").over(preceding_window),
            }
        ).selectExpr(
            "iso_week", "slot", "stack(2, was, -n_known, is, 1L) AS (previous, n_skus)"
        )
        return (
            self.tallies.look_up(batch_slots)
            .unionByName(count_deltas, allowMissingColumns=True)
            .unionByName(batch_slots.drop("sku"), allowMissingColumns=True)
            .groupBy("iso_week", "slot", "previous")
            .agg(
                *span_bounds_aggregates(),
                *(F.sum(name).alias(name) for name in self._TOTALS),
            )
        )

    def _merged(self, partial_aggs: DataFrame) -> DataFrame:
        """Merge partial aggregates into sessions.

        Only rows with a null `previous` slot hold timestamps, row counts and sales.
        """
        slots = partial_aggs.filter("previous IS NULL")
        sessions = merge_spans(
            slots, ["iso_week"], self.pause, ["n_rows", "total_sales"]
        )
        sessions_with_slot = sessions.withColumn(
            "slot", time_bucket(col("started_at"), self.pause)
        )
        sku_counts = partial_aggs.select("iso_week", "slot", "previous", "n_skus")
        start_slot_expr = (
            "max(IF(n_rows > 0, slot, NULL)) OVER (PARTITION BY iso_week ORDER BY slot)"
        )
        return (
            sessions_with_slot.unionByName(sku_counts, allowMissingColumns=True)
            .withColumn("opening", expr(start_slot_expr))
            .filter("previous IS NULL OR previous < opening")
            .groupBy("iso_week", "opening")
            .agg(
                *span_bounds_aggregates(),
                *(F.sum(name).alias(name) for name in self._TOTALS),
            )
        )
