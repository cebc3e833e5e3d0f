"""Incremental refresh of the stored panel and forecasts."""

import posixpath
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from demandkit.operators.features import TRAIN_PERCENT, build_features
from demandkit.operators.forecasts import holdout_forecasts
from demandkit.operators.reports import (
    REPORT_SCHEMA,
    SKU_WEEK,
    clean_sales,
    merge_reports,
    launch_weeks_from_reports,
    week_seasons,
    weekly_reports,
)
from demandkit.operators.series import collect_ordered
from demandkit.operators.week_axis import week_axis
from demandkit.session import cached, run_concurrently, task_count
from demandkit.sources.folders import materialize
from demandkit.sources.keyed_table import KeyedTable


class IncrementalPanel:
    """A panel that merges sales and promotion loads incrementally and always equals a full rebuild.

    It also stores the state that panel rows are derived from: the reports per SKU-week, each SKU's
    launch week and the week axis. A load then rewrites only the SKU-weeks it contains, the rows
    from its first new week onward, and the rows of SKUs whose launch week it changes.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        def open_table(name: str, schema: str, key_cols: list[str]) -> KeyedTable:
            return KeyedTable(spark, posixpath.join(base_path, name), schema, key_cols)

        self.spark = spark
        promo_columns = "promo_row_no bigint, promo_flag int"
        self.reports = open_table(
            "reports", f"{REPORT_SCHEMA}, {promo_columns}", SKU_WEEK
        )
        self.launches = open_table("launches", "sku string, launch_week int", ["sku"])
        self.weeks = open_table("weeks", "iso_week int, season string", ["iso_week"])
        self.files = open_table("files", "file string", [])
        schema = "sku string, iso_week int, sales double, promo_flag int, season string, t int"
        self.panel = open_table("panel", schema, SKU_WEEK)

    def merge(
        self, load_id: str, sales: DataFrame, promos: DataFrame, calendar: DataFrame
    ) -> None:
        """Merge a load, or resume an interrupted merge. A load that is already merged is skipped.

        `calendar` must be the full calendar. A week whose season has changed is treated as new.
        """
        if self.panel.has(load_id):
            return
        iso_weeks = (
            clean_sales(sales)
            .select("iso_week")
            .union(self.weeks.read().select("iso_week"))
        )
        seasons = iso_weeks.distinct().join(week_seasons(calendar), "iso_week", "left")
        changed_weeks = seasons.subtract(self.weeks.read())
        with cached(weekly_reports(sales, promos)) as incoming:
            existing = _filter_from_earliest_week(
                self.reports.look_up(incoming), incoming
            )
            reports = merge_reports(
                incoming.unionByName(existing.join(incoming, SKU_WEEK, "semi"))
            )
            run_concurrently(
                self.spark,
                lambda: self.reports.commit(reports, load_id),
                lambda: self.launches.commit(self._earlier_launches(incoming), load_id),
                lambda: self.weeks.commit(changed_weeks, load_id),
            )
        self.panel.commit(self._outdated_rows(), load_id)

    def unmerged(self, files: list[str]) -> list[str]:
        """Return the input `files` not yet recorded by `mark_merged`, sorted."""
        return sorted(
            self._listed(files).subtract(self.files.read()).toArrow()[0].to_pylist()
        )

    def mark_merged(self, files: list[str]) -> None:
        """Record that these input files are fully merged into the panel."""
        self.files.commit(self._listed(files))

    def changes_since(self, load_id: str) -> DataFrame:
        """Return the panel with each row's outcome since `load_id`: inserted, updated or unchanged."""
        snapshot = self.panel.read(as_of=load_id).selectExpr(
            *SKU_WEEK, "struct(sales, promo_flag) old"
        )
        outcome = """CASE WHEN old IS NULL THEN 'inserted'
                          WHEN old = struct(sales, promo_flag) THEN 'unchanged'
                          ELSE 'updated' END AS outcome"""
        joined = self.panel.read().join(snapshot, SKU_WEEK, "left")
        return joined.selectExpr("* EXCEPT (old)", outcome)

    def _listed(self, files: list[str]) -> DataFrame:
        return self.spark.createDataFrame(
            pa.table({"file": pa.array(files, pa.string())})
        )

    def _earlier_launches(self, reports: DataFrame) -> DataFrame:
        stored = self.launches.look_up(reports).withColumnRenamed(
            "launch_week", "stored"
        )
        return (
            launch_weeks_from_reports(reports)
            .join(stored, "sku", "left")
            .filter("stored IS NULL OR launch_week < stored")
        )

    def _outdated_rows(self) -> DataFrame:
        """Recompute the panel rows that may have changed since the last fully merged load."""
        last_load_id = self.panel.last_label()
        changed_reports = self.reports.changes_after(last_load_id)
        new_weeks = self.weeks.changes_after(last_load_id).select("iso_week").distinct()
        changed_launches = self.launches.changes_after(last_load_id).toDF(*SKU_WEEK)
        axis = (
            week_axis(self.weeks.read())
            .join(new_weeks.withColumn("is_new", lit(True)), "iso_week", "left")
            .join(self.weeks.read(), "iso_week")
        )
        # The axis is small and used three times, so collect it to the driver once.
        axis = axis.toArrow()
        first_new_week_no = min(
            axis.filter(axis["is_new"])["week_no"].to_pylist(), default=len(axis)
        )
        weeks = broadcast(self.spark.createDataFrame(axis).drop("is_new", "n_weeks"))
        # A new week affects every SKU. Otherwise, only the changed keys need to be read.
        changed_keys = changed_launches.union(changed_reports.select(SKU_WEEK))
        launches, reports = (
            (
                table.read()
                if first_new_week_no < len(axis)
                else table.look_up(changed_keys)
            )
            for table in (self.launches, self.reports)
        )
        reports = _filter_from_earliest_week(
            reports, changed_reports, new_weeks, changed_launches
        )

        recompute_from = (
            f"IF(moved, launch, greatest(launch, {first_new_week_no})) AS redo_from"
        )
        sku_ranges = (
            launches.join(
                changed_launches.selectExpr("sku", "true AS moved").distinct(),
                "sku",
                "left",
            )
            .join(
                weeks.selectExpr("iso_week AS launch_week", "week_no AS launch"),
                "launch_week",
            )
            .selectExpr("sku", "launch", recompute_from)
        )
        tail_rows = (
            sku_ranges.filter(f"redo_from < {len(axis)}")
            .repartition(task_count(changed_reports), "sku")
            .withColumn(
                "week_no", expr(f"explode(sequence(redo_from, {len(axis) - 1}))")
            )
            .join(weeks, "week_no")
        )
        updated_rows = (
            changed_reports.select(SKU_WEEK)
            .distinct()
            .join(weeks, "iso_week")
            .join(sku_ranges, "sku")
            .filter("week_no >= launch AND week_no < redo_from")
        )
        return (
            tail_rows.unionByName(updated_rows)
            .join(reports, SKU_WEEK, "left")
            .selectExpr(
                *SKU_WEEK,
                "coalesce(IF(week_no = launch, opening_sales, sales), 0) AS sales",
                "coalesce(promo_flag, 0) AS promo_flag",
                "season",
                "week_no - launch AS t",
            )
        )


def _filter_from_earliest_week(reports: DataFrame, *dfs: DataFrame) -> DataFrame:
    """Keep the reports from the earliest week in `dfs` onward. Loads rarely contain old weeks."""
    weeks = reduce(DataFrame.union, (df.select("iso_week") for df in dfs))
    return reports.filter(col("iso_week") >= weeks.agg(F.min("iso_week")).first()[0])


class IncrementalForecasts:
    """Hold-out forecasts that are refitted only for the SKUs whose series has changed.

    Every row stores a SHA-256 fingerprint of its source series, so a refresh needs only the new
    panel. `refreshed` is false for rows that are still from the initial fit.
    """

    def __init__(
        self, spark: SparkSession, base_path: str, train_percent: float = TRAIN_PERCENT
    ):
        schema = """sku string, iso_week int, sales double, refreshed boolean,
                    predicted_rf double, predicted_xgb double, fingerprint string"""
        self.table = KeyedTable(
            spark, posixpath.join(base_path, "forecasts"), schema, ["sku"]
        )
        self.train_percent = train_percent

    def exists(self) -> bool:
        """Return whether the initial fit has been stored."""
        return self.table.last_label() is not None

    def refresh(self, panel: DataFrame) -> None:
        """Refit new and changed SKUs, and delete SKUs that are no longer in the panel."""
        stored_fingerprints = (
            self.table.read().selectExpr("sku", "fingerprint AS stored").distinct()
        )
        fingerprint = expr(
            f"sha2(to_json(struct(weeks, double({self.train_percent}))), 256)"
        )
        changed_skus = materialize(
            panel.groupBy("sku", "n")
            .agg(
                collect_ordered("iso_week", "sales", "promo_flag", "season").alias(
                    "weeks"
                )
            )
            .withColumn("fingerprint", fingerprint)
            .join(stored_fingerprints, "sku", "full")
            .filter("NOT fingerprint <=> stored")
        )
        changed_rows = changed_skus.repartition(task_count(panel), "sku").selectExpr(
            "sku", "n", "fingerprint", "inline(weeks)"
        )
        features = build_features(changed_rows, self.train_percent)
        forecasts = holdout_forecasts(features, keep=["fingerprint"])
        self.table.replace(
            changed_skus, forecasts.withColumn("refreshed", lit(self.exists()))
        )

    def current(self) -> DataFrame:
        """Return the stored forecasts."""
        return self.table.read().drop("fingerprint")
