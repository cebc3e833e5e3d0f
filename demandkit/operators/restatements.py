"""Weekly sales restatements: applying changes, storing the result and building version history."""

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, struct, xxhash64

from demandkit.operators.ordering import scan_in_order
from demandkit.operators.reports import (
    SKU_WEEK,
    clean_sales,
    first_sales,
    has_non_null_key,
    weekly_reports,
)
from demandkit.session import run_concurrently
from demandkit.sources.keyed_table import KeyedTable
from demandkit.sources.tables import RESTATEMENTS


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each SKU-week's latest change; ties go to the highest change_id. Null withdrawn is false."""
    latest = "max(struct(changed_at, change_id, sales, withdrawn IS TRUE AS withdrawn)) AS latest"
    return (
        clean_sales(changes)
        .groupBy(SKU_WEEK)
        .agg(expr(latest))
        .select(*SKU_WEEK, "latest.*")
    )


def restate_reports(reports: DataFrame, changes: DataFrame) -> DataFrame:
    """Overwrite the sales columns of changed SKU-weeks in `weekly_reports`, with nulls if withdrawn."""
    latest_changes = get_latest_changes(changes)
    new_reports = weekly_reports(
        latest_changes.filter("NOT withdrawn").withColumn("row_no", lit(0))
    )
    value_cols = [column for column in new_reports.columns if column not in SKU_WEEK]
    corrections = (
        latest_changes.select(SKU_WEEK)
        .join(new_reports, SKU_WEEK, "left")
        .select(*SKU_WEEK, struct(*value_cols).alias("new"))
    )
    return (
        reports.join(corrections, SKU_WEEK, "full")
        .withColumns(
            {name: expr(f"IF(new IS NULL, {name}, new.{name})") for name in value_cols}
        )
        .drop("new")
    )


def get_weeks_after_restatement(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each iso_week that has a sales value after `restate_reports`, possibly with duplicates.

    One non-withdrawn SKU is enough to keep a week, so a single SKU is sampled per week. The week's
    other SKUs are anti-joined with the withdrawals only if the sampled one has been withdrawn.
    """
    latest_changes = get_latest_changes(changes)
    sku_hash = xxhash64("sku")
    withdrawn = latest_changes.filter("withdrawn").select(
        *SKU_WEEK, sku_hash.alias("code")
    )
    sales_keys = sales.filter(has_non_null_key([*SKU_WEEK, "row_no"])).select(SKU_WEEK)
    samples = sales_keys.groupBy("iso_week").agg(F.min(sku_hash).alias("code"))
    withdrawn_samples = withdrawn.join(broadcast(samples), ["iso_week", "code"], "semi")
    weeks_to_check = broadcast(withdrawn_samples.select("iso_week"))
    keys_to_check = sales_keys.join(weeks_to_check, "iso_week", "semi").distinct()
    remaining_dfs = (
        samples.join(weeks_to_check, "iso_week", "anti"),
        keys_to_check.join(withdrawn, SKU_WEEK, "anti"),
        latest_changes.filter("NOT withdrawn"),
    )
    return reduce(DataFrame.union, (df.select("iso_week") for df in remaining_dfs))


def build_version_history(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each changed SKU-week, valid over [valid_from, valid_to).

    Version 0 is the first sales row, if there is one. Its valid_from is null, meaning unbounded.
    """
    unique_changes = clean_sales(changes).select(*RESTATEMENTS.columns).distinct()
    ordered = scan_in_order(
        unique_changes, SKU_WEEK, ["changed_at", "change_id"], following="changed_at"
    )
    revisions = ordered.selectExpr(
        *SKU_WEEK,
        "int(position) AS version_no",
        "change_id",
        "IF(withdrawn, NULL, sales) AS sales",
        "withdrawn IS TRUE AS withdrawn",
        "reason",
        "changed_at AS valid_from",
        "next_value AS valid_to",
    )
    first_change = changes.groupBy(SKU_WEEK).agg(F.min("changed_at").alias("valid_to"))
    originals = (
        first_sales(sales)
        .join(first_change, SKU_WEEK)
        .selectExpr(
            *SKU_WEEK, "0 AS version_no", "sales", "false AS withdrawn", "valid_to"
        )
    )
    return revisions.unionByName(originals, allowMissingColumns=True)


class RestatedSales:
    """A stored sales table with last-write-wins upserts per SKU-week.

    Each row records the last change applied to it, and withdrawn rows are kept as tombstones. So
    changes may arrive out of order, in any batches and more than once, and a rerun commits nothing.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        schema = """sku string, iso_week int, sales double, has_original boolean,
                    withdrawn boolean, change_id bigint, changed_at timestamp_ntz"""
        self.table = KeyedTable(
            spark, posixpath.join(base_path, "sales"), schema, SKU_WEEK
        )
        self.rejected = KeyedTable(
            spark,
            posixpath.join(base_path, "rejected_changes"),
            RESTATEMENTS.schema,
            ["change_id"],
        )

    def start_from(self, sales: DataFrame) -> None:
        """Initialize the table with each SKU-week's first row, unless it is already initialized."""
        if not self.table.has("originals"):
            originals = first_sales(sales).selectExpr(
                *SKU_WEEK,
                "sales",
                "true AS has_original",
                "false AS withdrawn",
                "bigint(NULL) AS change_id",
                "CAST(NULL AS timestamp_ntz) AS changed_at",
            )
            self.table.commit(originals, "originals")

    def apply(self, changes: DataFrame) -> None:
        """Merge updates, inserts and withdrawals. Changes with a null key go to `rejected`."""
        stored = self.table.look_up(changes).selectExpr(
            *SKU_WEEK, "has_original", "struct(changed_at, change_id) AS last_word"
        )
        upserts = (
            get_latest_changes(changes)
            .join(stored, SKU_WEEK, "left")
            .filter(
                "last_word.change_id IS NULL OR struct(changed_at, change_id) > last_word"
            )
            .withColumn("has_original", expr("has_original IS TRUE"))
        )
        null_key_changes = changes.filter(~has_non_null_key()).distinct()
        new_rejects = null_key_changes.join(
            self.rejected.look_up(null_key_changes), "change_id", "left_anti"
        )
        run_concurrently(
            changes.sparkSession,
            lambda: self.table.commit(upserts),
            lambda: self.rejected.commit(new_rejects),
        )

    def current(self) -> DataFrame:
        """Return the current sales with their origin (original, restated or added) and change_id."""
        origin = """CASE WHEN change_id IS NULL THEN 'original'
                         WHEN has_original THEN 'restated' ELSE 'added' END AS origin"""
        active_rows = self.table.read().filter("NOT withdrawn")
        return active_rows.selectExpr(*SKU_WEEK, "sales", origin, "change_id")
