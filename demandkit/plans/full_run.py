"""End-to-end batch pipeline: ingest three CSV feeds and write per-SKU diagnostics and forecasts."""

import posixpath
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from demandkit.learners.examples import MISSING_SENTINEL
from demandkit.operators.features import TRAIN_PERCENT, build_features
from demandkit.operators.forecasts import holdout_forecasts
from demandkit.operators.panel import build_panel
from demandkit.plans.diagnostics import write_diagnostics
from demandkit.plans.forecasting import write_forecasts
from demandkit.session import cached, run_concurrently
from demandkit.sources import csv_feeds
from demandkit.sources.csv_feeds import CsvFiles, Feed
from demandkit.sources.folders import get_job_folder
from demandkit.sources.gate import FeedQualityGate
from demandkit.sources.keyed_table import KeyedTable
from demandkit.sources.runs import Run
from demandkit.sources.tables import PROMO_FILES, SALES_FILES, SEASON_FILES

FEEDS = (csv_feeds.SALES_FEED, csv_feeds.PROMO_FEED, csv_feeds.SEASON_FEED)

_FEED_FILES = {"sales": SALES_FILES, "promos": PROMO_FILES, "seasons": SEASON_FILES}
_ATTEMPTS_SCHEMA = """attempt int, feed string, limit_pct int, n_lines bigint, rejected_lines bigint,
               passed boolean, published boolean,
               current_attempt int, current_rows bigint, current_sales double"""


def demand_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_percent: float = TRAIN_PERCENT,
) -> DataFrame:
    """Run the full pipeline from the raw file tables, replacing the entire previous run.

    Writes the parsed feeds and their rejected lines, the panel, the six diagnostic tables and the
    forecasts as CSV. Returns the forecasts with a stationarity flag for each SKU's first differences.
    """

    def parse(feed: Feed) -> DataFrame:
        return csv_feeds.parse_deliveries(
            _FEED_FILES[feed.name].read(spark, data_dir), feed
        )

    return _run_pipeline(spark, FEEDS, parse, output_dir, train_percent)


def gated_forecast_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit_pct: int = 1,
    backfill: Sequence[tuple[str, int]] = (("2024-10-01", 30),),
) -> DataFrame:
    """Publish forecasts if the feeds pass the quality gate; otherwise keep the previous ones.

    First runs one attempt per (timestamp, limit) in `backfill`, using the files received before
    that timestamp. Returns the log of all attempts in `output_dir`, or only this call's attempts
    if `output_dir` is not set.
    """
    publisher = GatedPublisher(
        spark, get_job_folder(spark, output_dir, "gated_forecast_publish")
    )
    timestamped_tables = (
        table.plus(received_at="timestamp_ntz") for table in _FEED_FILES.values()
    )
    deliveries = [table.read(spark, data_dir) for table in timestamped_tables]
    for cutoff, limit in backfill:
        predicate = f"received_at < TIMESTAMP_NTZ '{datetime.fromisoformat(cutoff)}'"
        publisher.attempt([files.filter(predicate) for files in deliveries], limit)
    publisher.attempt(deliveries, limit_pct)
    return publisher.attempts.read()


class GatedPublisher:
    """Publishes forecasts only when their input feeds pass a `FeedQualityGate`.

    `<folder>/forecasts/CURRENT` points to the latest published run. Every attempt, whether it
    passes or fails, writes its parsed and rejected lines under `<folder>/loads` and appends its
    counts and gate results to the `attempts` table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.attempts = KeyedTable(
            spark, posixpath.join(folder, "attempts"), _ATTEMPTS_SCHEMA
        )

    def attempt(self, deliveries: Sequence[DataFrame], limit_pct: int) -> bool:
        """Ingest the sales, promotion and season files and return whether forecasts were published.

        An attempt that was interrupted before being logged can safely be retried.
        """
        attempt_id = int(self.attempts.last_label() or 0) + 1
        gate = FeedQualityGate(limit_pct)
        files = dict(zip(_FEED_FILES, deliveries, strict=True))

        def parse(feed: Feed) -> DataFrame:
            return gate.watch(csv_feeds.parse_deliveries(files[feed.name], feed), feed)

        with Run.start(self.spark, self.folder, f"loads/{attempt_id}") as ingest_run:
            tables = _ingest_feeds(ingest_run, FEEDS, parse)
        gate_results = [gate.verdict(feed) for feed in FEEDS]
        if published := all(result.passed for result in gate_results):
            with Run.start(self.spark, self.folder, "forecasts") as run:
                write_forecasts(run, build_features(build_panel(*tables)))
                run.write("origin", self.spark.sql(f"SELECT {attempt_id} AS attempt"))
        current_stats = self.current()
        log_rows = [
            (
                attempt_id,
                table.name.removesuffix("_files"),
                limit_pct,
                *result,
                published,
                *current_stats,
            )
            for table, result in zip(_FEED_FILES.values(), gate_results)
        ]
        self.attempts.commit(
            self.spark.createDataFrame(log_rows, _ATTEMPTS_SCHEMA), str(attempt_id)
        )
        return published

    def load(self, attempt_id: int) -> Run:
        """Return an attempt's ingestion run, with tables such as `sales` and `rejected_sales`."""
        return Run.latest(self.spark, self.folder, f"loads/{attempt_id}")

    def current(self) -> tuple[int | None, int, float]:
        """Return the attempt ID, row count and total actual sales of the published forecasts."""
        try:
            run = Run.latest(self.spark, self.folder, "forecasts")
        except FileNotFoundError:
            return None, 0, 0.0
        totals = (
            run.read("forecasts")
            .selectExpr("count(*)", "coalesce(sum(sales), 0)")
            .first()
        )
        return run.read("origin").first().attempt, *totals


def demand_run_from_files(
    spark: SparkSession,
    sales: str,
    promos: str,
    seasons: str,
    output_dir: str | None = None,
    train_percent: float = TRAIN_PERCENT,
    features: Sequence[str] | None = None,
) -> DataFrame:
    """Run the full pipeline from plain CSV files. Each feed is a file, directory or glob pattern.

    `features` lists extra model features as feed:header, e.g. 'sales:Price'. By default all extra
    numeric columns are used. They are stored as extra_0, extra_1 and so on.
    """
    explicit_feeds = None if features is None else _build_feeds_with_features(features)
    files = _open_files(spark, sales, promos, seasons)
    feeds = explicit_feeds or _build_feeds_with_features(
        _infer_extra_columns(spark, files)[0]
    )
    return _run_pipeline(
        spark,
        feeds,
        lambda feed: files[feed.name].parse(feed),
        output_dir,
        train_percent,
    )


def forecast_from_files(
    spark: SparkSession,
    sales: str,
    promos: str,
    seasons: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast from CSV feeds, using all extra numeric columns as features for both models.

    Writes the parsed feeds, and the holdout forecasts as CSV. Returns the forecasts with the names
    of the used and skipped columns and the number of missing features in each week.
    """
    files = _open_files(spark, sales, promos, seasons)
    numeric_cols, skipped_cols = _infer_extra_columns(spark, files)
    feeds = _build_feeds_with_features(numeric_cols)
    extras = [column for feed in feeds for column in feed.extras]
    missing_count = sum(
        ((col(name) == MISSING_SENTINEL).cast("int") for name in extras), lit(0)
    )
    with Run.start(spark, output_dir, "forecast_from_files") as run:
        tables = _ingest_feeds(run, feeds, lambda feed: files[feed.name].parse(feed))
        features_df = build_features(build_panel(*tables, extras), extras=extras)
        forecasts_df = holdout_forecasts(
            features_df.withColumn("missing_features", missing_count),
            extras=extras,
            keep=["missing_features"],
        )
        stored_df = run.write_by_sku("forecasts", forecasts_df, ["iso_week"], "csv")

    def format_headers(features: Sequence[str]) -> Column:
        return lit(
            ",".join(sorted({feature.partition(":")[2] for feature in features}))
        )

    return stored_df.select(
        "sku",
        "iso_week",
        "sales",
        format_headers(numeric_cols).alias("found_features"),
        format_headers(skipped_cols).alias("skipped_columns"),
        "missing_features",
        "predicted_rf",
        "predicted_xgb",
    )


def _open_files(spark: SparkSession, *paths: str) -> dict[str, CsvFiles]:
    csv_files = run_concurrently(
        spark, *(partial(CsvFiles, spark, path) for path in paths)
    )
    return {feed.name: files for feed, files in zip(FEEDS, csv_files)}


def _infer_extra_columns(
    spark: SparkSession, files: dict[str, CsvFiles]
) -> tuple[list, list]:
    """Return the numeric and non-numeric extra columns of all feeds, each as feed:header."""
    tasks = (partial(files[feed.name].further_columns, feed) for feed in FEEDS)
    numeric_cols, non_numeric_cols = [], []
    for feed, columns in zip(FEEDS, run_concurrently(spark, *tasks)):
        for header, is_numeric in columns.items():
            (numeric_cols if is_numeric else non_numeric_cols).append(
                f"{feed.name}:{header}"
            )
    return numeric_cols, non_numeric_cols


def _build_feeds_with_features(features: Sequence[str]) -> list[Feed]:
    extras = {feed.name: {} for feed in FEEDS}
    for index, feature in enumerate(features):
        feed_name, _, header = feature.partition(":")
        if feed_name not in extras or not header:
            raise ValueError(
                f"{feature!r} should be feed:header, with a feed among {list(extras)}"
            )
        extras[feed_name][f"extra_{index}"] = header
    return [feed._replace(extras=extras[feed.name]) for feed in FEEDS]


def _ingest_feeds(
    run: Run, feeds: Sequence[Feed], parse: Callable[[Feed], DataFrame]
) -> list[DataFrame]:
    """Write each feed's valid and rejected lines, and return the valid ones as panel input."""

    def ingest_feed(feed: Feed) -> DataFrame:
        csv_feeds.store_feed(run, parse(feed), feed)
        return csv_feeds.with_row_no(run.read(feed.name))

    return run_concurrently(run.spark, *(partial(ingest_feed, feed) for feed in feeds))


def _run_pipeline(
    spark: SparkSession,
    feeds: Sequence[Feed],
    parse: Callable[[Feed], DataFrame],
    output_dir: str | None,
    train_percent: float,
) -> DataFrame:
    extras = [column for feed in feeds for column in feed.extras]
    with Run.start(spark, output_dir, "demand_run") as run:
        panel = build_panel(*_ingest_feeds(run, feeds, parse), extras)
        features_df = build_features(panel, train_percent, extras)
        with cached(panel):
            run_concurrently(
                spark,
                lambda: write_forecasts(run, features_df, extras),
                lambda: write_diagnostics(run, panel),
                lambda: run.write_by_sku("panel", panel, ["t"]),
            )
    stationarity_df = (
        run.read("stationarity").filter("d = 1").select("sku", "is_stationary")
    )
    return (
        run.read("forecasts")
        .join(stationarity_df, "sku", "left")
        .select(
            "sku", "iso_week", "sales", "is_stationary", "predicted_rf", "predicted_xgb"
        )
    )
