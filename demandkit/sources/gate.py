"""A data quality gate for CSV feeds, based on metrics observed while the lines are written."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from demandkit.sources.csv_feeds import SALES_FEED, Feed


class FeedCheckResult(NamedTuple):
    """Line counts and pass/fail outcome of one feed's quality check."""

    n_lines: int
    rejected_lines: int
    passed: bool


class FeedQualityGate:
    """Passes a feed if at most `limit_pct` percent of lines are rejected. Sales can't be empty."""

    def __init__(self, limit_pct: float):
        if not 0 <= limit_pct <= 100:
            raise ValueError(f"limit_pct must lie between 0 and 100, not {limit_pct}")
        self.limit_pct = limit_pct
        self._observations: dict[str, Observation] = {}

    def watch(self, lines_df: DataFrame, feed: Feed) -> DataFrame:
        """Attach an observation that counts total and rejected lines during the first action.

        That action should be a write with no further shuffle, so retried tasks count only once.
        """
        self._observations[feed.name] = observation = Observation()
        metrics = expr("count(*) AS n_lines"), expr(
            "count_if(status != 'ok') AS rejected"
        )
        return lines_df.observe(observation, *metrics)

    def verdict(self, feed: Feed) -> FeedCheckResult:
        """Return the check result for an observed feed, blocking until its lines are written."""
        metrics = self._observations[feed.name].get
        n_lines = metrics.get("n_lines", 0)
        n_rejected = metrics.get("rejected", 0)
        is_empty_sales = feed.name == SALES_FEED.name and not n_lines
        is_within_limit = 100 * n_rejected <= self.limit_pct * n_lines
        return FeedCheckResult(
            n_lines, n_rejected, is_within_limit and not is_empty_sales
        )
