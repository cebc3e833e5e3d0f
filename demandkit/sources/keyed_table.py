"""A merge-on-read Parquet table that supports upserts and deletes, for incremental jobs.

Each commit writes only the changed keys, as a layer in its own folder, and becomes visible once
the CURRENT file references it. Readers take each key's rows from the latest layer containing that
key. Commits are therefore atomic and never modify existing data files. Concurrent writers are not
supported.

The cost of a commit is proportional to the data it changes. Layers are sorted by a hash bucket of
the key, so lookups skip the Parquet pages of other buckets, and compaction only starts from a layer
once the newer layers together have at least as many rows.
"""

import json
import math
import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import takewhile

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from demandkit.sources import folders

_NUM_BUCKETS = 1 << 24
_ROWS_PER_PAGE, _ROWS_PER_FILE = 1000, 1_000_000
# Maximum number of bucket ranges in a lookup filter. Affects performance only, never the result.
_MAX_RANGES = 2000
# A filter with up to this many ranges is cheap enough to apply even if it skips few pages.
_MAX_FILTER_RANGES = 32
# Keys compress so well that Spark's file size estimate would let it broadcast millions of them.
_MAX_BROADCAST_ROWS = 200_000
# Compaction is skipped for up to this many layers, regardless of their sizes.
FREE_LAYERS = 6


class KeyedTable:
    """A table stored in `folder`. `key` need not be unique; without one, it is append-only."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, key: Sequence[str] = ()
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.key = list(key)
        self.columns = StructType.fromDDL(schema).names

    def has(self, label: str) -> bool:
        """Return whether a commit with this label exists."""
        return self._commit(label) is not None

    def first_label(self) -> str | None:
        """Return the label of the first commit, if any."""
        return self._commit()["first"]

    def last_label(self) -> str | None:
        """Return the label of the latest commit, if any."""
        return self._commit()["label"]

    def labels(self) -> list[str]:
        """Return all commit labels, oldest first. Reads the full history, so jobs don't use it."""
        return [commit["label"] for commit in self._history()][::-1]

    def commit(
        self, rows: DataFrame, label: str | None = None, remove_if: str = "false"
    ) -> bool:
        """Upsert `rows`, replacing all stored rows of each key. `remove_if` marks rows as deletes.

        A `label` that is already committed is skipped, which makes retries idempotent. A commit
        with neither rows nor a label is also skipped. Returns whether a commit was made.
        """
        if label and not re.fullmatch(r"[A-Za-z0-9_-]+", label):
            raise ValueError(
                f"a label may hold only letters, digits, '_' and '-', not {label!r}"
            )
        if label and self.has(label):
            return False
        new_layers = self._write(
            rows.selectExpr(*self.columns, f"({remove_if}) IS TRUE AS _removed")
        )
        if not new_layers and not label:
            return False
        parent = self._commit()
        label = label or uuid.uuid4().hex
        if parent["label"]:
            folders.write_text_atomic(
                self.spark, self._record_path(parent["label"]), json.dumps(parent)
            )
        commit = dict(
            label=label, previous=parent["label"], first=parent["first"] or label
        )
        commit |= dict(
            added=new_layers, layers=self._compacted(parent["layers"] + new_layers)
        )
        folders.write_text_atomic(self.spark, self._record_path(), json.dumps(commit))
        return True

    def replace(
        self, keys_df: DataFrame, rows: DataFrame, label: str | None = None
    ) -> bool:
        """Like `commit`, but also delete the keys in `keys_df` that have no row in `rows`."""
        tombstones_df = keys_df.selectExpr(*self.key, "true AS _removed")
        changes_df = rows.unionByName(tombstones_df, allowMissingColumns=True)
        return self.commit(changes_df, label, remove_if="_removed")

    def changes(self, label: str) -> DataFrame:
        """Return the rows written by the commit `label`, excluding tombstones."""
        return self._live(self._scan(self._commit(label)["added"]))

    def changes_after(self, label: str | None) -> DataFrame:
        """Return the rows written after the commit `label`, or by all commits if it is None."""
        later_commits = takewhile(
            lambda commit: commit["label"] != label, self._history()
        )
        return self._live(
            self._scan([layer for commit in later_commits for layer in commit["added"]])
        )

    def read(self, as_of: str | None = None) -> DataFrame:
        """Return the current snapshot, or the snapshot at the commit labelled `as_of`."""
        return self._live(self._newest(self._commit(as_of)["layers"]))

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose first key column, such as the SKU, matches a value in `keys_df`."""
        layers = self._commit()["layers"]
        n_pages = sum(layer["rows"] for layer in layers) // _ROWS_PER_PAGE
        candidates_df = self._live(
            self._newest(layers, self._page_filter(keys_df, n_pages))
        )
        return candidates_df.join(
            keys_df.select(self.key[0]).distinct(), self.key[0], "left_semi"
        )

    def _page_filter(self, keys_df: DataFrame, n_pages: int) -> str:
        """Build a pushdown predicate covering `keys_df`, or 'true' if a full scan is faster."""
        if not n_pages:
            return "true"
        # At one key per page a full scan is fastest, so there is no need to collect more buckets.
        bucket_limit = max(n_pages, _MAX_FILTER_RANGES + 1)
        buckets = (
            keys_df.select(self._bucket())
            .distinct()
            .limit(bucket_limit)
            .toArrow()[0]
            .to_numpy()
        )
        if len(buckets) == bucket_limit:
            return "true"
        ranges = _compute_covering_ranges(np.sort(buckets), _MAX_RANGES)
        n_pages_read = sum(
            1 + n_pages * (high - low) / _NUM_BUCKETS for low, high in ranges
        )
        return (
            _build_range_predicate(ranges)
            if len(ranges) <= _MAX_FILTER_RANGES or n_pages_read <= n_pages / 2
            else "true"
        )

    def _compacted(self, layers: list[dict]) -> list[dict]:
        """Compact layers, starting from the oldest that is no larger than all newer ones combined.

        A row's layer thus roughly doubles with each rewrite, and the layer count stays logarithmic.
        """
        sizes = [layer["rows"] for layer in layers]
        start_indices = [
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        ]
        if len(layers) <= FREE_LAYERS or not start_indices:
            return layers
        older_layers = layers[: start_indices[0]]
        merged_df = self._newest(layers[start_indices[0] :])
        return older_layers + self._write(
            merged_df if older_layers else merged_df.filter("NOT _removed")
        )

    def _write(self, rows: DataFrame) -> list[dict]:
        """Write `rows` as a layer, range-partitioned and sorted by bucket. Skip empty input."""
        rows = rows.withColumn("_bucket", self._bucket())
        try:
            layer = {
                "name": f"layer-{uuid.uuid4().hex}",
                "rows": rows.persist().count(),
            }
            if not layer["rows"]:
                return []
            n_files = math.ceil(layer["rows"] / _ROWS_PER_FILE)
            (
                rows.repartitionByRange(n_files, "_bucket", *self.key)
                .sortWithinPartitions("_bucket", *self.key)
                .write.option("parquet.page.row.count.limit", _ROWS_PER_PAGE)
                .parquet(posixpath.join(self.folder, layer["name"]))
            )
            return [layer]
        finally:
            rows.unpersist()

    def _newest(self, layers: list[dict], predicate: str = "true") -> DataFrame:
        """Return each key's rows from the latest layer that contains it, including tombstones."""
        if len(layers) < 2 or not self.key:
            return self._scan(layers).filter(predicate)
        base_df, *delta_dfs = (
            self._scan([layer]).filter(predicate) for layer in layers
        )
        indexed_dfs = (
            df.withColumn("_layer", lit(i)) for i, df in enumerate(delta_dfs)
        )
        changes_df = reduce(DataFrame.unionByName, indexed_dfs)
        can_broadcast = (
            sum(layer["rows"] for layer in layers[1:]) <= _MAX_BROADCAST_ROWS
        )
        unchanged_df = base_df.join(
            changes_df if can_broadcast else changes_df.hint("merge"),
            self.key,
            "left_anti",
        )
        if len(delta_dfs) > 1:
            latest_layer = F.max("_layer").over(Window.partitionBy(self.key))
            changes_df = changes_df.withColumn("_newest", latest_layer).filter(
                "_layer = _newest"
            )
        return unchanged_df.unionByName(changes_df.drop("_layer", "_newest"))

    def _scan(self, layers: list[dict]) -> DataFrame:
        schema = f"{self.schema}, _removed boolean, _bucket int"
        paths = [posixpath.join(self.folder, layer["name"]) for layer in layers]
        if not paths:
            return folders.empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _live(self, df: DataFrame) -> DataFrame:
        return df.filter("NOT _removed").selectExpr(*self.columns)

    def _bucket(self):
        return pmod(F.hash(*self.key[:1] or self.columns), lit(_NUM_BUCKETS))

    def _commit(self, label: str | None = None) -> dict | None:
        """Read the metadata of commit `label` (default: the latest), or None if it is unknown."""
        latest = folders.read_json(self.spark, self._record_path())
        latest = latest or dict(label=None, first=None, layers=[])
        if label in (None, latest["label"]):
            return latest
        return folders.read_json(self.spark, self._record_path(label))

    def _history(self) -> Iterator[dict]:
        label = self.last_label()
        while label:
            yield (commit := self._commit(label))
            label = commit["previous"]

    def _record_path(self, label: str | None = None) -> str:
        return posixpath.join(
            self.folder, f"commits/{label}.json" if label else folders.CURRENT
        )


def _compute_covering_ranges(
    buckets: np.ndarray, n_ranges: int
) -> list[tuple[int, int]]:
    """Cover the sorted buckets with up to `n_ranges` inclusive ranges, split at the widest gaps."""
    gap_indices = np.sort(np.argsort(-np.diff(buckets))[: n_ranges - 1])
    groups = np.split(buckets, gap_indices + 1) if len(buckets) else []
    return [(int(group[0]), int(group[-1])) for group in groups]


def _build_range_predicate(ranges: list[tuple[int, int]]) -> str:
    """Build a predicate nested like a binary search, so each row is tested against few ranges.

    A long IN list would be pushed down to Parquet as only its minimum and maximum values.
    """

    def build_gap_predicate(subranges: list[tuple[int, int]]) -> str:
        if len(subranges) == 1:
            return ""
        lower = subranges[: len(subranges) // 2]
        upper = subranges[len(subranges) // 2 :]
        lower_predicate = f"_bucket <= {lower[-1][1]}{build_gap_predicate(lower)}"
        return f" AND ({lower_predicate} OR _bucket >= {upper[0][0]}{build_gap_predicate(upper)})"

    if not ranges:
        return "false"
    return f"_bucket >= {ranges[0][0]} AND _bucket <= {ranges[-1][1]}{build_gap_predicate(ranges)}"
