"""Parse the three CSV feeds into typed rows, with a validation status for every line.

Input is either a table of deliveries, with each file's text in `body`, or plain files of any
size. Columns are resolved by header name, so their order may differ between files.

A parsed feed has one row per non-empty line after the header, with file_id, line_no (the header
is 1), status, the feed's typed columns (null unless the status is ok) and the raw line (null if
the status is ok). The status is the first of these that applies:

    bad_header   the header has invalid quoting or is missing a required column
    malformed    the line has invalid quoting or its field count differs from the header's
    missing_key  the product code or the week is null
    bad_week     the week isn't six digits
    bad_value    the value is non-null but can't be parsed as the feed's type
    ok
"""

from collections.abc import Callable, Mapping, Sequence
from types import MappingProxyType
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    transform,
    zeroifnull,
)

from demandkit.functions import csv_text
from demandkit.operators.ordering import scan_in_order
from demandkit.session import task_count
from demandkit.sources.folders import materialize
from demandkit.sources.runs import Run

SOURCE_ORDER = ["file_id", "line_no"]

# Delivered files are distributed across tasks in chunks of this many lines.
LINES_PER_PIECE = 2000
# Above this many extra header names, feature columns must be specified explicitly.
MAX_EXTRA_COLUMNS = 1000


class Feed(NamedTuple):
    """A feed's mapping of typed columns to header names. The last of `headers` is the value column.

    `extras` are optional numeric columns. They are null if missing or non-numeric, and never cause
    a line to be rejected.
    """

    name: str
    headers: dict[str, str]
    parse_value: Callable[[Column], Column]
    extras: Mapping[str, str] = MappingProxyType({})
    parse_extra: Callable[[Column], Column] = csv_text.parse_decimal


SALES_FEED = Feed(
    "sales",
    {"sku": "SKU", "iso_week": "ISO_week", "sales": "Sales"},
    csv_text.parse_decimal,
)
PROMO_FEED = Feed(
    "promos",
    {"sku": "EAN", "iso_week": "ISO_week", "promo_flag": "Promo_flag"},
    csv_text.parse_whole_number,
)
SEASON_FEED = Feed(
    "seasons", {"iso_week": "ISO_week", "season": "SEASON"}, lambda text: text
)


def parse_deliveries(
    files_df: DataFrame, feed: Feed, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse a table of delivered files (file_id, body), passing through the `keep` columns."""
    chunks_df = (
        files_df.filter("body IS NOT NULL")
        .selectExpr(
            "file_id", *keep, r"split(replace(body, '\r\n', '\n'), '\n') AS lines"
        )
        .selectExpr(
            "*", f"explode(sequence(1, size(lines), {LINES_PER_PIECE})) AS start"
        )
        .selectExpr(
            "file_id",
            *keep,
            "start",
            r"regexp_replace(lines[0], '^\ufeff', '') AS header",
            f"slice(lines, start, {LINES_PER_PIECE}) AS lines",
        )
        .repartition(task_count(files_df), "file_id", "start")
    )
    lines_df = (
        _with_header_indices(chunks_df, feed)
        .selectExpr("*", "posexplode(lines) AS (offset, line)")
        .withColumn("line_no", expr("start + offset"))
    )
    return _parse_lines(lines_df, feed, keep)


class CsvFiles:
    """Line reader for CSV files, folders or glob patterns. file_id starts at 1, in path order.

    Spark splits large files across tasks. Lines are numbered within each split and then offset
    by the line counts of the preceding splits, which avoids sorting the lines themselves.
    """

    def __init__(self, spark: SparkSession, paths: str | list[str]):
        self._lines = materialize(
            spark.read.text(paths, lineSep="\n").selectExpr(
                "_metadata.file_path AS path",
                "_metadata.file_block_start AS split",
                "monotonically_increasing_id() AS id",
                r"regexp_replace(value, '\r\\z', '') AS line",
            )
        )
        splits_df = materialize(
            self._lines.groupBy("path", "split").agg(
                expr("min(id) AS first_id"),
                expr("count(*) AS n_lines"),
                expr("min_by(line, id) AS header"),
            )
        )
        files_df = scan_in_order(
            splits_df.filter("split = 0").select("path", "header"), [], ["path"]
        )
        self._files = files_df.withColumnRenamed("position", "file_id")
        offset_sql = "sum(n_lines) OVER (PARTITION BY path ORDER BY split) - n_lines"
        self._shifts = splits_df.selectExpr(
            "path", "split", f"{offset_sql} + 1 - first_id AS shift"
        )

    def parse(self, feed: Feed) -> DataFrame:
        """Parse the files as `feed`."""
        split_metadata_df = self._shifts.join(
            _with_header_indices(self._files, feed), "path"
        )
        # Broadcast to avoid a shuffle. One row per split is no larger than Spark's file listing.
        lines = self._lines.join(broadcast(split_metadata_df), ["path", "split"])
        return _parse_lines(lines.withColumn("line_no", expr("id + shift")), feed)

    def further_columns(self, feed: Feed) -> dict[str, bool]:
        """Map each header name outside the feed's schema, in sorted order, to whether it's numeric.

        A column is numeric if it has non-null values on ok lines and all are finite numbers.
        """
        known_headers = [header.lower() for header in feed.headers.values()]
        extra_headers_df = (
            self._files.select(
                explode(csv_text.split_fields(col("header"))).alias("field")
            )
            .select(csv_text.unquote(col("field")).alias("name"))
            .groupBy(csv_text.ascii_lower(col("name")).alias("folded"))
            .agg(F.min("name").alias("name"))
            .filter(~col("folded").isin("", *known_headers))
        )
        names = sorted(
            row.name for row in extra_headers_df.limit(MAX_EXTRA_COLUMNS + 1).collect()
        )
        if len(names) > MAX_EXTRA_COLUMNS:
            raise ValueError(
                f"the {feed.name} files name over {MAX_EXTRA_COLUMNS} other columns"
            )
        if not names:
            return {}
        columns = {f"extra_{i}": name for i, name in enumerate(names)}
        raw_df = self.parse(
            feed._replace(extras=columns, parse_extra=lambda text: text)
        )
        counts = ((count(c), count(csv_text.parse_decimal(col(c)))) for c in columns)
        is_numeric_df = raw_df.select(
            *(
                (n_values > 0) & (n_numeric == n_values)
                for n_values, n_numeric in counts
            )
        )
        return dict(zip(names, is_numeric_df.first()))


def flag_duplicates(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add is_repeat to ok lines, true if an earlier ok line has the same values in `columns`.

    A line may have any number of duplicates, so rows are first salted to avoid skew. Only the
    first line of each salt bucket is then ranked against the first lines of the other buckets.
    """
    order_by = ", ".join(SOURCE_ORDER)
    dedup_key = ", ".join(columns)
    n_salt_buckets = 8 * task_count(lines)
    is_first = (
        f"row_number() OVER (PARTITION BY {dedup_key}, heap ORDER BY {order_by}) = 1"
    )
    return (
        lines.withColumn("heap", expr(f"pmod(hash({order_by}), {n_salt_buckets})"))
        .withColumn("heap", expr(f"IF({is_first}, -1, heap)"))
        .withColumn(
            "is_repeat", expr(f"IF(status = 'ok', heap >= 0 OR NOT {is_first}, NULL)")
        )
        .drop("heap")
    )


def store_feed(
    run: Run, lines: DataFrame, feed: Feed, skip_if: str = "false"
) -> DataFrame:
    """Write a parsed feed in a single pass and return a DataFrame over the written data.

    Lines with status ok go to the typed table `<feed>`, unless they match `skip_if`. Invalid lines
    go to the quarantine table `rejected_<feed>`.
    """
    rejected_table = f"rejected_{feed.name}"
    route_sql = f"""CASE WHEN status != 'ok' THEN '{rejected_table}'
                     WHEN {skip_if} THEN 'skipped' ELSE '{feed.name}' END"""
    columns_by_table = {
        feed.name: [*SOURCE_ORDER, *feed.headers, *feed.extras],
        rejected_table: [*SOURCE_ORDER, "status", "line"],
    }
    return run.write_routed(
        f"{feed.name}_lines", lines, expr(route_sql), columns_by_table
    )


def with_row_no(typed_df: DataFrame) -> DataFrame:
    """Replace file_id and line_no with a single order-preserving row_no, as the panel expects."""
    row_no = expr("CAST(file_id AS decimal(19)) * 1e15BD + line_no")
    return typed_df.withColumn("row_no", row_no).drop(*SOURCE_ORDER)


def _with_header_indices(files_df: DataFrame, feed: Feed) -> DataFrame:
    """Replace `header` with its field count and the index of each feed column (-1 if missing)."""
    fields = csv_text.split_fields(col("header"))
    names = transform(
        fields, lambda field: csv_text.ascii_lower(csv_text.unquote(field))
    )
    positions = {
        column: array_position("names", csv_text.ascii_lower(lit(header)))
        for column, header in {**feed.headers, **feed.extras}.items()
    }
    return (
        files_df.withColumn("names", names)
        .withColumns(
            {f"{c}_at": zeroifnull(pos).cast("int") - 1 for c, pos in positions.items()}
        )
        .selectExpr("* EXCEPT (header, names)", "array_size(names) AS width")
    )


def _parse_lines(lines: DataFrame, feed: Feed, keep: Sequence[str] = ()) -> DataFrame:
    *key_cols, value_col = feed.headers
    columns = [*feed.headers, *feed.extras]
    parsers = {"iso_week": csv_text.parse_week, value_col: feed.parse_value}
    parsers |= dict.fromkeys(feed.extras, feed.parse_extra)
    typed_cols = {
        column: f"typed_{column}" if column in parsers else column for column in columns
    }
    status_sql = f"""CASE
        WHEN least({", ".join(f"{column}_at" for column in feed.headers)}) < 0 THEN 'bad_header'
        WHEN NOT array_size(fields) <=> width THEN 'malformed'
        WHEN {" OR ".join(f"{column} IS NULL" for column in key_cols)} THEN 'missing_key'
        WHEN typed_iso_week IS NULL THEN 'bad_week'
        WHEN {typed_cols[value_col]} IS NULL AND {value_col} IS NOT NULL THEN 'bad_value'
        ELSE 'ok' END"""
    return (
        lines.filter("line_no > 1 AND line != ''")
        .withColumn("fields", csv_text.split_fields(col("line")))
        .withColumns(
            {c: csv_text.unquote(expr(f"get(fields, {c}_at)")) for c in columns}
        )
        .withColumns({c: csv_text.parse_null_tokens(col(c)) for c in columns})
        .withColumns({typed_cols[c]: parse(col(c)) for c, parse in parsers.items()})
        .withColumn("status", expr(status_sql))
        .selectExpr(
            *SOURCE_ORDER,
            *keep,
            "status",
            *(f"IF(status = 'ok', {typed_cols[c]}, NULL) AS {c}" for c in columns),
            "IF(status = 'ok', NULL, line) AS line",
        )
    )
