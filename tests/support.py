"""Test helpers for building small input tables and comparing results."""

import json
import uuid
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from demandkit.plans import sql
from demandkit.sources.keyed_table import KeyedTable

LONG = pa.int64()
INT = pa.int32()
TEXT = pa.string()
REAL = pa.float64()
TIME = pa.timestamp("us")
DELIVERY_COLUMNS = dict(file_id=LONG, body=TEXT, file_name=TEXT, received_at=TIME)
TABLE_SCHEMAS = {
    "weekly_sales": dict(
        row_no=LONG,
        sku=TEXT,
        iso_week=INT,
        sales=REAL,
        unit_price=REAL,
        store_count=INT,
        loaded_at=TIME,
    ),
    "weekly_promos": dict(
        row_no=LONG,
        ean=TEXT,
        iso_week=INT,
        promo_flag=INT,
        discount_pct=REAL,
        loaded_at=TIME,
    ),
    "season_calendar": dict(row_no=LONG, iso_week=INT, season=TEXT),
    "sales_restatements": dict(
        change_id=LONG,
        sku=TEXT,
        iso_week=INT,
        sales=REAL,
        withdrawn=pa.bool_(),
        changed_at=TIME,
        reason=TEXT,
    ),
    "sales_files": DELIVERY_COLUMNS,
    "promo_files": DELIVERY_COLUMNS,
    "season_files": DELIVERY_COLUMNS,
    "lineitem": dict(l_orderkey=LONG, l_partkey=LONG, l_shipdate=TIME, l_quantity=REAL),
    "orders": dict(o_orderkey=LONG, o_orderdate=TIME),
    "part": dict(p_partkey=LONG, p_brand=TEXT, p_type=TEXT),
}
COLUMN_DEFAULTS = dict.fromkeys(
    ["loaded_at", "changed_at", "received_at"], datetime(2020, 1, 1)
)
COLUMN_DEFAULTS["file_name"] = "feed.csv"


def weeks(count, start=date(2020, 1, 1)):
    """Return `count` consecutive ISO weeks as YYYYWW integers."""
    days = (start + timedelta(weeks=k) for k in range(count))
    return [day.isocalendar().year * 100 + day.isocalendar().week for day in days]


def add_row_ids(rows, start=1):
    """Prepend a sequential ID to each row."""
    return [(row_id, *row) for row_id, row in enumerate(rows, start)]


def add_file(folder, table, rows):
    """Append one Parquet file to a table. Each row is a tuple of the table's leading columns."""
    records = [COLUMN_DEFAULTS | dict(zip(TABLE_SCHEMAS[table], row)) for row in rows]
    path = Path(folder, f"{table}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(records, pa.schema(TABLE_SCHEMAS[table]))
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    pq.write_table(arrow_table, path / "_incomplete")
    (path / "_incomplete").rename(path / f"{uuid.uuid4().hex}.parquet")


def write_tables(folder, **tables):
    """Write all input tables, leaving unspecified ones empty, and return the folder path."""
    for table in TABLE_SCHEMAS:
        add_file(folder, table, tables.get(table, []))
    return str(folder)


def make_series_tables(sales, promos=None, seasons=None):
    """Build input rows from per-SKU value lists, aligning all series to end in the same week."""
    iso_weeks = weeks(max(map(len, sales.values())))

    def to_rows(series_by_sku):
        return add_row_ids(
            (sku, week, value)
            for sku, values in series_by_sku.items()
            for week, value in zip(iso_weeks[len(iso_weeks) - len(values) :], values)
        )

    calendar = add_row_ids(zip(weeks(len(seasons)), seasons)) if seasons else []
    return dict(
        weekly_sales=to_rows(sales),
        weekly_promos=to_rows(promos or {}),
        season_calendar=calendar,
    )


@contextmanager
def interruptible():
    """Yield a mutable set of table folders that raise InterruptedError just before a commit."""
    original_commit = KeyedTable.commit
    blocked_folders = set()

    def commit_or_raise(table, *args, **kwargs):
        if table.folder in blocked_folders:
            raise InterruptedError
        return original_commit(table, *args, **kwargs)

    with mock.patch.object(KeyedTable, "commit", commit_or_raise):
        yield blocked_folders


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_plan_metrics(df, node_name, metric, mentioning=""):
    """Execute `df` and return `metric` for each `node_name` plan node containing `mentioning`."""
    df.toArrow()
    values = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName().startswith(node_name) and mentioning in node.toString():
            values.append(node.metrics().apply(metric).value())
        stack += [node.children().apply(k) for k in range(node.children().size())]
    return values


def count_scanned_rows(df, mentioning=""):
    """Execute `df` and return the number of rows read by its Parquet scans."""
    return sum(collect_plan_metrics(df, "Scan parquet", "numOutputRows", mentioning))


@contextmanager
def recorded(owner, name):
    """Spy on `owner.name`, yielding a list that collects (*args, result) for each call."""
    original, calls = getattr(owner, name), []

    def spy(*args, **kwargs):
        calls.append((*args, result := original(*args, **kwargs)))
        return result

    with mock.patch.object(owner, name, spy):
        yield calls


def read_published_table(job_folder, name):
    """Read a published CSV table as an external consumer would, using only the CURRENT manifest."""
    table = json.loads(Path(job_folder, "CURRENT").read_text())["tables"][name]
    files = Path(job_folder, table["path"]).glob("*/*.csv")
    return pd.concat(pd.read_csv(file, converters={"sku": str}) for file in files)


def run_reference_sql(name, folder):
    """Run a job's reference SQL in DuckDB and return the sorted result."""
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            path = Path(folder, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        return to_sorted_pandas(pa.table(conn.sql(sql.build_query(name))))


def to_sorted_pandas(df):
    """Convert a Spark, Arrow or pandas table to pandas, sorted by non-float, then float columns."""
    if isinstance(df, DataFrame):
        df = df.toArrow()
    if isinstance(df, pa.Table):
        df = df.to_pandas()
    sort_columns = sorted(df.columns, key=lambda column: df[column].dtype.kind == "f")
    return df.sort_values(sort_columns, ignore_index=True)


def assert_tables_equal(actual, expected, tolerance=1e-7):
    """Assert that two tables have the same columns and rows, ignoring row order."""
    pd.testing.assert_frame_equal(
        to_sorted_pandas(actual),
        to_sorted_pandas(expected),
        check_dtype=False,
        rtol=tolerance / 100,
        atol=tolerance,
    )


def get_sales_by_sku(folder):
    """Return each SKU's ordered sales series, computed by the panel's reference SQL."""
    panel = run_reference_sql("prepare_panel", folder)
    return {sku: group.sales.to_numpy() for sku, group in panel.groupby("sku")}
