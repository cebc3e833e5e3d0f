"""Input table schemas, with batch and streaming readers that validate against them."""

import posixpath
import re
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import NumericType

from demandkit.sources.folders import is_folder

# Source types that can be cast to each declared type. A week that overflows an int fails the job.
_INTEGER_TYPES = "tinyint|smallint|int|bigint"
_COMPATIBLE_TYPE_PATTERNS = {
    "string": rf"{_INTEGER_TYPES}|decimal\(\d+,0\)",
    "double": rf"{_INTEGER_TYPES}|float|decimal\(.*\)",
    "bigint": _INTEGER_TYPES,
    "int": _INTEGER_TYPES,
}
# Identifies a row's source file by path, size and mtime, so a rewritten file gets a new version.
FILE_VERSION_EXPR = """concat_ws(' ', _metadata.file_path, _metadata.file_size,
                           unix_millis(_metadata.file_modification_time))"""


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


@dataclass(frozen=True)
class InputTable:
    """A Parquet file or folder named `<name>.parquet`, with at least the given columns."""

    name: str
    columns: dict[str, str]

    @property
    def schema(self) -> str:
        """The declared schema as a DDL string."""
        return ", ".join(f"{column} {dtype}" for column, dtype in self.columns.items())

    def plus(self, **columns: str) -> "InputTable":
        """Return a copy of this table definition with additional required columns."""
        return InputTable(self.name, self.columns | columns)

    def check(self, df: DataFrame) -> DataFrame:
        """Validate `df`'s schema, casting narrower numbers and numeric codes to the declared types.

        Raises `SchemaError` listing every column that is missing or has an incompatible type.
        """
        actual_types = {
            column: dict(df.dtypes).get(column, "absent") for column in self.columns
        }
        mismatched = {
            name: expected
            for name, expected in self.columns.items()
            if actual_types[name] != expected
        }
        errors = [
            f"{column} should be {expected} but is {actual_types[column]}"
            for column, expected in mismatched.items()
            if not re.fullmatch(
                _COMPATIBLE_TYPE_PATTERNS.get(expected, ""), actual_types[column]
            )
        ]
        if errors:
            raise SchemaError(f"{self.name}: {'; '.join(errors)}")
        casts = {
            column: df[column].cast(expected) for column, expected in mismatched.items()
        }
        return df.withColumns(casts) if casts else df

    def further_numbers(self, df: DataFrame) -> list[str]:
        """Return the names of the numeric columns in `df` that are not in the declared schema."""
        numeric_cols = (
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        )
        return [name for name in numeric_cols if name not in self.columns]

    def read(
        self, spark: SparkSession, data_dir: str, only: list[str] | None = None
    ) -> DataFrame:
        """Read and validate the table, keeping any extra columns.

        `only` restricts the read to the given file versions, as returned by `files`.
        """
        df = spark.read.parquet(self._path(data_dir))
        return self.check(
            df if only is None else df.filter(expr(FILE_VERSION_EXPR).isin(only))
        )

    def files(self, spark: SparkSession, data_dir: str) -> list[str]:
        """Return the `FILE_VERSION_EXPR` value of each data file, using Spark's file listing."""
        files_df = spark.read.format("binaryFile").load(self._path(data_dir))
        return files_df.selectExpr(FILE_VERSION_EXPR).toArrow()[0].to_pylist()

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int = 5000
    ) -> DataFrame:
        """Read the declared columns as a stream that picks up new files as they arrive.

        A backlog is processed `files_per_batch` files at a time, so a restart repeats little work.
        """
        try:
            source_schema = (
                spark.read.parquet(self._path(data_dir)).select(*self.columns).schema
            )
        except AnalysisException as exc:
            if exc.getCondition() not in ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND"):
                raise
            source_schema = self.schema
        reader = spark.readStream.schema(source_schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        if is_folder(spark, self._path(data_dir)):
            return self.check(reader.parquet(self._path(data_dir)))
        # The file stream source requires a folder or a glob, so match a single file with a glob.
        return self.check(
            reader.parquet(posixpath.join(data_dir, f"{{{self.name}}}.parquet"))
        )

    def _path(self, data_dir: str) -> str:
        return posixpath.join(data_dir, f"{self.name}.parquet")


SALES = InputTable(
    "weekly_sales",
    {"row_no": "bigint", "sku": "string", "iso_week": "int", "sales": "double"},
)
PROMOS = InputTable(
    "weekly_promos",
    {"row_no": "bigint", "ean": "string", "iso_week": "int", "promo_flag": "int"},
)
CALENDAR = InputTable(
    "season_calendar", {"row_no": "bigint", "iso_week": "int", "season": "string"}
)
RESTATEMENTS = InputTable(
    "sales_restatements",
    {
        "change_id": "bigint",
        "sku": "string",
        "iso_week": "int",
        "sales": "double",
        "withdrawn": "boolean",
        "reason": "string",
        "changed_at": "timestamp_ntz",
    },
)
ORDER_LINES = InputTable("lineitem", {"l_partkey": "bigint", "l_quantity": "double"})
ORDERS = InputTable("orders", {"o_orderkey": "bigint"})
PRODUCTS = InputTable(
    "part", {"p_partkey": "bigint", "p_brand": "string", "p_type": "string"}
)

_DELIVERY_COLUMNS = {"file_id": "bigint", "file_name": "string", "body": "string"}
SALES_FILES = InputTable("sales_files", _DELIVERY_COLUMNS)
PROMO_FILES = InputTable("promo_files", _DELIVERY_COLUMNS)
SEASON_FILES = InputTable("season_files", _DELIVERY_COLUMNS)
