"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    log,
    regexp_count,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return coalesce(col(column), lit(""))


def word_count(text: Column) -> Column:
    """Count the words in `text`, delimited by ASCII whitespace."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if a lambda in `body` uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def hash_exponential(*keys: Column) -> Column:
    """Hash `keys` to a deterministic, positive, exponentially distributed value with mean 1."""
    uniform = (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(2**52)
    return -log(uniform)


def pack_columns(
    rows: DataFrame, carry: Sequence[str] | None = None, **working_cols: Column
) -> DataFrame:
    """Pack the `carry` columns (default: all) into a `row` struct and add `working_cols`.

    The struct prevents name collisions between the caller's columns and the operator's.
    """
    row = struct("*") if carry is None else struct(*carry)
    return rows.select(
        row.alias("row"), *(value.alias(name) for name, value in working_cols.items())
    )


def unpack_columns(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Reverse `pack_columns` and append `result_cols`, replacing packed columns of the same name."""
    carried_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return rows.select(
        *(col("row")[name].alias(name) for name in carried_cols), *result_cols
    )
