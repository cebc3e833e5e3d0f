"""Strict CSV line splitting and type parsing.

Spark's CSV reader silently repairs malformed quoting and applies one column order to all files.
Feeds from multiple providers need per-line validation and per-file headers, so lines are parsed
here instead.
"""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    translate,
    trim,
    when,
)

from demandkit.functions.numbers import finite_or_null

# Field values that are parsed as null.
NULL_TOKENS = ("", "NA", "NaN", "null")

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]{1,9}(?:\.0)?\z"
_WEEK_PATTERN = r"\A[0-9]{6}\z"


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE_PATTERN), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a field from `split_fields`, then trim surrounding spaces."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return trim(when(field.startswith('"'), unescaped).otherwise(field))


def parse_null_tokens(text: Column) -> Column:
    """Replace values listed in `NULL_TOKENS` with null."""
    return when(~text.isin(*NULL_TOKENS), text)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parse_week(text: Column) -> Column:
    """Parse exactly six ASCII digits as an int; null if invalid."""
    return when(text.rlike(_WEEK_PATTERN), text.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite double with optional sign, decimal point and exponent; null if invalid."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_whole_number(text: Column) -> Column:
    """Parse an int of up to nine digits with optional sign and '.0' suffix; null if invalid."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("double").try_cast("int"))
