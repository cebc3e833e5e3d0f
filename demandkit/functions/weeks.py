"""ISO 8601 week labels, encoded as year * 100 + week."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    extract,
    lit,
    make_date,
    weekday,
    weekofyear,
    when,
)

# Inclusive range of supported week labels.
FIRST_LABEL, LAST_LABEL = 190001, 219953


def week_label(date: Column) -> Column:
    """Return the ISO week label for a date, e.g. 202053 for 2021-01-01."""
    return extract(lit("YEAROFWEEK"), date) * 100 + weekofyear(date)


def week_start_date(label: Column) -> Column:
    """Return the Monday of the given ISO week, or null if the label is invalid (e.g. 202153)."""
    # January 4 always falls in ISO week 1.
    anchor = make_date((label / 100).cast("int"), lit(1), lit(4))
    monday = date_add(anchor, (label % 100 - 1) * 7 - weekday(anchor))
    is_valid = week_label(monday) == label
    return when(label.between(FIRST_LABEL, LAST_LABEL), when(is_valid, monday))
