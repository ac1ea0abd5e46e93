"""Date and time expressions. All values are timezone-naive, so results do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from surveymart.functions.text import ColumnOrName

DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"

SCHOOL_YEAR_LABELS = ("ending", "starting", "span")


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a wall-clock datetime to a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def leading_date(text: ColumnOrName) -> Column:
    """Parse the ``yyyy-MM-dd`` prefix as a date, or return null if invalid. Any UTC offset is ignored."""
    prefix = F.substring(text, 1, len("yyyy-MM-dd"))
    return F.when(prefix.rlike(DATE_PATTERN), prefix.try_cast("date"))


def leading_timestamp(text: ColumnOrName) -> Column:
    """Parse the timestamp prefix, or return null if invalid. Fractional seconds and UTC offsets are ignored."""
    prefix = F.substring(text, 1, len("yyyy-MM-dd HH:mm:ss"))
    return F.when(
        prefix.rlike(f"{DATE_PATTERN}[ T]{TIME_PATTERN}"),
        prefix.try_cast("timestamp_ntz"),
    )


def day_after(text: ColumnOrName) -> Column:
    """Add one day to the string's date prefix and format the result as ``yyyy-MM-dd``."""
    return F.date_add(leading_date(text), 1).cast("string")


def add_weeks(timestamp: ColumnOrName, weeks: int) -> Column:
    """Add whole weeks to a timestamp, preserving the time of day."""
    return F.timestamp_add("WEEK", F.lit(weeks), timestamp)


def school_year(
    date_col: ColumnOrName, start_month: int = 7, label: str = "ending"
) -> Column:
    """Return the four-digit school year of a date.

    With the default ``start_month``, 2023-10-13 maps to 2024 for the label ``ending``, 2023 for ``starting`` and 2324
    for ``span``.
    """
    if label not in SCHOOL_YEAR_LABELS:
        raise ValueError(f"label must be one of {SCHOOL_YEAR_LABELS}, not {label!r}")
    end_year = F.year(date_col) + (F.month(date_col) >= start_month).cast("int")
    if label == "ending":
        return end_year
    start_year = end_year - 1
    return (
        start_year if label == "starting" else start_year % 100 * 100 + end_year % 100
    )
