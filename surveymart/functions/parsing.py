"""Strict parsers for the feed's string values.

Spark's built-in casts are too lenient for staging (they accept ``yes`` as a boolean and ``2024`` as a date), so
each parser validates the format first. Malformed values never raise, regardless of the session's ANSI mode: they
become null, and ``is_rejected`` distinguishes them from missing values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from surveymart.functions.dates import DATE_PATTERN, TIME_PATTERN
from surveymart.functions.text import ColumnOrName, as_column

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_TIMESTAMP_PATTERN = rf"\A{DATE_PATTERN}(?:[ T]{TIME_PATTERN})?\z"


def flag(text: ColumnOrName) -> Column:
    """Parse ``true`` or ``false`` (case-insensitive) as a boolean; return null for anything else."""
    lowercased = F.lower(text)
    return F.when(lowercased == "true", True).when(lowercased == "false", False)


def is_true(text: ColumnOrName) -> Column:
    """Check whether the string equals ``true``, ignoring case. Never returns null."""
    return F.lower(text).eqNullSafe("true")


def sentiment(is_favorable: ColumnOrName) -> Column:
    """Cast a boolean favorability flag to its warehouse encoding: 1, 0 or null."""
    return as_column(is_favorable).cast("int")


def parse(raw: ColumnOrName, data_type: DataType) -> Column:
    """Parse a raw string as ``data_type``, or return null. Surrounding spaces are trimmed for non-string types."""
    if isinstance(data_type, StringType):
        return as_column(raw)
    trimmed = F.trim(raw)
    if isinstance(data_type, BooleanType):
        return flag(trimmed)
    if isinstance(data_type, IntegralType):
        return F.when(
            trimmed.rlike(_INTEGER_PATTERN), trimmed.try_cast(data_type.simpleString())
        )
    if isinstance(data_type, TimestampNTZType):
        return F.when(
            trimmed.rlike(_TIMESTAMP_PATTERN),
            trimmed.try_cast(data_type.simpleString()),
        )
    raise TypeError(f"no parser for {data_type.simpleString()}")


def is_rejected(raw: ColumnOrName, parsed: ColumnOrName) -> Column:
    """Check whether ``raw`` failed to parse. Null and blank inputs are missing, not rejected. Never returns null."""
    return F.isnull(parsed) & F.isnotnull(raw) & (F.trim(raw) != "")
