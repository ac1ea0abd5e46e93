"""Flatten nested submissions into one typed staging row per selected choice, without a shuffle."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from surveymart.functions.dates import day_after, leading_date, timestamp_literal
from surveymart.functions.parsing import is_rejected, parse
from surveymart.operators.flatten import explode_records
from surveymart.schemas import (
    ANSWER_PREFIX,
    CHOICE_FIELDS,
    RAW_SUBMISSION,
    STAGED_ANSWER_FIELDS,
    STAGED_FIELDS,
    SUBMISSION_FIELDS,
    TEXT,
)
from surveymart.settings import LoadSettings

RECORD_PATH = ("responses", "choices")


def get_non_string_fields(fields: Mapping[str, DataType]) -> dict[str, DataType]:
    """Return the fields that need parsing because their target type is not string."""
    return {name: data_type for name, data_type in fields.items() if data_type != TEXT}


def flatten_and_validate(submissions: DataFrame) -> DataFrame:
    """Return one staging row per selected choice, with a ``valid`` flag that is true if all of its values parsed.

    For invalid rows, ``invalid_fields`` lists the fields that failed and ``raw_values`` holds the raw text of all
    non-string fields. Answers without choices and submissions without answers produce no rows.
    """
    # Parse each nesting level before the next explode duplicates its values, which avoids most of the parsing work.
    df = _parse_fields(submissions.select(*RAW_SUBMISSION.names), SUBMISSION_FIELDS)
    df = _parse_fields(
        explode_records(df, "responses", ANSWER_PREFIX), STAGED_ANSWER_FIELDS
    )
    df = _parse_fields(explode_records(df, ANSWER_PREFIX + "choices"), CHOICE_FIELDS)

    rejection_flags = {
        name: is_rejected(_raw_column_name(name), name)
        for name in get_non_string_fields(STAGED_FIELDS)
    }
    invalid_fields = F.split(
        F.concat_ws(
            ",", *[F.when(failed, name) for name, failed in rejection_flags.items()]
        ),
        ",",
    )
    raw_values = F.map_from_arrays(
        F.lit(list(rejection_flags)), F.array(*map(_raw_column_name, rejection_flags))
    )
    return df.withColumn(
        "valid", ~reduce(operator.or_, rejection_flags.values())
    ).select(
        *STAGED_FIELDS,
        "valid",
        F.when(~F.col("valid"), invalid_fields).alias("invalid_fields"),
        F.when(~F.col("valid"), raw_values).alias("raw_values"),
    )


def _raw_column_name(name: str) -> str:
    return f"_raw_{name}"


def _parse_fields(df: DataFrame, fields: Mapping[str, DataType]) -> DataFrame:
    columns: dict[str, Column] = {}
    for name, data_type in get_non_string_fields(fields).items():
        columns[_raw_column_name(name)] = F.col(name)
        columns[name] = parse(name, data_type)
    return df.withColumns(columns)


def compute_freshness(staged: DataFrame) -> DataFrame:
    """Return one row with the high-water mark (latest staged response time) and the next extract's start date.

    Times are compared as raw strings. Both values are null if no row has a parseable date, in which case a full
    extract is needed.
    """
    has_valid_date = leading_date("responded_at").isNotNull()
    totals = staged.agg(
        F.max(F.when(has_valid_date, F.col("responded_at"))).alias("high_water_mark"),
        F.count("*").alias("staged_rows"),
        F.count_if(~has_valid_date).alias("undated_rows"),
    )
    query_date = day_after("high_water_mark").alias("query_date")
    return totals.select("high_water_mark", query_date, "staged_rows", "undated_rows")


def get_next_query_date(staged: DataFrame) -> str | None:
    """Return the extract cursor: the ``yyyy-MM-dd`` date after the latest staged response, if any, else ``None``."""
    # Group by day to parse each date once instead of once per row. The count filter stops the optimizer undoing this.
    daily_counts = staged.groupBy(
        F.substring("responded_at", 1, len("yyyy-MM-dd")).alias("responded_at")
    ).count()
    return (
        compute_freshness(daily_counts.filter(F.col("count") > 0))
        .select("query_date")
        .first()[0]
    )


def with_load_time(staged: DataFrame, settings: LoadSettings) -> DataFrame:
    """Add the run timestamp as ``last_updated``."""
    return staged.withColumn("last_updated", timestamp_literal(settings.as_of))
