"""Data quality audits of the raw feed, before staging."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from surveymart.functions.dates import leading_date, timestamp_literal
from surveymart.functions.parsing import is_rejected, is_true, parse
from surveymart.functions.text import has_content
from surveymart.operators.joins import skew_safe_join
from surveymart.operators.numbering import with_previous_number
from surveymart.plans.staging import get_non_string_fields
from surveymart.plans.submissions import (
    project_answer_fields,
    total_choice_count,
    choice_counts_per_answer,
    get_latest_versions,
)
from surveymart.schemas import (
    ANSWER_FIELDS,
    CHOICE_FIELDS,
    RAW_ANSWER,
    RAW_CHOICE,
    RAW_SUBMISSION,
    SUBMISSION_FIELDS,
)
from surveymart.sources.page_json import record_count, mask_string_values
from surveymart.sources.pages import PAGE_KEY, deduplicate_pages
from surveymart.storage.scratch import materialize

_DECLARED_FIELDS = {
    "submission": RAW_SUBMISSION.names,
    "answer": RAW_ANSWER.names,
    "choice": RAW_CHOICE.names,
}

# With strings masked as "s", a value's first character identifies its JSON type. Any other prefix is a number.
_JSON_TYPES_BY_PREFIX = {
    "s": "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def classify_pages(pages: DataFrame) -> DataFrame:
    """Classify each page as ``data``, ``end``, ``stale`` or ``unreadable`` and report the page number gap before it."""
    page_stats = pages.groupBy(*PAGE_KEY).agg(
        F.max(record_count("body")).alias("records"), F.count("*").alias("copies")
    )
    page_stats = materialize(page_stats, "pages")
    page_number = F.col("page_number")
    end_page = F.col("end_page")
    end_pages = (
        page_stats.filter(F.col("records") == 0)
        .groupBy("extract_id")
        .agg(F.min(page_number).alias("end_page"))
    )
    ordered = with_previous_number(
        page_stats, "previous_page", group="extract_id", number="page_number"
    )
    status = (
        F.when(page_number > end_page, "stale")
        .when(page_number == end_page, "end")
        .when(F.isnull("records"), "unreadable")
        .otherwise("data")
    )
    return skew_safe_join(
        ordered, end_pages, {"extract_id": "extract_id"}, "left", key_source=page_stats
    ).select(
        *PAGE_KEY,
        status.alias("status"),
        "records",
        "copies",
        F.coalesce(page_number - F.col("previous_page") - 1, page_number).alias(
            "missing_before"
        ),
        end_page.isNotNull().alias("finished"),
    )


def profile_field_types(pages: DataFrame) -> DataFrame:
    """Report each feed field's count per JSON type, how often it is absent, and whether the schema declares it."""
    shapes = materialize(_count_object_shapes(pages), "shapes")
    answers = shapes.filter(F.col("object_level") == "answer")
    shapes = shapes.union(
        answers.select(
            F.lit("choice"),
            F.explode(_parse_object_array(_parse_json_object("shape")["choices"])),
            "objects",
        )
    )

    first_character = F.substring("value", 1, 1)
    type_cases = [
        F.when(first_character == prefix, json_type)
        for prefix, json_type in _JSON_TYPES_BY_PREFIX.items()
    ]
    json_type = F.coalesce(
        F.when(F.isnull("value"), "null"), *type_cases, F.lit("number")
    )
    type_counts = (
        shapes.withColumn("members", _parse_json_object("shape"))
        .withColumn("field_name", F.explode(F.array_distinct(F.map_keys("members"))))
        .withColumn("value", F.col("members")[F.col("field_name")])
        .groupBy("object_level", "field_name", json_type.alias("json_kind"))
        .agg(F.sum("objects").alias("occurrences"))
    )
    totals = shapes.groupBy("object_level").agg(F.sum("objects").alias("objects"))
    present_count = F.sum("occurrences").over(
        Window.partitionBy("object_level", "field_name")
    )
    declared = [
        (F.col("object_level") == level) & F.col("field_name").isin(names)
        for level, names in _DECLARED_FIELDS.items()
    ]
    return type_counts.join(totals, "object_level").select(
        *type_counts.columns,
        (F.col("objects") - present_count).alias("absent"),
        reduce(operator.or_, declared).alias("declared"),
    )


def _count_object_shapes(pages: DataFrame) -> DataFrame:
    """Count submissions and answers by JSON shape. Masking strings keeps cardinality low regardless of input size."""
    masked_json = F.when(
        record_count("body").isNotNull(), mask_string_values("body", "s")
    )
    members = F.explode(F.from_json(masked_json, "array<map<string, string>>")).alias(
        "members"
    )
    submission_shape = F.to_json(
        F.transform_values("members", lambda _, value: F.substring(value, 1, 1))
    )
    shapes = F.concat(
        F.array(submission_shape),
        F.coalesce(_parse_object_array(F.col("members")["responses"]), F.array()),
    )
    level = F.when(F.col("place") == 0, "submission").otherwise("answer")
    return (
        deduplicate_pages(pages)
        .select(members)
        .select(F.posexplode(shapes).alias("place", "shape"))
        .groupBy(level.alias("object_level"), "shape")
        .agg(F.count("*").alias("objects"))
    )


def _parse_json_object(json_object: str) -> Column:
    return F.from_json(json_object, "map<string, string>")


def _parse_object_array(json_array: Column) -> Column:
    return F.filter(
        F.from_json(json_array, "array<string>"),
        lambda element: element.startswith("{"),
    )


def find_invalid_values(submissions: DataFrame) -> DataFrame:
    """Return raw values that staging cannot parse, once per submission version, with their answer and choice indexes.

    Each nesting level is validated separately and reads only its own fields. Indexes of deeper levels are set to -1.
    """
    version_key = ["id", "received_at"]
    answers = F.posexplode(
        project_answer_fields(*get_non_string_fields(ANSWER_FIELDS))
    ).alias("answer_index", "answer")
    choice_lists = F.posexplode("responses.choices").alias("answer_index", "choices")
    choices = F.posexplode("choices").alias("choice_index", "picked")
    rejected_by_level = [
        _find_rejected_values(submissions, SUBMISSION_FIELDS),
        _find_rejected_values(
            submissions.select(*version_key, answers).select("*", "answer.*"),
            ANSWER_FIELDS,
        ),
        _find_rejected_values(
            submissions.select(*version_key, choice_lists)
            .select("*", choices)
            .select("*", "picked.*"),
            CHOICE_FIELDS,
        ),
    ]
    return reduce(DataFrame.union, rejected_by_level).distinct()


def _find_rejected_values(df: DataFrame, fields: Mapping[str, DataType]) -> DataFrame:
    rejected = {
        name: is_rejected(name, parse(name, dtype))
        for name, dtype in get_non_string_fields(fields).items()
    }
    index_cols = [
        name if name in df.columns else F.lit(-1).alias(name)
        for name in ("answer_index", "choice_index")
    ]
    return (
        df.filter(reduce(operator.or_, rejected.values()))
        .select(
            "id",
            "received_at",
            *index_cols,
            *[F.when(rejected[name], F.col(name)).alias(name) for name in rejected],
        )
        .unpivot(
            ["id", "received_at", "answer_index", "choice_index"],
            list(rejected),
            "field_name",
            "raw_value",
        )
        .dropna()
    )


def find_unanswered(submissions: DataFrame) -> DataFrame:
    """Return answers without choices and empty submissions, which flattening drops. Checks latest versions only."""

    def keep_if_unanswered(answer: Column) -> Column:
        return F.when(answer["choices"] == 0, answer)

    dropped = F.transform(
        project_answer_fields(
            "question_id",
            "stem",
            "comment",
            "skipped",
            choices=choice_counts_per_answer(),
        ),
        keep_if_unanswered,
    )
    latest = get_latest_versions(
        submissions, "pulse_window_id", "participant_id", dropped.alias("dropped")
    )
    reason = (
        F.when(F.isnull("place"), "no_answers")
        .when(is_true("answer.skipped"), "skipped")
        .when(has_content("answer.comment"), "comment_only")
        .otherwise("blank")
    )
    return (
        latest.select("*", F.posexplode_outer("dropped").alias("place", "answer"))
        .filter(F.isnull("place") | F.isnotnull("answer"))
        .select(
            "id",
            F.coalesce("place", F.lit(-1)).alias("answer_index"),
            "pulse_window_id",
            "participant_id",
            "answer.question_id",
            "answer.stem",
            F.col("answer.comment").alias("comment_text"),
            reason.alias("reason"),
        )
    )


def find_missed_by_cursor(
    submissions: DataFrame, query_date: str | None, last_run: datetime
) -> DataFrame:
    """Return submissions received since the last run that an incremental extract from ``query_date`` would miss."""
    cursor = F.lit(query_date).cast("date")
    response_date = F.col("response_date")
    is_new = F.col("received_at") >= timestamp_literal(last_run)
    missed = get_latest_versions(
        submissions.filter(is_new),
        "pulse_window_id",
        leading_date("responded_at").alias("response_date"),
        total_choice_count().alias("lost_choices"),
    ).filter(cursor.isNotNull() & (response_date.isNull() | (response_date < cursor)))
    existing_ids = (
        submissions.filter(~is_new)
        .select("id")
        .distinct()
        .withColumn("resent", F.lit(True))
    )
    reason = (
        F.when(F.col("resent"), "resent")
        .when(response_date.isNull(), "undated")
        .when(response_date == F.date_sub(cursor, 1), "same_day")
        .otherwise("late")
    )
    return missed.join(existing_ids, "id", "left").select(
        "id",
        "pulse_window_id",
        "response_date",
        "received_at",
        reason.alias("reason"),
        "lost_choices",
    )
