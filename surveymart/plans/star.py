"""Build the rows to insert into each star schema table from a staged batch.

Dimensions are insert-only. Each dimension plan first deduplicates staging on the few columns it needs, so its joins
run at respondent, question or option grain instead of answer grain.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveymart.functions.dates import school_year
from surveymart.functions.parsing import sentiment
from surveymart.operators.distinct import deduplicate_normalized
from surveymart.operators.flatten import conform_to_schema
from surveymart.operators.numbering import with_surrogate_keys
from surveymart.plans import lookups, roster
from surveymart.plans.lookups import WINDOW_COLUMNS
from surveymart.schemas import (
    DEMOGRAPHICS,
    DIM_QUESTION,
    DIM_RESPONDENT,
    DIM_RESPONSE_ITEM,
    DIM_SURVEY,
    FACT_RESPONSE,
    SCHOOLS,
    STUDENTS,
    Table,
)
from surveymart.settings import LoadSettings

TableReader = Callable[[Table], DataFrame]

# Tables that get the same rows from the output of ``summarize_batch`` as from the full batch.
SUMMARY_DERIVED_TABLES = (DIM_SURVEY, DIM_RESPONSE_ITEM, DIM_QUESTION)

_SURVEY_COLUMNS = (*WINDOW_COLUMNS, "pulse_respondent_type", "pulse_window_start_date")
_QUESTION_COLUMNS = ("responses_question_id", "responses_stem", "responses_dimension")
_OPTION_COLUMNS = ("choice", "responses_is_favorable", "number")


def summarize_batch(staged: DataFrame) -> DataFrame:
    """Return the batch's distinct combinations of survey window, question and selected option."""
    return staged.select(
        *_SURVEY_COLUMNS, *_QUESTION_COLUMNS, *_OPTION_COLUMNS
    ).distinct()


def get_staged_windows(staged: DataFrame) -> DataFrame:
    """Return the batch's distinct survey windows, without normalizing text."""
    return staged.select(*_SURVEY_COLUMNS).distinct()


def to_survey_rows(windows: DataFrame, settings: LoadSettings) -> DataFrame:
    """Map staged survey windows to the survey dimension schema."""
    return conform_to_schema(
        windows,
        DIM_SURVEY.schema,
        survey_name=F.col("pulse_name"),
        audience=F.col("pulse_respondent_type"),
        window_start=F.col("pulse_window_start_date"),
        window_end=F.col("pulse_window_end_date"),
        school_year=school_year(
            "pulse_window_end_date",
            settings.school_year_start_month,
            settings.school_year_label,
        ),
        source_system=F.lit(settings.source_system),
        category=F.lit(settings.category),
        currently_active=F.lit(0),
    )


def build_new_surveys(
    staged: DataFrame, surveys: DataFrame, settings: LoadSettings
) -> DataFrame:
    """Return the batch's survey windows that are not loaded yet, with new surrogate keys."""
    new_surveys = deduplicate_normalized(
        lookups.exclude_loaded_surveys(get_staged_windows(staged), surveys, settings)
    )
    return to_survey_rows(
        with_surrogate_keys(new_surveys, "survey_key", surveys), settings
    )


def build_new_respondents(
    staged: DataFrame,
    surveys: DataFrame,
    students: DataFrame,
    schools: DataFrame,
    respondents: DataFrame,
    settings: LoadSettings,
) -> DataFrame:
    """Return the batch's new respondents per survey, enriched with school and demographics from the current roster.

    Participants without a roster entry at a reported school are dropped. Those with no matching survey get a null
    ``survey_key``.
    """
    feed_surveys = lookups.filter_feed_surveys(surveys, settings)
    answers = staged.select(
        *WINDOW_COLUMNS, "participant_id", "pulse_respondent_type", "display_id"
    )
    new_respondents = lookups.exclude_loaded_respondents(
        lookups.with_survey_key(answers.distinct(), feed_surveys, "left"),
        lookups.filter_by_surveys(
            respondents, lookups.filter_staged_surveys(feed_surveys, staged)
        ),
        key_source=lookups.with_survey_key(answers, feed_surveys, "left"),
    )
    enrolled = roster.join_schools(
        roster.join_students(new_respondents, students, key_source=answers),
        schools.filter(roster.is_reported_school(settings)),
    )
    respondent_rows = enrolled.select(
        F.col("participant_id").alias("respondent_key"),
        F.col("display_id").alias("local_id"),
        "survey_key",
        "school_id",
        F.col("school_name").alias("school"),
        F.col("pulse_respondent_type").alias("audience"),
        *[F.col(source).alias(attribute) for attribute, source in DEMOGRAPHICS.items()],
    )
    return conform_to_schema(
        deduplicate_normalized(respondent_rows, case_sensitive=["respondent_key"]),
        DIM_RESPONDENT.schema,
    )


def build_new_response_items(staged: DataFrame, items: DataFrame) -> DataFrame:
    """Return the batch's answer options whose text is not loaded yet. ``response_type`` is left for manual entry."""
    options = staged.select(*_OPTION_COLUMNS).distinct()
    new_items = lookups.exclude_loaded_items(options, items).select(
        F.col("choice").alias("response_orig"),
        sentiment("responses_is_favorable").alias("sentiment"),
        F.col("number").alias("item_value"),
    )
    return conform_to_schema(
        deduplicate_normalized(new_items), DIM_RESPONSE_ITEM.schema
    )


def build_new_questions(
    staged: DataFrame,
    surveys: DataFrame,
    items: DataFrame,
    questions: DataFrame,
    settings: LoadSettings,
) -> DataFrame:
    """Return each survey's questions that are not loaded yet, with new surrogate keys.

    A question's scale is derived from its selected options, so the question is excluded until one of them has a
    plain (non-reversed) response type. Overrides are applied only after that filter.
    """
    question_options = staged.select(
        *WINDOW_COLUMNS, *_QUESTION_COLUMNS, "choice", "responses_is_favorable"
    ).distinct()
    typed_options = lookups.with_response_type(
        question_options, items.filter(lookups.is_plain_scale())
    )
    keyed_options = lookups.with_survey_key(
        typed_options, lookups.filter_feed_surveys(surveys, settings), "left"
    )
    new_questions = lookups.exclude_loaded_questions(keyed_options, questions).select(
        "survey_key",
        F.col("responses_stem").alias("question"),
        F.col("responses_dimension").alias("question_domain"),
        lookups.resolve_response_type(settings).alias("response_type"),
    )
    return conform_to_schema(
        with_surrogate_keys(
            deduplicate_normalized(new_questions), "question_key", questions
        ),
        DIM_QUESTION.schema,
        department=F.lit(settings.department),
    )


def build_new_facts(
    staged: DataFrame,
    surveys: DataFrame,
    questions: DataFrame,
    respondents: DataFrame,
    settings: LoadSettings,
) -> DataFrame:
    """Return fact rows for the batch's answers to recent surveys, where the question and respondent are loaded.

    Rows are not deduplicated against existing facts, and duplicate join keys in a dimension fan out to multiple facts.
    """
    recent_surveys = lookups.filter_recent_surveys(surveys, settings)
    answers = staged.select(
        *WINDOW_COLUMNS, "participant_id", "responses_stem", "choice"
    )
    keyed_answers = lookups.with_question_key(
        lookups.with_survey_key(answers, recent_surveys), questions
    )
    matched_answers = lookups.with_respondent_key(
        keyed_answers, lookups.filter_by_surveys(respondents, recent_surveys)
    )
    return conform_to_schema(
        matched_answers, FACT_RESPONSE.schema, response_orig=F.col("choice")
    )


def build_new_rows(
    table: Table, staged: DataFrame, read_table: TableReader, settings: LoadSettings
) -> DataFrame:
    """Return the rows to insert into one star schema table, using ``read_table`` to read the current tables."""
    if table == DIM_SURVEY:
        return build_new_surveys(staged, read_table(DIM_SURVEY), settings)
    if table == DIM_RESPONDENT:
        return build_new_respondents(
            staged,
            read_table(DIM_SURVEY),
            read_table(STUDENTS),
            read_table(SCHOOLS),
            read_table(DIM_RESPONDENT),
            settings,
        )
    if table == DIM_RESPONSE_ITEM:
        return build_new_response_items(staged, read_table(DIM_RESPONSE_ITEM))
    if table == DIM_QUESTION:
        return build_new_questions(
            staged,
            read_table(DIM_SURVEY),
            read_table(DIM_RESPONSE_ITEM),
            read_table(DIM_QUESTION),
            settings,
        )
    if table == FACT_RESPONSE:
        return build_new_facts(
            staged,
            read_table(DIM_SURVEY),
            read_table(DIM_QUESTION),
            read_table(DIM_RESPONDENT),
            settings,
        )
    raise ValueError(f"{table.name} is not a table of the star schema")
