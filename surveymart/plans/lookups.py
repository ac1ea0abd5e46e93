"""Dimension lookups for staged rows, and anti-joins that exclude records that are already loaded.

The feed's ids are not stored in the star schema, so rows are matched on natural keys: surveys by name and window
end, questions by stem, options by text and respondents by participant id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveymart.functions.parsing import sentiment
from surveymart.functions.text import fold, person_key
from surveymart.operators.joins import lookup_join, skew_safe_join
from surveymart.settings import LoadSettings

# The staged columns that identify a survey.
WINDOW_COLUMNS = ("pulse_name", "pulse_window_end_date")


def filter_system_surveys(surveys: DataFrame, settings: LoadSettings) -> DataFrame:
    """Return the surveys from the feed's source system, in any category."""
    return surveys.filter(fold("source_system") == fold(F.lit(settings.source_system)))


def filter_feed_surveys(surveys: DataFrame, settings: LoadSettings) -> DataFrame:
    """Return the surveys with the feed's source system and category. The load never modifies any others."""
    return filter_system_surveys(surveys, settings).filter(
        fold("category") == fold(F.lit(settings.category))
    )


def filter_recent_surveys(surveys: DataFrame, settings: LoadSettings) -> DataFrame:
    """Return the feed's surveys that are still open or that closed within the look-back period."""
    return filter_feed_surveys(surveys, settings).filter(
        settings.is_recent("window_end")
    )


def filter_staged_surveys(surveys: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the surveys whose window end appears in ``staged``. The batch cannot affect any others."""
    window_ends = staged.select("pulse_window_end_date").distinct()
    return lookup_join(
        surveys, window_ends, {"pulse_window_end_date": "window_end"}, "left_semi"
    )


def filter_by_surveys(df: DataFrame, surveys: DataFrame) -> DataFrame:
    """Return the rows whose ``survey_key`` is in ``surveys``."""
    return lookup_join(
        df, surveys.select("survey_key"), {"survey_key": "survey_key"}, "left_semi"
    )


def is_plain_scale() -> Column:
    """Check that ``response_type`` is not null and is not a reverse scale."""
    return ~F.lower("response_type").contains("reverse")


def resolve_response_type(settings: LoadSettings) -> Column:
    """Return the staged question's configured response type override, falling back to ``response_type``."""
    question_id = F.col("responses_question_id")
    overrides = [
        F.when(question_id == qid, override)
        for qid, override in settings.response_type_overrides.items()
    ]
    return F.coalesce(*overrides, "response_type")


def with_survey_key(
    staged: DataFrame, surveys: DataFrame, how: str = "inner"
) -> DataFrame:
    """Look up ``survey_key`` by pulse name and window end, returning one row per match."""
    lookup = surveys.select(
        "survey_key", fold("survey_name").alias("name"), "window_end"
    )
    return lookup_join(
        staged,
        lookup,
        {"window_end": "pulse_window_end_date", "name": fold("pulse_name")},
        how,
    )


def with_response_type(
    staged: DataFrame, items: DataFrame, how: str = "inner"
) -> DataFrame:
    """Look up ``response_type`` by choice text and favorability, returning one row per match."""
    lookup = items.select(
        "response_type", fold("response_orig").alias("text"), "sentiment"
    )
    join_keys = {
        "text": fold("choice"),
        "sentiment": sentiment("responses_is_favorable"),
    }
    return skew_safe_join(staged, lookup, join_keys, how)


def with_question_key(
    df: DataFrame, questions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Look up ``question_key`` by ``survey_key`` and question stem, returning one row per match."""
    lookup = questions.select(
        "question_key", "survey_key", fold("question").alias("stem")
    )
    return lookup_join(
        df, lookup, {"survey_key": "survey_key", "stem": fold("responses_stem")}, how
    )


def with_respondent_key(df: DataFrame, respondents: DataFrame) -> DataFrame:
    """Look up the stored ``respondent_key`` by ``survey_key`` and participant, returning one row per match.

    Duplicate respondents are collapsed to a count for the join, so that they cannot skew it or inflate a broadcast.
    """
    lookup = respondents.groupBy("survey_key", "respondent_key").agg(
        F.count("*").cast("int").alias("copies")
    )
    join_keys = {"survey_key": "survey_key", "person": person_key("participant_id")}
    matched = skew_safe_join(
        df, lookup.withColumn("person", person_key("respondent_key")), join_keys
    )
    return matched.withColumn(
        "respondent_key", F.explode(F.array_repeat("respondent_key", "copies"))
    ).drop("copies")


def exclude_loaded_surveys(
    staged: DataFrame, surveys: DataFrame, settings: LoadSettings
) -> DataFrame:
    """Return the rows whose survey window has no match in the survey dimension."""
    if settings.match_survey_names:
        return with_survey_key(
            staged, filter_feed_surveys(surveys, settings), "left_anti"
        )
    window_ends = filter_system_surveys(surveys, settings).select("window_end")
    return lookup_join(
        staged, window_ends, {"window_end": "pulse_window_end_date"}, "left_anti"
    )


def exclude_loaded_respondents(
    df: DataFrame, respondents: DataFrame, *, key_source: DataFrame | None = None
) -> DataFrame:
    """Return the rows whose ``survey_key`` and participant have no match in the respondent dimension."""
    loaded = respondents.select(
        "survey_key", person_key("respondent_key").alias("person")
    ).distinct()
    join_keys = {"survey_key": "survey_key", "person": person_key("participant_id")}
    return skew_safe_join(df, loaded, join_keys, "left_anti", key_source=key_source)


def exclude_loaded_items(staged: DataFrame, items: DataFrame) -> DataFrame:
    """Return the rows whose choice text has no match in the response item dimension, ignoring sentiment and value."""
    loaded = items.select(fold("response_orig").alias("text"))
    return skew_safe_join(staged, loaded, {"text": fold("choice")}, "left_anti")


def exclude_loaded_questions(df: DataFrame, questions: DataFrame) -> DataFrame:
    """Return the rows whose ``survey_key`` and stem have no match in the question dimension."""
    return with_question_key(df, questions, "left_anti")
