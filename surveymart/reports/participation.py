"""Student survey participation and non-response, measured against the current roster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveymart.functions.dates import timestamp_literal
from surveymart.functions.text import fold, to_roster_id
from surveymart.operators.joins import skew_safe_join
from surveymart.plans import lookups, roster
from surveymart.settings import LoadSettings


def compute_rates_by_school(
    surveys: DataFrame,
    respondents: DataFrame,
    students: DataFrame,
    schools: DataFrame,
    settings: LoadSettings,
) -> DataFrame:
    """Compute the share of enrolled students who responded per student survey and school, including zero rates."""
    student_surveys = _filter_student_surveys(surveys, settings)
    enrollments = roster.get_enrollments(students, schools, settings)
    participant_counts = (
        _get_participants(respondents, student_surveys)
        .join(enrollments, "student_id")
        .groupBy("survey_key", "school_id")
        .count()
    )
    survey_keys = student_surveys.agg(F.collect_list("survey_key")).scalar()
    return (
        enrollments.groupBy("school_id")
        .agg(F.count("*").alias("enrolled"))
        .withColumn("survey_keys", survey_keys)
        .select(F.explode("survey_keys").alias("survey_key"), "school_id", "enrolled")
        .join(participant_counts, ["survey_key", "school_id"], "left")
        .select(
            "survey_key",
            "school_id",
            "enrolled",
            F.zeroifnull("count").alias("responded"),
        )
        .withColumn("participation_rate", F.col("responded") / F.col("enrolled"))
    )


def find_students_to_remind(
    surveys: DataFrame,
    respondents: DataFrame,
    students: DataFrame,
    schools: DataFrame,
    settings: LoadSettings,
) -> DataFrame:
    """Return students who have not answered a survey that is open at ``as_of`` and has respondents at their school."""
    is_open = timestamp_literal(settings.as_of).between(
        F.col("window_start"), F.col("window_end")
    )
    open_surveys = (
        _filter_student_surveys(surveys, settings)
        .filter(is_open)
        .select("survey_key", "window_end")
    )
    participating_schools = (
        lookups.filter_by_surveys(respondents, open_surveys)
        .select("survey_key", "school_id")
        .distinct()
    )
    return (
        skew_safe_join(
            roster.get_enrollments(students, schools, settings),
            participating_schools,
            {"school_id": "school_id"},
        )
        .join(
            _get_participants(respondents, open_surveys),
            ["survey_key", "student_id"],
            "left_anti",
        )
        .join(open_surveys, "survey_key")
        .select("survey_key", "school_id", "student_id", "window_end")
    )


def _filter_student_surveys(surveys: DataFrame, settings: LoadSettings) -> DataFrame:
    return lookups.filter_feed_surveys(surveys, settings).filter(
        fold("audience") == "students"
    )


def _get_participants(respondents: DataFrame, surveys: DataFrame) -> DataFrame:
    survey_respondents = lookups.filter_by_surveys(respondents, surveys)
    return survey_respondents.select(
        "survey_key", to_roster_id("local_id").alias("student_id")
    ).distinct()
