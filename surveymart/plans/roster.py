"""Roster lookups: students by student number, and schools by campus and grade."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveymart.functions.text import person_key, to_roster_id
from surveymart.operators.joins import band_join, skew_safe_join
from surveymart.settings import LoadSettings


def is_reported_school(settings: LoadSettings) -> Column:
    """Check that ``school_id`` is neither null nor excluded."""
    return F.isnotnull("school_id") & ~F.col("school_id").isin(
        list(settings.excluded_school_ids)
    )


def with_student_id(students: DataFrame) -> DataFrame:
    """Replace ``system_student_id`` with the normalized join key ``student_id``."""
    return students.withColumn("student_id", person_key("system_student_id")).drop(
        "system_student_id"
    )


def join_students(
    df: DataFrame,
    students: DataFrame,
    how: str = "inner",
    *,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to the distinct roster entries, matching ``display_id`` to the student number."""
    roster = with_student_id(students).distinct()
    return skew_safe_join(
        df,
        roster,
        {"student_id": to_roster_id("display_id")},
        how,
        key_source=key_source,
    )


def join_schools(
    students: DataFrame, schools: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join students to every school on their campus whose grade range includes their grade."""
    return band_join(
        students,
        schools,
        key=("school_key_most_recent", "school_key"),
        value="grade_level_numeric",
        between=("low_grade", "high_grade"),
        how=how,
    )


def get_enrollments(
    students: DataFrame, schools: DataFrame, settings: LoadSettings
) -> DataFrame:
    """Return the distinct ``student_id`` and ``school_id`` pairs for students at reported schools."""
    valid_students = with_student_id(students).filter(F.isnotnull("student_id"))
    return (
        join_schools(valid_students, schools.filter(is_reported_school(settings)))
        .select("student_id", "school_id")
        .distinct()
    )
