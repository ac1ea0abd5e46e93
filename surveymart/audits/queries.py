"""Named audit queries over the tables at ``location``."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from surveymart.audits import batch, feed, warehouse
from surveymart.plans.staging import get_next_query_date
from surveymart.schemas import (
    DIM_QUESTION,
    DIM_RESPONDENT,
    DIM_RESPONSE_ITEM,
    DIM_SURVEY,
    FACT_RESPONSE,
    FEED_PAGES,
    SCHOOLS,
    STAGING,
    STUDENTS,
    SUBMISSION_NUMBERS,
    SUBMISSIONS,
)
from surveymart.settings import SNAPSHOT, LoadSettings
from surveymart.sources.tables import read_table, read_tables


def audit_feed_pages(spark: SparkSession, location: str) -> DataFrame:
    """Check landed pages for error responses, pagination gaps, stale pages and incomplete extracts."""
    return feed.classify_pages(read_table(spark, location, FEED_PAGES))


def audit_feed_fields(spark: SparkSession, location: str) -> DataFrame:
    """Detect schema drift: new fields, intermittently missing fields and inconsistent JSON types."""
    return feed.profile_field_types(read_table(spark, location, FEED_PAGES))


def validate_submissions(spark: SparkSession, location: str) -> DataFrame:
    """Find archived values that staging cannot parse, so they can be corrected at the source."""
    return feed.find_invalid_values(read_table(spark, location, SUBMISSIONS))


def staging_unanswered(spark: SparkSession, location: str) -> DataFrame:
    """Find skipped questions, comment-only answers and empty submissions, all of which are excluded from staging."""
    return feed.find_unanswered(read_table(spark, location, SUBMISSION_NUMBERS))


def audit_cursor_gap(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Find submissions that arrived or changed since the run a week ago but that the next run's cursor will skip."""
    submissions, staged = read_tables(spark, location, SUBMISSION_NUMBERS, STAGING)
    return feed.find_missed_by_cursor(
        submissions,
        get_next_query_date(staged),
        last_run=settings.as_of - timedelta(weeks=1),
    )


def profile_staging(spark: SparkSession, location: str) -> DataFrame:
    """Profile missing values and cardinality for every staged column to catch a bad extract before loading."""
    return batch.profile_columns(read_table(spark, location, STAGING))


def reconcile_staging_to_facts(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Count staged rows and the resulting fact rows by window and load outcome."""
    tables = read_tables(
        spark, location, STAGING, DIM_SURVEY, DIM_QUESTION, DIM_RESPONDENT
    )
    return batch.count_fact_outcomes(*tables, settings)


def audit_dropped_respondents(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Find staged participants who cannot be loaded as respondents, with the reason for each."""
    return batch.find_dropped_respondents(
        *read_tables(spark, location, STAGING, STUDENTS, SCHOOLS), settings
    )


def audit_survey_collisions(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Find staged pulses blocked by an existing survey with the same window end."""
    return batch.find_survey_collisions(
        *read_tables(spark, location, STAGING, DIM_SURVEY), settings
    )


def audit_scale_direction(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Flag questions whose scale is likely inverted and needs a response type override."""
    tables = read_tables(
        spark, location, STAGING, DIM_SURVEY, DIM_QUESTION, DIM_RESPONSE_ITEM
    )
    return batch.count_scale_disagreements(*tables, settings)


def infer_response_types(spark: SparkSession, location: str) -> DataFrame:
    """Propose a response type for each staged choice that has none."""
    return batch.propose_response_types(
        *read_tables(spark, location, STAGING, DIM_RESPONSE_ITEM)
    )


def audit_duplicate_keys(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Find duplicate natural keys in the survey, question and respondent dimensions."""
    return warehouse.find_duplicate_keys(
        *read_tables(spark, location, DIM_SURVEY, DIM_QUESTION, DIM_RESPONDENT),
        settings,
    )


def audit_star_orphans(spark: SparkSession, location: str) -> DataFrame:
    """Count rows orphaned by manual deletes and partial loads."""
    tables = read_tables(
        spark, location, FACT_RESPONSE, DIM_QUESTION, DIM_RESPONDENT, DIM_SURVEY
    )
    return warehouse.count_orphans(*tables)


def audit_grade_bands(spark: SparkSession, location: str) -> DataFrame:
    """Find grades that match zero or multiple schools, causing their students' answers to be dropped or duplicated."""
    return warehouse.find_ambiguous_grades(
        *read_tables(spark, location, STUDENTS, SCHOOLS)
    )


def audit_participant_case(spark: SparkSession, location: str) -> DataFrame:
    """Find distinct respondents whose IDs differ only by case."""
    return warehouse.find_id_case_collisions(
        read_table(spark, location, DIM_RESPONDENT)
    )


def audit_respondent_drift(spark: SparkSession, location: str) -> DataFrame:
    """Measure drift between the demographics captured at load time and the current roster."""
    return warehouse.measure_demographic_drift(
        *read_tables(spark, location, DIM_RESPONDENT, STUDENTS)
    )
