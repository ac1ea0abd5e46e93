"""Named report queries over the tables at ``location``.

Export queries write to ``output``, which must not already exist. If it is omitted, they write to a scratch directory.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from surveymart.plans.lookups import filter_feed_surveys
from surveymart.reports import (
    answers,
    favorability,
    participation,
    release,
    response_quality,
    support,
)
from surveymart.schemas import (
    DIM_QUESTION,
    DIM_RESPONDENT,
    DIM_RESPONSE_ITEM,
    DIM_SURVEY,
    FACT_RESPONSE,
    SCHOOLS,
    STUDENTS,
    SUBMISSION_NUMBERS,
    SUBMISSIONS,
)
from surveymart.settings import SNAPSHOT, LoadSettings
from surveymart.sources.tables import read_table, read_tables
from surveymart.storage.exports import export
from surveymart.storage.scratch import new_scratch_path

_SCORING_TABLES = (FACT_RESPONSE, DIM_QUESTION, DIM_RESPONDENT, DIM_RESPONSE_ITEM)
_ENROLLMENT_TABLES = (DIM_SURVEY, DIM_RESPONDENT, STUDENTS, SCHOOLS)

# Reminders go out on Monday mornings.
_MONDAY_BEFORE_SNAPSHOT = LoadSettings(as_of=datetime(2024, 1, 29, 6))


def favorability_by_school(spark: SparkSession, location: str) -> DataFrame:
    """Rank schools by favorable rate within each survey and question domain."""
    return favorability.rank_schools(*read_tables(spark, location, *_SCORING_TABLES))


def favorability_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Compare each demographic group's favorable rate with the overall survey rate."""
    return favorability.compute_demographic_gaps(
        *read_tables(spark, location, *_SCORING_TABLES)
    )


def favorability_totals(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Roll up favorability by school year, school and grade, without double-counting respondents in subtotals."""
    return favorability.compute_rollup_totals(
        *read_tables(spark, location, *_SCORING_TABLES, DIM_SURVEY), settings
    )


def favorability_trend(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Compute each school's change in favorability between successive windows of a pulse."""
    return favorability.compute_school_trend(
        *read_tables(spark, location, *_SCORING_TABLES, DIM_SURVEY), settings
    )


def lowest_questions_per_school(spark: SparkSession, location: str) -> DataFrame:
    """Return the three questions with the lowest favorable rate per school and survey."""
    return favorability.find_lowest_questions(
        *read_tables(spark, location, *_SCORING_TABLES)
    )


def export_scored_responses(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Export the star schema as one denormalized table of scored responses for dashboards."""
    scored_responses = answers.build_scored_responses(
        *read_tables(spark, location, *_SCORING_TABLES, DIM_SURVEY)
    )
    return export(
        scored_responses, output or new_scratch_path(spark, "scored-responses")
    )


def export_deidentified_responses(
    spark: SparkSession,
    location: str,
    settings: LoadSettings = SNAPSHOT,
    output: str | None = None,
) -> DataFrame:
    """Export de-identified scored answers for researchers to ``answers``, and suppression counts to ``summary``."""
    *scoring_tables, surveys = read_tables(
        spark, location, *_SCORING_TABLES, DIM_SURVEY
    )
    deidentified = release.deidentify_responses(
        *scoring_tables, filter_feed_surveys(surveys, settings)
    )
    output_dir = output or new_scratch_path(spark, "release")
    export(deidentified.summary, f"{output_dir}/summary")
    return export(deidentified.answers, f"{output_dir}/answers")


def answer_distribution(spark: SparkSession, location: str) -> DataFrame:
    """Compute the distribution of respondents across each question's options, including write-ins."""
    return answers.compute_answer_distribution(
        *read_tables(spark, location, FACT_RESPONSE, DIM_QUESTION)
    )


def multi_select_pairs(spark: SparkSession, location: str) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of options in multi-select questions."""
    return answers.compute_option_cooccurrence(
        *read_tables(spark, location, FACT_RESPONSE, DIM_QUESTION)
    )


def respondent_answer_sheets(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Export one row per respondent to ``sheets``, partitioned by survey, and the answer layout to ``codebook``."""
    facts, questions = read_tables(spark, location, FACT_RESPONSE, DIM_QUESTION)
    output_dir = output or new_scratch_path(spark, "answer-sheets")
    codebook = export(answers.build_codebook(questions), f"{output_dir}/codebook")
    return export(
        answers.build_answer_sheets(facts, codebook),
        f"{output_dir}/sheets",
        divided_by="survey_key",
    )


def participation_by_school(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Compute the participation rate of enrolled students per school and student survey."""
    return participation.compute_rates_by_school(
        *read_tables(spark, location, *_ENROLLMENT_TABLES), settings
    )


def nonrespondents(
    spark: SparkSession, location: str, settings: LoadSettings = _MONDAY_BEFORE_SNAPSHOT
) -> DataFrame:
    """Find students who need a reminder for a survey that is open at their school."""
    return participation.find_students_to_remind(
        *read_tables(spark, location, *_ENROLLMENT_TABLES), settings
    )


def assistance_followups(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Export assistance requests, partitioned by school."""
    requests = support.assistance_requests(
        *read_tables(spark, location, SUBMISSIONS, STUDENTS, SCHOOLS)
    )
    return export(
        requests, output or new_scratch_path(spark, "followups"), divided_by="school_id"
    )


def assistance_streaks(spark: SparkSession, location: str) -> DataFrame:
    """Find participants who requested assistance in consecutive windows of a pulse."""
    return support.assistance_streaks(read_table(spark, location, SUBMISSIONS))


def favorability_drops(spark: SparkSession, location: str) -> DataFrame:
    """Find participants whose favorable rate dropped sharply."""
    return support.favorability_drops(read_table(spark, location, SUBMISSIONS))


def comment_digest(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Export free-text comments, omitting author identifiers unless the author agreed to be named."""
    digest = support.comment_digest(read_table(spark, location, SUBMISSIONS))
    return export(digest, output or new_scratch_path(spark, "comments"))


def question_skip_rates(spark: SparkSession, location: str) -> DataFrame:
    """Compute skip rates and drop-off counts per pulse window and question."""
    return response_quality.compute_skip_rates(
        read_table(spark, location, SUBMISSION_NUMBERS)
    )


def flag_doubtful_submissions(spark: SparkSession, location: str) -> DataFrame:
    """Flag retakes and straight-lined submissions, which distort a window's results."""
    return response_quality.find_suspect_submissions(
        read_table(spark, location, SUBMISSION_NUMBERS)
    )
