"""Named queries that run the statistics and models on the tables at ``location``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from surveymart.analytics import (
    classifiers,
    comments,
    estimates,
    identities,
    psychometrics,
    rasch,
    segments,
    weights,
)
from surveymart.schemas import DIM_RESPONDENT, STUDENTS, SUBMISSION_NUMBERS, SUBMISSIONS
from surveymart.sources.tables import read_table, read_tables, create_scratch_warehouse
from surveymart.storage.scratch import materialize

# Default cutoff: the classifiers train on submissions received before this time and score the rest.
_RATE_FROM = datetime(2023, 10, 1)


def scale_reliability(spark: SparkSession, location: str) -> DataFrame:
    """Compute the internal consistency (Cronbach's alpha) of each dimension's questions per window."""
    return psychometrics.compute_cronbach_alpha(
        read_table(spark, location, SUBMISSIONS)
    )


def question_correlations(spark: SparkSession, location: str) -> DataFrame:
    """Compute pairwise question correlations per pulse to identify redundant and reverse-worded questions."""
    return psychometrics.compute_correlations(
        read_table(spark, location, SUBMISSION_NUMBERS)
    )


def approx_participant_reach(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct participants per pulse and month from stored sketches that support incremental loads."""
    warehouse = create_scratch_warehouse(spark, location)
    estimates.update_reach_sketches(warehouse, read_table(spark, location, SUBMISSIONS))
    return estimates.estimate_participant_reach(
        warehouse.read(estimates.REACH_SKETCHES)
    )


def approx_arrival_delay(spark: SparkSession, location: str) -> DataFrame:
    """Estimate how long submissions take to reach the feed, to help choose a safe lookback period."""
    return estimates.estimate_arrival_delay(read_table(spark, location, SUBMISSIONS))


def bootstrap_favorability(spark: SparkSession, location: str) -> DataFrame:
    """Compute each window's favorability with a 95% confidence interval that accounts for within-person correlation."""
    return estimates.compute_favorability_intervals(
        read_table(spark, location, SUBMISSIONS)
    )


def approx_comment_terms(spark: SparkSession, location: str) -> DataFrame:
    """Return the most frequent terms in comments on unfavorable answers, per dimension."""
    return comments.find_complaint_terms(read_table(spark, location, SUBMISSIONS))


def discover_comment_topics(spark: SparkSession, location: str) -> DataFrame:
    """Tag each comment with an extracted topic and theme so that staff can browse comments by subject."""
    return comments.tag_topics(read_table(spark, location, SUBMISSIONS))


def resolve_participant_identities(spark: SparkSession, location: str) -> DataFrame:
    """Resolve each account to a person so that answers can be tracked when participants move."""
    return identities.resolve_person_ids(read_table(spark, location, SUBMISSIONS))


def rake_survey_weights(spark: SparkSession, location: str) -> DataFrame:
    """Rake respondent weights to match the roster's gender, lunch status and language fluency distributions."""
    return weights.compute_raked_weights(
        *read_tables(spark, location, DIM_RESPONDENT, STUDENTS)
    )


def fit_question_scale(spark: SparkSession, location: str) -> DataFrame:
    """Fit a common Rasch scale for questions and participants to make pulses with different questions comparable."""
    return rasch.fit(
        rasch.get_current_answers(read_table(spark, location, SUBMISSIONS))
    ).odds_factors()


def impute_skipped_answers(spark: SparkSession, location: str) -> DataFrame:
    """Estimate how much each window's favorability would shift if its skipped questions had been answered."""
    answers_df = materialize(
        rasch.get_current_answers(read_table(spark, location, SUBMISSIONS)), "answers"
    )
    return rasch.estimate_nonresponse_shift(answers_df, rasch.fit(answers_df))


def predict_assistance_need(
    spark: SparkSession, location: str, rate_from: datetime = _RATE_FROM
) -> DataFrame:
    """Predict assistance risk for each recent submission, including those where the question was not asked."""
    return classifiers.predict_assistance_risk(
        read_table(spark, location, SUBMISSION_NUMBERS), rate_from
    )


def classify_comment_tone(
    spark: SparkSession, location: str, rate_from: datetime = _RATE_FROM
) -> DataFrame:
    """Predict the tone of each recent comment, including comments on open-ended questions."""
    return classifiers.predict_comment_tone(
        read_table(spark, location, SUBMISSIONS), rate_from
    )


def segment_participants(spark: SparkSession, location: str) -> DataFrame:
    """Cluster participants into four segments by their favorability on the five student dimensions."""
    return segments.assign_segments(
        segments.build_profiles(read_table(spark, location, SUBMISSIONS))
    )
