"""Reports for counselors and school staff: assistance requests, favorability drops and free-text comments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveymart.functions.parsing import flag, is_true
from surveymart.functions.text import is_digits, strip_white_space
from surveymart.operators.joins import skew_safe_join
from surveymart.plans import roster
from surveymart.plans.submissions import (
    get_latest_comments,
    get_latest_versions,
    normalized_participant_id,
    rating_count,
    window_number,
)
from surveymart.storage.scratch import materialize

# Rows are pre-aggregated to one per pulse window, which bounds the partition size even for a shared account.
_SERIES_KEY = ("participant_id", "pulse_id")


def assistance_requests(
    submissions: DataFrame, students: DataFrame, schools: DataFrame
) -> DataFrame:
    """Return all current assistance requests, with the student's school from the roster where available."""
    request = F.struct(
        normalized_participant_id(),
        "pulse_window_id",
        "display_id",
        "responded_at",
        rating_count(False).alias("unfavorable"),
    )
    requests = materialize(
        _get_current_assistance_requests(submissions, request), "requests"
    )
    school_lookup = (
        roster.join_schools(roster.with_student_id(students), schools)
        .groupBy("student_id")
        .agg(F.min("school_id").alias("school_id"))
    )
    display_id = F.trim("display_id")
    student_id = F.when(
        is_digits(display_id), F.regexp_replace(display_id, r"\A0+(?=[0-9])", "")
    )
    requests_with_school = skew_safe_join(
        requests, school_lookup, {"student_id": student_id}, "left"
    )
    request_counts = requests.groupBy("participant_id").agg(
        F.count("*").alias("participant_requests")
    )
    return skew_safe_join(
        requests_with_school,
        request_counts,
        {"participant_id": "participant_id"},
        "left",
        key_source=requests,
    ).select(
        "id",
        "participant_id",
        "pulse_window_id",
        "display_id",
        "responded_at",
        "school_id",
        "unfavorable",
        "participant_requests",
    )


def assistance_streaks(submissions: DataFrame, min_windows: int = 2) -> DataFrame:
    """Find streaks of consecutive pulse windows in which a participant requested assistance."""
    window_num = F.col("window_number")
    # Gaps and islands: window number minus row number is constant within a streak, so it serves as the streak ID.
    streak_id = window_num - F.row_number().over(
        Window.partitionBy(*_SERIES_KEY).orderBy(window_num)
    )
    return (
        _get_current_assistance_requests(
            submissions,
            F.struct(normalized_participant_id(), "pulse_id", window_number()),
        )
        .dropna()
        .groupBy(*_SERIES_KEY, window_num)
        .count()
        .withColumn("run", streak_id)
        .groupBy(*_SERIES_KEY, "run")
        .agg(
            F.min(window_num).alias("first_window"),
            F.max(window_num).alias("last_window"),
            F.count("*").alias("window_count"),
            F.sum("count").alias("requests"),
        )
        .filter(F.col("window_count") >= min_windows)
        .drop("run")
    )


def _get_current_assistance_requests(
    submissions: DataFrame, details: Column
) -> DataFrame:
    """Return ``id`` and the ``details`` fields of submissions whose latest version requests assistance.

    Details are set to null on versions without a request to reduce shuffle size.
    """
    latest = get_latest_versions(
        submissions, F.when(is_true("needs_assistance"), details).alias("request")
    )
    return latest.filter(F.isnotnull("request")).select("id", "request.*")


def favorability_drops(submissions: DataFrame, min_rated: int = 3) -> DataFrame:
    """Find participants whose favorable rate fell at least 50 percentage points since they last took the same pulse."""
    rating_counts = rating_count(True).alias("favorable"), rating_count(False).alias(
        "unfavorable"
    )
    window_scores = (
        get_latest_versions(
            submissions,
            normalized_participant_id(),
            "pulse_id",
            window_number(),
            *rating_counts,
        )
        .dropna()
        .groupBy(*_SERIES_KEY, "window_number")
        .agg(
            F.sum(F.col("favorable") + F.col("unfavorable")).alias("rated"),
            F.sum("favorable").alias("favorable"),
        )
        .filter(F.col("rated") >= min_rated)
        .withColumn("score", F.col("favorable") / F.col("rated"))
    )
    window_spec = Window.partitionBy(*_SERIES_KEY).orderBy("window_number")
    # Compare rates by cross-multiplying, because floating-point rounding can miss a drop of exactly 0.5.
    favorable, rated, prev_favorable, prev_rated = (
        F.col(name).cast("decimal(17, 0)")
        for name in ("favorable", "rated", "before.favorable", "before.rated")
    )
    return (
        window_scores.withColumn(
            "before",
            F.lag(F.struct("window_number", "rated", "favorable", "score")).over(
                window_spec
            ),
        )
        .filter(
            2 * (prev_favorable * rated - favorable * prev_rated) >= rated * prev_rated
        )
        .select(
            *_SERIES_KEY,
            "window_number",
            "rated",
            "score",
            F.col("before.window_number").alias("previous_window"),
            F.col("before.score").alias("previous_score"),
        )
    )


def comment_digest(submissions: DataFrame) -> DataFrame:
    """Return all current comments in full, identifying the author only on comments where they agreed to be named."""
    is_name_shared = is_true("comment_share_name")
    comments = get_latest_comments(
        submissions,
        ["pulse_window_id", "participant_id", "email"],
        ["question_id", "stem", "dimension", "is_favorable", "comment_share_name"],
    )
    return comments.select(
        "pulse_window_id",
        "question_id",
        "stem",
        "dimension",
        flag("is_favorable").alias("is_favorable"),
        strip_white_space("comment").alias("comment_text"),
        is_name_shared.alias("name_shared"),
        F.when(is_name_shared, F.col("participant_id")).alias("participant_id"),
        F.when(is_name_shared, F.col("email")).alias("email"),
    )
