"""Response quality metrics, which can only be computed from the nested submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveymart.functions.parsing import is_true
from surveymart.functions.text import is_digits
from surveymart.operators.numbering import with_group_row_number
from surveymart.plans.submissions import (
    project_answer_fields,
    choice_counts_per_answer,
    get_latest_answers,
    length,
    normalized_participant_id,
    single_choice_numbers,
)


def compute_skip_rates(submissions: DataFrame) -> DataFrame:
    """Compute how often each question was shown, skipped, answered and the last one reached, per pulse window."""
    answers = project_answer_fields(
        "question_id", "skipped", choices=choice_counts_per_answer()
    )
    skipped_count = F.count_if(is_true("skipped"))
    last_index = (length("responses.question_id") - 1).alias("last_index")
    return (
        get_latest_answers(submissions, ["pulse_window_id", last_index], answers)
        .groupBy("pulse_window_id", "question_id")
        .agg(
            F.count("*").alias("shown"),
            skipped_count.alias("skipped"),
            F.count_if(F.col("choices") > 0).alias("answered"),
            F.count_if(F.col("answer_index") == F.col("last_index")).alias(
                "ended_here"
            ),
            (skipped_count / F.count("*")).alias("skip_rate"),
            F.avg("answer_index").alias("mean_place"),
        )
    )


def find_suspect_submissions(
    submissions: DataFrame, min_identical: int = 6
) -> DataFrame:
    """Find retakes within a pulse window and straight-lined submissions.

    A submission is straight-lined if it has at least ``min_identical`` single-choice answers, all with the same number.
    """
    choice_numbers = F.filter(single_choice_numbers(), lambda number: is_digits(number))
    is_straight_lined = (length("numbers") >= min_identical) & (
        F.array_min("numbers") == F.array_max("numbers")
    )
    check_result = F.struct(
        normalized_participant_id(),
        "pulse_window_id",
        length("numbers").alias("single_answers"),
        is_straight_lined.alias("straight_lined"),
    )
    latest_results = (
        submissions.withColumn("numbers", choice_numbers)
        .select("id", "received_at", check_result.alias("verdict"))
        .groupBy("id")
        .agg(
            F.max_by("verdict", "received_at").alias("verdict"),
            F.min("received_at").alias("first_received_at"),
        )
        .select("id", "verdict.*", "first_received_at")
    )
    attempts = with_group_row_number(
        latest_results,
        "attempt",
        group=["participant_id", "pulse_window_id"],
        order=["first_received_at", "id"],
    )
    has_group_keys = F.isnotnull("participant_id") & (F.col("pulse_window_id") != "")
    return (
        attempts.withColumn("attempt", F.when(has_group_keys, F.col("attempt")))
        .filter(F.col("straight_lined") | (F.col("attempt") > 1))
        .drop("first_received_at")
    )
