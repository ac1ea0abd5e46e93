"""Questionnaire reliability and inter-item correlations. Both statistics are computed from exact integer sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveymart.functions.parsing import flag
from surveymart.functions.text import is_digits
from surveymart.operators.cooccurrence import compute_pair_sums
from surveymart.plans.submissions import (
    project_answer_fields,
    get_latest_versions,
    single_choice_numbers,
)
from surveymart.storage.scratch import materialize

_ZERO_TOLERANCE = 1e-9

_PEARSON_SUMS = {
    "submissions": (0, 0),
    "a": (1, 0),
    "b": (0, 1),
    "aa": (2, 0),
    "bb": (0, 2),
    "ab": (1, 1),
}


def compute_cronbach_alpha(submissions: DataFrame) -> DataFrame:
    """Compute Cronbach's alpha of favorability per window and dimension.

    A dimension's items are the questions answered in more than half of its submissions. Alpha is computed over
    complete cases: the submissions that answered every item.
    """
    scale_keys = ["pulse_window_id", "dimension"]
    patterns_df = materialize(_count_answer_patterns(submissions), "patterns").filter(
        F.array_size("answered") > 0
    )
    items_df = (
        patterns_df.select(
            *scale_keys, "count", F.explode("answered").alias("question")
        )
        .groupBy(*scale_keys, "question")
        .agg(F.sum("count").alias("answers"))
        .join(
            patterns_df.groupBy(*scale_keys).agg(F.sum("count").alias("takers")),
            scale_keys,
        )
        .filter(2 * F.col("answers") > F.col("takers"))
        .groupBy(*scale_keys)
        .agg(F.collect_list("question").alias("items"))
    )
    complete_cases_df = (
        patterns_df.join(items_df, scale_keys)
        .filter(
            (F.array_size("items") > 1)
            & (F.array_size(F.array_except("items", "answered")) == 0)
        )
        .withColumns(
            {
                "item_count": F.array_size("items"),
                "favorable": F.array_intersect("favorable", "items"),
            }
        )
    )
    total_score = F.array_size("favorable")
    totals_df = complete_cases_df.groupBy(*scale_keys, "item_count").agg(
        F.sum("count").alias("complete_cases"),
        F.sum(F.col("count") * total_score).alias("total"),
        F.sum(F.col("count") * total_score * total_score).alias("total_squares"),
    )
    item_squares_df = (
        complete_cases_df.select(
            *scale_keys, "count", F.explode("favorable").alias("question")
        )
        .groupBy(*scale_keys, "question")
        .agg(F.sum("count").alias("favorable"))
        .groupBy(*scale_keys)
        .agg(
            F.sum(_to_decimal("favorable") * _to_decimal("favorable")).alias(
                "item_squares"
            )
        )
    )
    # Both variances are scaled by the squared case count. Item scores are binary, so each equals its own square.
    item_variance_sum = (
        _to_decimal("complete_cases") * _to_decimal("total") - F.col("item_squares")
    ).cast("double")
    total_variance = _comoment("complete_cases", "total_squares", "total", "total")
    k = F.col("item_count")
    alpha = k / (k - 1) * (1 - F.try_divide(item_variance_sum, total_variance))
    return (
        totals_df.filter(F.col("complete_cases") > 1)
        .join(item_squares_df, scale_keys, "left")
        .select(
            *scale_keys,
            "item_count",
            "complete_cases",
            _snap_to_zero(alpha).alias("alpha"),
        )
    )


def _count_answer_patterns(submissions: DataFrame) -> DataFrame:
    """Count submissions per answer pattern, listing the answered and favorably answered questions of each dimension.

    The number of distinct patterns is limited, so identical submissions are aggregated before they are exploded.
    """

    def get_questions_with_rating(*ratings: bool) -> Column:
        def get_matching_question_id(answer: Column) -> Column:
            is_match = (answer["dimension"] == F.col("dimension")) & flag(
                answer["is_favorable"]
            ).isin(*ratings)
            return F.when(is_match, answer["question_id"])

        return F.array_distinct(
            F.array_compact(F.transform("answers", get_matching_question_id))
        )

    answers = project_answer_fields("dimension", "question_id", "is_favorable").alias(
        "answers"
    )
    return (
        get_latest_versions(submissions, "pulse_window_id", answers)
        .groupBy("pulse_window_id", "answers")
        .count()
        .withColumn("dimension", F.explode(F.array_distinct("answers.dimension")))
        .dropna()
        .withColumns(
            {
                "answered": get_questions_with_rating(True, False),
                "favorable": get_questions_with_rating(True),
            }
        )
        .drop("answers")
    )


def compute_correlations(
    submissions: DataFrame, min_submissions: int = 10
) -> DataFrame:
    """Compute the Pearson correlation of numeric answers for each pair of single-choice questions in a pulse."""

    def build_entry(question_id: Column, choice_number: Column) -> Column:
        is_valid = is_digits(question_id) & is_digits(choice_number, at_most=3)
        return F.when(
            is_valid,
            F.struct(
                question_id.alias("item"), choice_number.try_cast("int").alias("value")
            ),
        )

    def is_max_for_question(entry: Column, index: Column) -> Column:
        return ~entry["item"].eqNullSafe(F.get("entries", index + 1)["item"])

    entries = F.sort_array(
        F.array_compact(
            F.zip_with("responses.question_id", single_choice_numbers(), build_entry)
        )
    )
    response_vectors_df = (
        get_latest_versions(submissions, "pulse_id", entries.alias("entries"))
        .filter(F.isnotnull("pulse_id"))
        .withColumn("entries", F.filter("entries", is_max_for_question))
    )
    denominator = F.sqrt(
        _comoment("submissions", "aa", "a", "a")
        * _comoment("submissions", "bb", "b", "b")
    )
    correlation = F.try_divide(_comoment("submissions", "ab", "a", "b"), denominator)
    return (
        compute_pair_sums(response_vectors_df, "pulse_id", "entries", _PEARSON_SUMS)
        .filter(F.col("submissions") >= min_submissions)
        .select(
            "pulse_id",
            F.col("item_a").alias("question_a"),
            F.col("item_b").alias("question_b"),
            "submissions",
            _snap_to_zero(correlation).alias("correlation"),
        )
    )


def _to_decimal(col_name: str) -> Column:
    return F.col(col_name).cast("decimal(19, 0)")


def _comoment(
    count_col: str, sum_xy_col: str, sum_x_col: str, sum_y_col: str
) -> Column:
    """Return the covariance scaled by the squared count. The result is exactly 0 for constant values."""
    return (
        _to_decimal(count_col) * _to_decimal(sum_xy_col)
        - _to_decimal(sum_x_col) * _to_decimal(sum_y_col)
    ).cast("double")


def _snap_to_zero(value: Column) -> Column:
    return F.when(F.abs(value) < _ZERO_TOLERANCE, 0.0).otherwise(value)
