"""Views of the submission archive, which stores a new version each time a submission is re-sent or edited.

Deduplicating versions requires a shuffle, so callers specify the fields they need and only those are read and shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveymart.functions.parsing import flag
from surveymart.functions.text import ColumnOrName, has_content, is_digits, person_key
from surveymart.operators.distinct import deduplicate_by_key
from surveymart.operators.sieve import key_hash, split_by_key_bitmap
from surveymart.sizing import has_small_inputs


def get_latest_versions(submissions: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return ``id``, ``received_at`` and the given columns for the latest version of each submission."""
    return _deduplicate_submissions(submissions.select("id", "received_at", *columns))


def get_latest_submissions(submissions: DataFrame) -> DataFrame:
    """Return the latest version of each submission, with all columns.

    On large inputs, only a hash of the id is shuffled for most single-version submissions.
    """
    if has_small_inputs(submissions):
        return _deduplicate_submissions(submissions)
    can_skip_dedup = (F.count("*") == 1) & (F.count("received_at") == 1)
    candidate_hashes = (
        submissions.groupBy(key_hash("id"))
        .agg(can_skip_dedup.alias("settled"))
        .filter(~F.col("settled"))
    )
    dedup_candidates, single_versions = split_by_key_bitmap(
        submissions, "id", candidate_hashes
    )
    return single_versions.unionByName(_deduplicate_submissions(dedup_candidates))


def _deduplicate_submissions(submissions: DataFrame) -> DataFrame:
    return deduplicate_by_key(submissions, ["id"], ["received_at"], last=True)


def get_earliest_versions(submissions: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return ``id``, ``received_at`` and the given columns for the earliest version of each submission."""
    return deduplicate_by_key(
        submissions.select("id", "received_at", *columns),
        ["id"],
        ["received_at"],
        last=False,
    )


def project_answer_fields(*fields: str, **extra_fields: Column) -> Column:
    """Project the submission's answers to the given fields in a way that allows Parquet nested column pruning.

    ``extra_fields`` adds fields from arrays with one element per answer.
    """
    field_arrays = {name: F.col(f"responses.{name}") for name in fields} | extra_fields
    return F.arrays_zip(*[values.alias(name) for name, values in field_arrays.items()])


def get_latest_answers(
    submissions: DataFrame, columns: Sequence[ColumnOrName], answers: Column
) -> DataFrame:
    """Explode the non-null ``answers`` of each submission's latest version, with a zero-based ``answer_index``."""
    latest = get_latest_versions(submissions, *columns, answers.alias("answers"))
    submission_columns = [name for name in latest.columns if name != "answers"]
    exploded = latest.select(
        *submission_columns, F.posexplode("answers").alias("answer_index", "answer")
    )
    return exploded.filter(F.isnotnull("answer")).select(
        *submission_columns, "answer_index", "answer.*"
    )


def get_latest_comments(
    submissions: DataFrame,
    columns: Sequence[ColumnOrName],
    answer_fields: Sequence[str],
) -> DataFrame:
    """Return the ``get_latest_answers`` rows that have a comment.

    Many answers have no comment, so they are set to null first to reduce shuffle size.
    """
    answers = project_answer_fields("comment", *answer_fields)
    commented_answers = F.transform(
        answers, lambda answer: F.when(has_content(answer["comment"]), answer)
    )
    return get_latest_answers(submissions, columns, commented_answers)


def normalized_participant_id() -> Column:
    """Return ``participant_id`` normalized for comparison."""
    return person_key("participant_id").alias("participant_id")


def window_number() -> Column:
    """Parse ``pulse_window_number`` as ``window_number``: an integer if it has one to nine digits, else null."""
    raw_number = F.col("pulse_window_number")
    return F.when(
        is_digits(raw_number, at_most=9), raw_number.try_cast("bigint")
    ).alias("window_number")


def length(items: ColumnOrName) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return F.coalesce(F.array_size(items), F.lit(0))


def choice_counts_per_answer() -> Column:
    """Return an array with the number of choices in each of the submission's answers."""
    return F.transform("responses.choices", length)


def total_choice_count() -> Column:
    """Count the choices across all of the submission's answers, which equals its flattened row count."""
    return F.coalesce(
        F.aggregate(
            choice_counts_per_answer(), F.lit(0), lambda total, count: total + count
        ),
        F.lit(0),
    )


def rating_count(favorable: bool) -> Column:
    """Count the submission's answers whose ``is_favorable`` flag from the feed equals ``favorable``."""
    return length(
        F.filter("responses.is_favorable", lambda rating: flag(rating) == favorable)
    )


def single_choice_numbers() -> Column:
    """Return an array with each answer's raw choice ``number``, or null for answers without exactly one choice."""
    return F.transform(
        "responses.choices",
        lambda choices: F.when(F.array_size(choices) == 1, choices[0]["number"]),
    )
