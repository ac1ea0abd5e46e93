"""De-identify scored answers for external researchers by removing IDs and free text and enforcing k-anonymity."""

from __future__ import annotations

import secrets
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveymart.functions.text import fold
from surveymart.operators.joins import skew_safe_join
from surveymart.plans import lookups
from surveymart.plans.scoring import RESPONDENT_KEYS, person, with_score
from surveymart.reports.answers import get_respondent_profiles
from surveymart.schemas import DEMOGRAPHICS
from surveymart.storage.scratch import materialize

# Attributes are suppressed in reverse order, starting with the last.
QUASI_IDENTIFIERS = ("school_id", *DEMOGRAPHICS)
_ANSWER_COLUMNS = ("question_key", "sentiment", "item_value")


class Release(NamedTuple):
    """De-identified ``answers`` and a ``summary`` of ``released`` and ``withheld`` respondent counts per survey."""

    answers: DataFrame
    summary: DataFrame


def deidentify_responses(
    facts: DataFrame,
    questions: DataFrame,
    respondents: DataFrame,
    response_items: DataFrame,
    surveys: DataFrame,
    min_group_size: int = 10,
) -> Release:
    """Pseudonymize the distinct scored answers to the given surveys, suppressing quasi-identifiers as needed.

    Respondents are grouped by survey and quasi-identifiers, and groups of at least ``min_group_size`` are released.
    The rest are regrouped with one more attribute suppressed on each pass, and withheld if their group is still too
    small with all attributes suppressed. Pseudonyms are keyed with a secret that is generated per release and then
    discarded, so they cannot be linked to source IDs or across surveys.
    """
    survey_questions = lookups.filter_by_surveys(questions, surveys).select(
        "question_key", "survey_key", "response_type"
    )
    respondent_answers = (
        with_score(
            facts.join(survey_questions, "question_key"),
            response_items,
            "response_orig",
        )
        .dropna(subset=["respondent_key", "item_value"])
        .groupBy("survey_key", person())
        .agg(F.collect_set(F.struct(*_ANSWER_COLUMNS)).alias("answers"))
        .join(get_respondent_profiles(respondents), RESPONDENT_KEYS, "left")
    )
    # Wrap the attributes in a struct to get a null-safe join key.
    profile = F.struct(
        "survey_key", "school_id", *[fold(name).alias(name) for name in DEMOGRAPHICS]
    )
    pseudonym = F.sha2(
        F.concat_ws(" ", F.lit(secrets.token_hex(32)), *RESPONDENT_KEYS), 384
    ).substr(1, 32)
    respondent_answers = materialize(
        respondent_answers.select(
            profile.alias("profile"), pseudonym.alias("pseudonym"), "answers"
        ),
        "sheets",
    )
    profiles = materialize(
        _suppress_attributes(
            respondent_answers.groupBy("profile").count(), min_group_size
        ),
        "profiles",
    )

    suppressed_count = F.col("hidden_attributes")
    masked_attributes = [
        F.when(
            suppressed_count < len(QUASI_IDENTIFIERS) - index, F.col("profile")[name]
        ).alias(name)
        for index, name in enumerate(QUASI_IDENTIFIERS)
    ]
    answers = skew_safe_join(
        respondent_answers,
        profiles.filter(suppressed_count.isNotNull()),
        {"profile": "profile"},
    )
    summary = profiles.groupBy("profile.survey_key").agg(
        F.sum(F.when(suppressed_count.isNotNull(), F.col("count")).otherwise(0)).alias(
            "released"
        ),
        F.sum(F.when(suppressed_count.isNull(), F.col("count")).otherwise(0)).alias(
            "withheld"
        ),
    )
    return Release(
        answers.select(
            "profile.survey_key",
            "pseudonym",
            suppressed_count,
            *masked_attributes,
            F.inline("answers"),
        ),
        summary,
    )


def _suppress_attributes(profiles: DataFrame, min_group_size: int) -> DataFrame:
    """Add ``hidden_attributes``: the number of attributes to suppress, or null if the profile must be withheld.

    Respondents with the same profile get the same result, so each pass runs on the much smaller profile counts.
    """
    suppressed_count = F.col("hidden_attributes")
    profiles = profiles.withColumn("hidden_attributes", F.lit(None).cast("int"))
    for level in range(len(QUASI_IDENTIFIERS) + 1):
        group_keys = [
            F.col("profile")[name]
            for name in (
                "survey_key",
                *QUASI_IDENTIFIERS[: len(QUASI_IDENTIFIERS) - level],
            )
        ]
        unassigned_count = F.sum(
            F.when(suppressed_count.isNull(), F.col("count"))
        ).over(Window.partitionBy(*group_keys))
        profiles = profiles.withColumn(
            "hidden_attributes",
            F.coalesce(
                suppressed_count, F.when(unassigned_count >= min_group_size, level)
            ),
        )
    return profiles
