"""Response scoring. Each answer's sentiment is looked up by its text and its question's response type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveymart.functions.text import ColumnOrName, fold, person_key
from surveymart.operators.joins import skew_safe_join

# The join keys between facts and respondents.
RESPONDENT_KEYS = ["survey_key", "person"]


def person() -> Column:
    """Return ``respondent_key`` as the normalized join key ``person``."""
    return person_key("respondent_key").alias("person")


def with_score(
    answers: DataFrame, items: DataFrame, text_col: str, how: str = "inner"
) -> DataFrame:
    """Look up ``sentiment`` and ``item_value`` by ``response_type`` and answer text. Duplicate options add no rows."""
    scores = items.groupBy(
        fold("response_type").alias("scale"), fold("response_orig").alias("text")
    ).agg(
        F.max("sentiment").alias("sentiment"), F.max("item_value").alias("item_value")
    )
    return skew_safe_join(
        answers, scores, {"scale": fold("response_type"), "text": fold(text_col)}, how
    )


def compute_respondent_scores(
    facts: DataFrame, questions: DataFrame, items: DataFrame, *group_cols: str
) -> DataFrame:
    """Count ``scored`` and ``favorable`` answers by respondent, survey and the question columns in ``group_cols``.

    Duplicate answers count once. This reduces even a shared account to about one questionnaire's rows before it is
    joined to any large table.
    """
    question_attrs = questions.select(
        *dict.fromkeys(["question_key", "survey_key", "response_type", *group_cols])
    )
    answers = (
        with_score(facts.join(question_attrs, "question_key"), items, "response_orig")
        .dropna(subset=["sentiment", "respondent_key", "survey_key"])
        .select(
            *question_attrs.drop("response_type").columns,
            person(),
            fold("response_orig").alias("answer"),
            "sentiment",
        )
        .distinct()
    )
    favorable = F.count_if(F.col("sentiment") == 1)
    return answers.groupBy(*RESPONDENT_KEYS, *group_cols).agg(
        F.count("*").alias("scored"), favorable.alias("favorable")
    )


def get_group_memberships(
    respondents: DataFrame, *group_cols: ColumnOrName
) -> DataFrame:
    """Return the distinct group memberships of each respondent in each survey."""
    return respondents.select("survey_key", person(), *group_cols).distinct()


def favorability_aggregates() -> list[Column]:
    """Return the ``scored``, ``favorable`` and ``favorable_rate`` aggregate expressions over respondent scores."""
    scored = F.sum("scored")
    favorable = F.sum("favorable")
    return [
        scored.alias("scored"),
        favorable.alias("favorable"),
        (favorable / scored).alias("favorable_rate"),
    ]
