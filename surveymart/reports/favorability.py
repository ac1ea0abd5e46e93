"""Favorability rates by school, demographic group and time.

Facts are pre-aggregated to one score per respondent before joining the respondent dimension, so the only large join
is between two tables of about the same grain. Window functions then run over the aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveymart.functions.text import category, fold
from surveymart.plans import lookups
from surveymart.plans.scoring import (
    RESPONDENT_KEYS,
    favorability_aggregates,
    get_group_memberships,
    person,
    compute_respondent_scores,
)
from surveymart.schemas import DEMOGRAPHICS
from surveymart.settings import LoadSettings

_ROLLUP_LEVELS = {
    "grade": ("school_year", "school_id", "grade"),
    "school": ("school_year", "school_id"),
    "year": ("school_year",),
    "all": (),
}


def rank_schools(
    facts: DataFrame, questions: DataFrame, respondents: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute each school's favorability and rank within each survey and question domain."""
    normalized_questions = questions.withColumn(
        "question_domain", fold("question_domain")
    )
    rank_window = Window.partitionBy("survey_key", "question_domain").orderBy(
        F.desc("favorable_rate")
    )
    return (
        _join_school_memberships(
            compute_respondent_scores(
                facts, normalized_questions, items, "question_domain"
            ),
            respondents,
        )
        .groupBy("survey_key", "school_id", "question_domain")
        .agg(F.count("*").alias("respondents"), *favorability_aggregates())
        .withColumn("school_rank", F.rank().over(rank_window))
    )


def find_lowest_questions(
    facts: DataFrame,
    questions: DataFrame,
    respondents: DataFrame,
    items: DataFrame,
    limit: int = 3,
    min_scored: int = 5,
) -> DataFrame:
    """Return the least favorable questions per survey and school that have at least ``min_scored`` scored answers."""
    rank_window = Window.partitionBy("survey_key", "school_id").orderBy(
        "favorable_rate", "question_key"
    )
    return (
        _join_school_memberships(
            compute_respondent_scores(facts, questions, items, "question_key"),
            respondents,
        )
        .groupBy("survey_key", "school_id", "question_key")
        .agg(*favorability_aggregates())
        .filter(F.col("scored") >= min_scored)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= limit)
        .join(questions.select("question_key", "question"), "question_key")
        .select(
            "survey_key",
            "school_id",
            "place",
            "question_key",
            "question",
            "scored",
            "favorable_rate",
        )
    )


def compute_school_trend(
    facts: DataFrame,
    questions: DataFrame,
    respondents: DataFrame,
    items: DataFrame,
    surveys: DataFrame,
    settings: LoadSettings,
) -> DataFrame:
    """Compute each school's favorability per pulse survey window and the change from its previous window."""
    survey_windows = lookups.filter_feed_surveys(surveys, settings).withColumn(
        "survey_name", fold("survey_name")
    )
    survey_windows = survey_windows.select(
        "survey_key", "survey_name", "window_end"
    ).dropna()
    lag_window = Window.partitionBy("survey_name", "school_id").orderBy("window_end")
    return (
        _join_school_memberships(
            compute_respondent_scores(
                facts, lookups.filter_by_surveys(questions, survey_windows), items
            ),
            respondents,
        )
        .join(survey_windows, "survey_key")
        .groupBy("survey_name", "school_id", "window_end")
        .agg(*favorability_aggregates())
        .drop("favorable")
        .withColumn("previous_end", F.lag("window_end").over(lag_window))
        .withColumn("previous_rate", F.lag("favorable_rate").over(lag_window))
        .withColumn("rate_change", F.col("favorable_rate") - F.col("previous_rate"))
    )


def compute_demographic_gaps(
    facts: DataFrame,
    questions: DataFrame,
    respondents: DataFrame,
    items: DataFrame,
    min_respondents: int = 10,
) -> DataFrame:
    """Compute the gap between each demographic group's favorability and the overall survey rate.

    The rate and gap are suppressed for groups with fewer than ``min_respondents`` respondents.
    """
    demographic_labels = respondents.groupBy("survey_key", person()).agg(
        *[F.collect_set(category(name)).alias(name) for name in DEMOGRAPHICS]
    )
    # Add a constant attribute so the same aggregation also produces the overall survey rate.
    labeled_scores = (
        compute_respondent_scores(facts, questions, items)
        .join(demographic_labels, RESPONDENT_KEYS)
        .withColumn("everyone", F.array(category(F.lit(""))))
        .unpivot(
            ["survey_key", "scored", "favorable"],
            [*DEMOGRAPHICS, "everyone"],
            "attribute",
            "labels",
        )
        .withColumn("group_value", F.explode("labels.value"))
    )
    group_stats = labeled_scores.groupBy("survey_key", "attribute", "group_value").agg(
        F.count("*").alias("respondents"), *favorability_aggregates()
    )
    rate = F.col("favorable_rate")
    is_overall = F.col("attribute") == "everyone"
    return (
        group_stats.withColumn(
            "survey_rate",
            F.max(F.when(is_overall, rate)).over(Window.partitionBy("survey_key")),
        )
        .filter(~is_overall)
        .withColumn(
            "favorable_rate", F.when(F.col("respondents") >= min_respondents, rate)
        )
        .withColumn("gap", rate - F.col("survey_rate"))
        .drop("scored", "favorable")
    )


def compute_rollup_totals(
    facts: DataFrame,
    questions: DataFrame,
    respondents: DataFrame,
    items: DataFrame,
    surveys: DataFrame,
    settings: LoadSettings,
) -> DataFrame:
    """Compute favorability by school year, school and grade, with subtotals.

    A plain rollup would double-count a respondent listed at two schools in the higher-level totals, so each
    respondent's group memberships are deduplicated at every level first.
    """

    def build_grouping_key(level: str) -> Column:
        keys = [
            F.when(F.lit(key in _ROLLUP_LEVELS[level]), F.col(key)).alias(key)
            for key in _ROLLUP_LEVELS["grade"]
        ]
        return F.struct(F.lit(level).alias("total_level"), *keys)

    survey_years = lookups.filter_feed_surveys(surveys, settings).select(
        "survey_key", "school_year"
    )
    respondents_with_year = respondents.join(survey_years, "survey_key").withColumn(
        "grade", fold("grade")
    )
    return (
        compute_respondent_scores(
            facts, lookups.filter_by_surveys(questions, survey_years), items
        )
        .join(
            get_group_memberships(
                respondents_with_year,
                F.inline(F.array(*map(build_grouping_key, _ROLLUP_LEVELS))),
            ),
            RESPONDENT_KEYS,
        )
        .groupBy("total_level", *_ROLLUP_LEVELS["grade"])
        .agg(
            F.count_distinct("person").alias("respondents"), *favorability_aggregates()
        )
    )


def _join_school_memberships(scores: DataFrame, respondents: DataFrame) -> DataFrame:
    return scores.join(
        get_group_memberships(
            respondents.filter(F.isnotnull("school_id")), "school_id"
        ),
        RESPONDENT_KEYS,
    )
