"""Data quality audits of the stored star schema and its lookup tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveymart.functions.text import category, fold, person_key, to_roster_id
from surveymart.operators.joins import skew_safe_join
from surveymart.plans import lookups, roster
from surveymart.plans.scoring import RESPONDENT_KEYS, person
from surveymart.schemas import (
    DEMOGRAPHICS,
    DIM_QUESTION,
    DIM_RESPONDENT,
    DIM_SURVEY,
    Table,
)
from surveymart.settings import LoadSettings


def find_duplicate_keys(
    surveys: DataFrame,
    questions: DataFrame,
    respondents: DataFrame,
    settings: LoadSettings,
) -> DataFrame:
    """Return duplicate natural keys in each dimension. Duplicates cause join fan-out in the fact load."""

    def find_duplicates(
        table: Table, df: DataFrame, key_text: Column, scope_col: str
    ) -> DataFrame:
        keys = df.select(
            F.lit(table.name).alias("table_name"), key_text.alias("key_text"), scope_col
        ).dropna()
        return (
            keys.groupBy(*keys.columns)
            .agg(F.count("*").alias("row_count"))
            .filter(F.col("row_count") > 1)
        )

    by_survey = find_duplicates(
        DIM_QUESTION, questions, fold("question"), "survey_key"
    ).union(
        find_duplicates(
            DIM_RESPONDENT, respondents, person_key("respondent_key"), "survey_key"
        )
    )
    by_window_end = find_duplicates(
        DIM_SURVEY,
        lookups.filter_feed_surveys(surveys, settings),
        fold("survey_name"),
        "window_end",
    )
    duplicates = by_survey.unionByName(by_window_end, allowMissingColumns=True)
    return duplicates.select(
        "table_name", "key_text", "survey_key", "window_end", "row_count"
    )


def count_orphans(
    facts: DataFrame, questions: DataFrame, respondents: DataFrame, surveys: DataFrame
) -> DataFrame:
    """Count rows with unmatched foreign keys and respondents with no facts."""

    def count_unmatched(
        problem: str, child_df: DataFrame, parent_df: DataFrame, key: str
    ) -> DataFrame:
        return (
            child_df.groupBy(key)
            .count()
            .join(parent_df, key, "left_anti")
            .select(F.lit(problem), key, "count")
        )

    # Union both sides and count them in one aggregation to avoid joining the two large tables.
    answers = facts.join(questions, "question_key").select(
        "survey_key", person(), F.lit(True).alias("is_fact")
    )
    key_counts = (
        answers.union(respondents.select("survey_key", person(), F.lit(False)))
        .groupBy(*RESPONDENT_KEYS)
        .agg(
            F.count_if("is_fact").alias("fact_without_respondent"),
            F.count_if(~F.col("is_fact")).alias("respondent_without_facts"),
        )
    )
    problem_cols = ["fact_without_respondent", "respondent_without_facts"]
    unmatched = (
        key_counts.filter(
            F.isnull("survey_key") | F.isnull("person") | (F.least(*problem_cols) == 0)
        )
        .unpivot("survey_key", problem_cols, "problem", "rows")
        .filter(F.col("rows") > 0)
        .groupBy("problem", "survey_key")
        .sum("rows")
    )
    orphan_counts = [
        count_unmatched("fact_without_question", facts, questions, "question_key"),
        count_unmatched("question_without_survey", questions, surveys, "survey_key"),
        count_unmatched(
            "respondent_without_survey", respondents, surveys, "survey_key"
        ),
        unmatched,
    ]
    return reduce(DataFrame.union, orphan_counts).toDF(
        "problem", "ref_key", "row_count"
    )


def find_ambiguous_grades(students: DataFrame, schools: DataFrame) -> DataFrame:
    """Return enrolled grades that match zero or multiple school grade bands."""
    grade_keys = ["school_key_most_recent", "grade_level_numeric"]
    enrollment = students.groupBy(*grade_keys).agg(
        F.count_distinct(person_key("system_student_id")).alias("student_count")
    )
    return (
        roster.join_schools(enrollment, schools, "left")
        .groupBy(*grade_keys, "student_count")
        .agg(F.sort_array(F.collect_set("school_id")).alias("schools"))
        .select(
            F.col("school_key_most_recent").alias("school_key"),
            "grade_level_numeric",
            F.array_size("schools").alias("bands"),
            F.array_join(F.col("schools").cast("array<string>"), ",").alias(
                "school_ids"
            ),
            "student_count",
        )
        .filter(F.col("bands") != 1)
    )


def find_id_case_collisions(respondents: DataFrame) -> DataFrame:
    """Return respondent keys within a survey that would collide in a case-insensitive database or dashboard."""
    return (
        respondents.select("survey_key", person(), "local_id")
        .dropna(subset=RESPONDENT_KEYS)
        .groupBy("survey_key", F.lower("person").alias("folded_key"))
        .agg(
            F.sort_array(F.collect_set("person")).alias("keys"),
            F.count_distinct("local_id").alias("local_ids"),
        )
        .select(
            "survey_key",
            "folded_key",
            F.array_size("keys").alias("spellings"),
            F.array_join("keys", ",").alias("respondent_keys"),
            F.col("local_ids").cast("int"),
        )
        .filter(F.col("spellings") > 1)
    )


def measure_demographic_drift(respondents: DataFrame, students: DataFrame) -> DataFrame:
    """Count respondents per survey and attribute whose stored value no longer matches the roster."""
    current_values = [
        F.collect_set(category(source)).alias(f"{name}_today")
        for name, source in DEMOGRAPHICS.items()
    ]
    current_roster = (
        roster.with_student_id(students)
        .groupBy("student_id")
        .agg(F.count("*").alias("entries"), *current_values)
    )
    change_counts = [
        F.count_if(~F.array_contains(f"{name}_today", category(name))).alias(name)
        for name in DEMOGRAPHICS
    ]
    return (
        skew_safe_join(
            respondents,
            current_roster,
            {"student_id": to_roster_id("local_id")},
            "left",
        )
        .groupBy("survey_key")
        .agg(
            F.count("entries").alias("compared"),
            F.count_if(F.isnull("entries")).alias("unmatched"),
            *change_counts,
        )
        .unpivot(
            ["survey_key", "compared", "unmatched"],
            list(DEMOGRAPHICS),
            "attribute",
            "changed",
        )
        .select("survey_key", "attribute", "compared", "changed", "unmatched")
    )
