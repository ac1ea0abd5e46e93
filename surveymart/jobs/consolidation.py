"""Merge duplicate dimension rows, which cause join fan-out and duplicate facts on every load."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveymart.functions.text import fold, person_key
from surveymart.jobs.load import require_no_pending_load
from surveymart.jobs.maintenance import drop_duplicate_facts
from surveymart.operators.distinct import deduplicate_by_key
from surveymart.operators.joins import lookup_join
from surveymart.plans import lookups
from surveymart.schemas import DIM_QUESTION, DIM_RESPONDENT, DIM_SURVEY, FACT_RESPONSE
from surveymart.session import side_by_side
from surveymart.settings import LoadSettings
from surveymart.storage.scratch import materialize
from surveymart.storage.warehouse import Warehouse

CONSOLIDATED_TABLES = (DIM_SURVEY, DIM_QUESTION, DIM_RESPONDENT, FACT_RESPONSE)


def consolidate(warehouse: Warehouse, settings: LoadSettings) -> None:
    """Merge the feed's duplicate surveys, questions and respondents, remap foreign keys and deduplicate the facts.

    Surveys and questions keep the smallest key; respondents keep the row with the smallest school ID. All four tables
    are updated in one atomic commit, so an interrupted run leaves no orphaned rows and is safe to retry.
    """
    require_no_pending_load(warehouse)
    surveys, questions, respondents, facts = map(warehouse.read, CONSOLIDATED_TABLES)
    feed_surveys = lookups.filter_feed_surveys(surveys, settings)
    survey_key_map = _build_survivor_map(
        feed_surveys, "survey_key", fold("survey_name"), F.col("window_end")
    )
    questions = _remap_keys(questions, survey_key_map, "survey_key")
    feed_questions = lookups.filter_by_surveys(questions, feed_surveys)
    question_key_map = _build_survivor_map(
        feed_questions, "question_key", F.col("survey_key"), fold("question")
    )
    results = {
        DIM_SURVEY: surveys.join(survey_key_map, "survey_key", "left_anti"),
        DIM_QUESTION: questions.join(question_key_map, "question_key", "left_anti"),
        DIM_RESPONDENT: _deduplicate_respondents(
            _remap_keys(respondents, survey_key_map, "survey_key"), feed_surveys
        ),
        FACT_RESPONSE: drop_duplicate_facts(
            _remap_keys(facts, question_key_map, "question_key"),
            lookups.filter_by_surveys(warehouse.read(DIM_QUESTION), feed_surveys),
        ),
    }
    new_parts = side_by_side(
        warehouse.spark,
        [partial(warehouse.write, *result) for result in results.items()],
    )
    warehouse.commit(
        add=new_parts,
        remove=[part for table in results for part in warehouse.parts(table)],
    )


def _build_survivor_map(
    df: DataFrame, key: str, first_col: Column, second_col: Column
) -> DataFrame:
    """Map each duplicate's key to its ``survivor``, the smallest key matching on both columns. Nulls never match."""
    survivor = (
        F.min(key).over(Window.partitionBy(first_col, second_col)).alias("survivor")
    )
    key_map = df.filter(first_col.isNotNull() & second_col.isNotNull()).select(
        key, survivor
    )
    return materialize(key_map.filter(F.col(key) != F.col("survivor")), "merged-keys")


def _remap_keys(df: DataFrame, key_map: DataFrame, key: str) -> DataFrame:
    return (
        lookup_join(df, key_map, {key: key}, "left")
        .withColumn(key, F.coalesce("survivor", key))
        .drop("survivor")
    )


def _deduplicate_respondents(respondents: DataFrame, surveys: DataFrame) -> DataFrame:
    join_keys = {
        "survey_key": F.when(F.isnotnull("respondent_key"), F.col("survey_key"))
    }
    feed_df, other_df = (
        lookup_join(respondents, surveys.select("survey_key"), join_keys, how)
        for how in ("left_semi", "left_anti")
    )
    feed_df = feed_df.withColumns(
        {"person": person_key("respondent_key"), "no_school": F.isnull("school_id")}
    )
    order_by = list(dict.fromkeys(["no_school", "school_id", *respondents.columns]))
    return (
        deduplicate_by_key(feed_df, ["survey_key", "person"], order_by, last=False)
        .select(*other_df.columns)
        .union(other_df)
    )
