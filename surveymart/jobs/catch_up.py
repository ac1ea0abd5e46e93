"""Catch-up load for submissions skipped by the weekly load's date cursor."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveymart.functions.dates import timestamp_literal
from surveymart.functions.text import category, person_key
from surveymart.jobs.load import require_no_pending_load, write_batch
from surveymart.operators.flatten import repeat_rows
from surveymart.operators.joins import skew_safe_join
from surveymart.plans import lookups, star
from surveymart.plans.lookups import WINDOW_COLUMNS
from surveymart.plans.scoring import get_group_memberships
from surveymart.plans.staging import flatten_and_validate, get_next_query_date
from surveymart.plans.submissions import (
    get_latest_submissions,
    normalized_participant_id,
)
from surveymart.schemas import (
    DIM_QUESTION,
    DIM_RESPONDENT,
    DIM_RESPONSE_ITEM,
    DIM_SURVEY,
    DIMENSIONS,
    FACT_RESPONSE,
    STAGING,
)
from surveymart.settings import LoadSettings
from surveymart.sources.pages import FeedRequest
from surveymart.storage.scratch import materialize, materialize_and_measure
from surveymart.storage.warehouse import Warehouse

_QUESTION_PERSON_KEY = ["question_key", "person"]
_ANSWER_KEY = [*_QUESTION_PERSON_KEY, "answer"]


def merge_arrivals(
    warehouse: Warehouse, archive: DataFrame, settings: LoadSettings, since: datetime
) -> DataFrame:
    """Merge submissions archived at or after ``since`` that the next weekly load will not fetch.

    This covers late-arriving and edited submissions, answers to surveys outside the lookback window, and pulse surveys
    with the same window end as a loaded survey. Submissions answered on or after the cursor date are left to the
    weekly load. Staging and its cursor are not modified.

    Facts carry no submission ID, so they are reconciled by count. For each affected respondent and question, facts
    are inserted up to the expected count from all their current submissions before the cursor. Facts are deleted only
    if an edit withdrew the answer, and only down to the expected count. The job is idempotent.

    Returns the number of facts ``inserted`` and ``removed`` per ``question_key``, ``person`` and ``response_orig``.
    """
    require_no_pending_load(warehouse)
    settings = replace(settings, match_survey_names=True)
    is_skipped = (
        ~FeedRequest(after=get_next_query_date(warehouse.read(STAGING)))
        .matches()
        .eqNullSafe(True)
    )
    arrivals = get_latest_submissions(
        archive.filter(F.col("received_at") >= timestamp_literal(since))
    )
    late_df = materialize(arrivals.filter(is_skipped), "late")
    _extend_dimensions(warehouse, late_df, settings)

    versions = materialize(
        _get_related_versions(archive, late_df, is_skipped), "versions"
    )
    current, superseded = (
        materialize(
            _get_loadable_answers(warehouse, versions.filter(condition), settings),
            "answers",
        )
        for condition in (F.col("is_current"), F.col("is_late") & ~F.col("is_current"))
    )
    affected = (
        current.join(late_df, "id", "left_semi")
        .unionByName(superseded)
        .select(*_QUESTION_PERSON_KEY)
        .distinct()
    )
    active_answers = skew_safe_join(
        current, affected, {name: name for name in _QUESTION_PERSON_KEY}, "left_semi"
    )
    withdrawn_answers = superseded.join(current, ["id", *_ANSWER_KEY], "left_anti")
    expected_counts = (
        active_answers.withColumn("stands", F.lit(True))
        .unionByName(withdrawn_answers.withColumn("stands", F.lit(False)))
        .groupBy(*_ANSWER_KEY)
        .agg(
            F.min("choice").alias("response_orig"),
            F.count_if("stands").alias("wanted"),
            F.bool_or(~F.col("stands")).alias("withdrawn"),
        )
    )
    return _adjust_facts(warehouse, expected_counts)


def _extend_dimensions(
    warehouse: Warehouse, late_df: DataFrame, settings: LoadSettings
) -> None:
    batch, quarantine_part = write_batch(warehouse, late_df)
    warehouse.commit(add=[quarantine_part])
    # Rows with a null in any of these columns never produce facts and would reinsert dimension rows on every run.
    staged_df = warehouse.read(STAGING, [batch]).dropna(
        subset=[*WINDOW_COLUMNS, "participant_id", "responses_stem"]
    )
    for table in DIMENSIONS:
        source_df = (
            staged_df.dropna(subset=["choice"])
            if table == DIM_RESPONSE_ITEM
            else staged_df
        )
        warehouse.append(
            table, star.build_new_rows(table, source_df, warehouse.read, settings)
        )


def _get_related_versions(
    archive: DataFrame, late_df: DataFrame, is_skipped: Column
) -> DataFrame:
    """Return all versions of every submission that has ever shared a participant with a late-arriving submission."""
    keys = archive.select("id", "received_at", normalized_participant_id())
    participants = (
        keys.join(late_df, "id", "left_semi").select("participant_id").distinct()
    )
    related = (
        skew_safe_join(
            keys, participants, {"participant_id": "participant_id"}, "left_semi"
        )
        .select("id")
        .distinct()
    )
    latest = (
        keys.join(related, "id", "left_semi")
        .groupBy("id")
        .agg(F.max("received_at").alias("last_received_at"))
    )
    latest = latest.join(
        late_df.select("id", F.lit(True).alias("is_late")), "id", "left"
    )
    versions = skew_safe_join(archive, latest, {"id": "id"}).dropDuplicates(
        ["id", "received_at"]
    )
    return versions.withColumn(
        "is_current", (F.col("received_at") == F.col("last_received_at")) & is_skipped
    )


def _get_loadable_answers(
    warehouse: Warehouse, submissions: DataFrame, settings: LoadSettings
) -> DataFrame:
    """Return one row per loadable choice, without fan-out from duplicates in the respondent dimension."""
    surveys = lookups.filter_feed_surveys(warehouse.read(DIM_SURVEY), settings)
    keyed_df = lookups.with_survey_key(
        flatten_and_validate(submissions).filter("valid"), surveys
    )
    answers = lookups.with_question_key(keyed_df, warehouse.read(DIM_QUESTION)).select(
        "id",
        "survey_key",
        "question_key",
        person_key("participant_id").alias("person"),
        "choice",
    )
    join_keys = {"survey_key": "survey_key", "person": "person"}
    matched_df = skew_safe_join(
        answers,
        get_group_memberships(warehouse.read(DIM_RESPONDENT)),
        join_keys,
        "left_semi",
    )
    return matched_df.withColumn("answer", category("choice"))


def _adjust_facts(warehouse: Warehouse, expected: DataFrame) -> DataFrame:
    expected, metrics = materialize_and_measure(
        expected, "targets", questions=F.collect_set("question_key")
    )
    join_keys = {
        "question_key": F.col("question_key"),
        "person": person_key("respondent_key"),
    }
    join_keys["answer"] = category("response_orig")
    facts = warehouse.read(FACT_RESPONSE).filter(
        F.col("question_key").isin(metrics["questions"])
    )
    actual_counts = facts.groupBy(
        *[expr.alias(name) for name, expr in join_keys.items()]
    ).count()
    count_delta = F.col("wanted") - F.zeroifnull("count")
    has_deletes = F.col("removed") > 0
    adjustments, delete_metrics = materialize_and_measure(
        expected.join(actual_counts, _ANSWER_KEY, "left")
        .withColumn("inserted", F.greatest(count_delta, F.lit(0)))
        .withColumn(
            "removed", F.greatest(F.when(F.col("withdrawn"), -count_delta), F.lit(0))
        )
        .filter(has_deletes | (F.col("inserted") > 0)),
        "changes",
        questions=F.collect_set(F.when(has_deletes, F.col("question_key"))),
    )
    # Duplicate facts are indistinguishable, so delete all copies of a withdrawn answer and reinsert the expected count.
    change = warehouse.rewrite_divisions(
        FACT_RESPONSE,
        delete_metrics["questions"],
        lambda df: skew_safe_join(
            df,
            adjustments.filter(has_deletes).select(*_ANSWER_KEY),
            join_keys,
            "left_anti",
        ),
    )
    num_copies = F.when(has_deletes, F.col("wanted")).otherwise(F.col("inserted"))
    new_facts = repeat_rows(
        adjustments.withColumnRenamed("person", "respondent_key"), num_copies
    )
    warehouse.commit(
        [*change.add, warehouse.write(FACT_RESPONSE, new_facts)], change.remove
    )
    return adjustments.select(
        *_QUESTION_PERSON_KEY, "response_orig", "inserted", "removed"
    )
