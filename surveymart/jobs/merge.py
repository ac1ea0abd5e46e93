"""Upserts: idempotent loads in which a changed answer replaces the previous one."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveymart.functions.text import person_key
from surveymart.jobs.load import require_no_pending_load
from surveymart.operators.distinct import deduplicate_normalized, deduplicate_by_key
from surveymart.operators.joins import skew_safe_join
from surveymart.operators.sieve import key_hash, split_by_key_bitmap
from surveymart.plans import lookups, star
from surveymart.plans.scoring import person
from surveymart.plans.submissions import get_latest_submissions
from surveymart.schemas import (
    DIM_QUESTION,
    DIM_RESPONDENT,
    DIM_SURVEY,
    FACT_RESPONSE,
    INT,
    LONG,
    RAW_SUBMISSION_FIELDS,
    TEXT,
    TIMESTAMP,
    Table,
    struct,
)
from surveymart.settings import LoadSettings
from surveymart.sizing import has_small_inputs
from surveymart.sources.pages import extract_pages
from surveymart.storage.exports import rebalance_for_write
from surveymart.storage.scratch import materialize
from surveymart.storage.warehouse import Part, Warehouse

# Updates mostly affect recent windows. Window ids are free text, so they are hashed into a fixed number of buckets.
_NUM_WINDOW_BUCKETS = 1024

CURRENT_SUBMISSIONS = Table(
    "current_submissions",
    struct(**RAW_SUBMISSION_FIELDS, version_at=TIMESTAMP, window_group=INT),
    divided_by="window_group",
    wide_rows=True,
)
QUARANTINED_SUBMISSIONS = Table(
    "quarantined_submissions",
    struct(extract_id=LONG, page_number=INT, record_index=INT, **RAW_SUBMISSION_FIELDS),
)


def merge_facts(
    warehouse: Warehouse, staged: DataFrame, settings: LoadSettings
) -> DataFrame:
    """Upsert staged answers, replacing all facts for the same respondent and question regardless of survey age.

    Returns the merged fact table with a ``merge_action`` of ``inserted``, ``replaced`` or ``kept`` on each row.
    """
    require_no_pending_load(warehouse)
    existing_facts = warehouse.read(FACT_RESPONSE)
    new_part = warehouse.write(
        FACT_RESPONSE, _get_distinct_answers(warehouse, staged, settings)
    )
    new_facts = warehouse.read(FACT_RESPONSE, [new_part])
    # Collects only one key per partition to rewrite, regardless of the number of facts.
    affected_keys = [
        key for (key,) in new_facts.select("question_key").distinct().collect()
    ]
    is_affected = F.col("question_key").isin(affected_keys)

    def drop_replaced_facts(facts: DataFrame) -> DataFrame:
        # An unpartitioned folder may also hold facts for other questions; those bypass the join.
        unaffected = facts.filter(~is_affected.eqNullSafe(True))
        return unaffected.unionByName(
            _join_on_pairs(
                facts.filter(is_affected),
                _get_question_person_pairs(new_facts),
                "left_anti",
            )
        )

    change = warehouse.rewrite_divisions(
        FACT_RESPONSE, affected_keys, drop_replaced_facts
    )
    warehouse.commit([*change.add, new_part], change.remove)

    existing_pairs = _get_question_person_pairs(
        existing_facts.filter(is_affected)
    ).withColumn("merge_action", F.lit("replaced"))
    upserted = _join_on_pairs(new_facts, existing_pairs, "left").fillna(
        {"merge_action": "inserted"}
    )
    return upserted.unionByName(
        _read_unchanged_rows(warehouse, FACT_RESPONSE, new_part)
    )


def init_current_submissions(warehouse: Warehouse, archive: DataFrame) -> Part:
    """Initialize the current submissions table with the latest version of each archived submission."""
    latest = get_latest_submissions(archive).withColumnRenamed(
        "received_at", "version_at"
    )
    return warehouse.replace(
        CURRENT_SUBMISSIONS, latest.withColumn("window_group", _window_bucket())
    )


def merge_submissions(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    """Upsert submissions from landed pages into the current submissions table, which has one row per id.

    A submission replaces the stored one if it was fetched later. Those without an id are quarantined. Returns the
    merged table with a ``merge_action`` of ``inserted``, ``updated`` or ``kept`` on each row.
    """
    # Parsed submissions are much larger than their pages. Materialize them so comparisons read only a few columns.
    fetched = materialize(
        extract_pages(warehouse, pages).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "fetched",
    )
    merge_action = F.when(F.isnull("stored_at"), "inserted").otherwise("updated")
    changes = (
        _join_selected_rows(
            fetched, materialize(_find_rows_to_upsert(warehouse, fetched), "chosen")
        )
        .withColumns(
            {
                "merge_action": merge_action,
                "window_group": _window_bucket(),
                "valid": F.isnotnull("id"),
            }
        )
        .withColumnRenamed("fetched_at", "version_at")
        .drop("row", "stored_at")
    )
    new_part, quarantined = warehouse.write_split(
        changes, "valid", CURRENT_SUBMISSIONS, QUARANTINED_SUBMISSIONS
    )
    upserted = warehouse.read(
        CURRENT_SUBMISSIONS.with_columns(merge_action=TEXT, stored_in=INT), [new_part]
    )
    updated = upserted.filter(F.isnotnull("stored_in"))
    affected_buckets = [
        bucket for (bucket,) in updated.select("stored_in").distinct().collect()
    ]
    change = warehouse.rewrite_divisions(
        CURRENT_SUBMISSIONS,
        affected_buckets,
        lambda df: _anti_join_ids(df, updated.select("id")),
        keeps_balance=True,
    )
    warehouse.commit([*change.add, new_part, quarantined], change.remove)
    return upserted.drop("stored_in").unionByName(
        _read_unchanged_rows(warehouse, CURRENT_SUBMISSIONS, new_part)
    )


def _find_rows_to_upsert(warehouse: Warehouse, fetched: DataFrame) -> DataFrame:
    """Return the latest ``row`` per new or updated id, with the timestamp and bucket of the version it replaces."""
    position_cols = ["extract_id", "page_number", "record_index"]
    # Key submissions without an id by source position, so each one is quarantined and there is no null-key skew.
    id_key = F.concat(F.lit("id "), "id")
    incoming = fetched.select(
        "row",
        "fetched_at",
        *position_cols,
        F.coalesce(id_key, F.concat_ws(" ", *position_cols)).alias("key"),
    )
    existing = warehouse.read(CURRENT_SUBMISSIONS).select(
        id_key.alias("key"),
        F.col("version_at").alias("stored_at"),
        F.col("window_group").alias("stored_in"),
    )
    return (
        deduplicate_by_key(incoming, ["key"], ["fetched_at", *position_cols], last=True)
        .join(existing, "key", "left")
        .filter(F.isnull("stored_at") | (F.col("fetched_at") > F.col("stored_at")))
        .join(
            warehouse.read(QUARANTINED_SUBMISSIONS).select(*position_cols),
            position_cols,
            "left_anti",
        )
        .select("row", "stored_at", "stored_in")
    )


def _join_selected_rows(fetched: DataFrame, selected: DataFrame) -> DataFrame:
    """Inner join on ``row``, shuffling only submissions that may be dropped or may update a stored one."""
    non_inserts = fetched.select("row").join(
        selected.filter(F.isnull("stored_in")), "row", "left_anti"
    )
    candidates, inserts = split_by_key_bitmap(
        fetched, "row", non_inserts.select(key_hash("row"))
    )
    return candidates.join(selected, "row").unionByName(
        inserts, allowMissingColumns=True
    )


def _anti_join_ids(existing: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti join on ``id``. For large inputs, shuffle only possible matches and rebalance those that remain."""
    if has_small_inputs(existing):
        return existing.join(ids, "id", "left_anti")
    candidates, unmatched = split_by_key_bitmap(
        existing, "id", ids.select(key_hash("id"))
    )
    return unmatched.unionByName(
        rebalance_for_write(candidates.join(ids, "id", "left_anti"), "window_group")
    )


def _window_bucket() -> Column:
    return F.pmod(F.hash("pulse_window_id"), _NUM_WINDOW_BUCKETS)


def _get_distinct_answers(
    warehouse: Warehouse, staged: DataFrame, settings: LoadSettings
) -> DataFrame:
    respondents = warehouse.read(DIM_RESPONDENT).withColumn(
        "respondent_key", person_key("respondent_key")
    )
    answers = star.build_new_facts(
        staged,
        lookups.filter_staged_surveys(warehouse.read(DIM_SURVEY), staged),
        warehouse.read(DIM_QUESTION),
        respondents.select("survey_key", "respondent_key").distinct(),
        replace(settings, look_back_weeks=None),
    )
    return deduplicate_normalized(answers.distinct(), case_sensitive=["respondent_key"])


def _get_question_person_pairs(facts: DataFrame) -> DataFrame:
    return facts.select("question_key", person()).distinct()


def _join_on_pairs(facts: DataFrame, pairs: DataFrame, how: str) -> DataFrame:
    return skew_safe_join(
        facts,
        pairs,
        {"question_key": "question_key", "person": person_key("respondent_key")},
        how,
    )


def _read_unchanged_rows(
    warehouse: Warehouse, table: Table, new_part: Part
) -> DataFrame:
    other_parts = [part for part in warehouse.parts(table) if part != new_part]
    return warehouse.read(table, other_parts).withColumn("merge_action", F.lit("kept"))
