"""Process privacy erasure requests by removing all of a participant's rows from the warehouse."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveymart.functions.dates import timestamp_literal
from surveymart.functions.text import fold, person_key
from surveymart.jobs.load import get_last_load, resume_load
from surveymart.jobs.maintenance import STAGING_HISTORY
from surveymart.jobs.merge import CURRENT_SUBMISSIONS, QUARANTINED_SUBMISSIONS
from surveymart.operators.joins import lookup_join, skew_safe_join
from surveymart.plans import lookups
from surveymart.schemas import (
    DIM_QUESTION,
    DIM_RESPONDENT,
    DIM_SURVEY,
    FACT_RESPONSE,
    QUARANTINED_ROWS,
    STAGING,
    SUBMISSIONS,
    Table,
)
from surveymart.session import side_by_side
from surveymart.settings import LoadSettings
from surveymart.storage.warehouse import Change, Warehouse
from surveymart.streaming.alerts import ASSISTANCE_ALERTS
from surveymart.streaming.ingest import SUBMISSION_ARCHIVE

log = logging.getLogger(__name__)

ERASED_TABLES = (SUBMISSIONS, STAGING, DIM_RESPONDENT, FACT_RESPONSE)
# Other jobs write copies of the same rows to these tables.
_DERIVED_TABLES = (
    QUARANTINED_ROWS,
    STAGING_HISTORY,
    CURRENT_SUBMISSIONS,
    QUARANTINED_SUBMISSIONS,
    ASSISTANCE_ALERTS,
)


def get_participants_to_erase(requests: DataFrame, settings: LoadSettings) -> DataFrame:
    """Return each distinct ``participant_id`` with a request that is undated or no later than ``settings.as_of``."""
    is_due = F.isnull("requested_at") | (
        F.col("requested_at") <= timestamp_literal(settings.as_of)
    )
    participants = requests.filter(is_due).select(
        person_key("participant_id").alias("participant_id")
    )
    return participants.filter(F.col("participant_id") != "").distinct()


def erase(warehouse: Warehouse, people: DataFrame, settings: LoadSettings) -> list[str]:
    """Remove the given participants' rows from the archive, staging, the star schema and their derived tables.

    All tables are updated in one atomic commit, so an interrupted run removes nothing and is safe to retry. The job
    never writes a copy of an erased row, but it does not delete files either. It returns the folders that may still
    contain erased rows: superseded warehouse folders and the external folders it detached. Erasure is complete only
    once those have been expired. Raw feed pages and streaming checkpoints are not modified.
    """
    resume_load(warehouse)

    def erase_from_table(table: Table) -> Change:
        if table == SUBMISSIONS and any(
            part.divided for part in warehouse.parts(table)
        ):
            table = SUBMISSION_ARCHIVE
        add_erased_id = partial(
            with_erased_id, warehouse, table, people=people, settings=settings
        )
        return warehouse.rewrite(
            table,
            concerned=lambda rows: add_erased_id(rows).filter(F.isnotnull("erased_id")),
            change=lambda rows: add_erased_id(rows).filter(F.isnull("erased_id")),
        )

    tables = [
        table for table in (*ERASED_TABLES, *_DERIVED_TABLES) if warehouse.parts(table)
    ]
    change = Change.of_all(
        side_by_side(
            warehouse.spark, [partial(erase_from_table, table) for table in tables]
        )
    )
    warehouse.commit(change.add, change.remove, _build_load_metadata(warehouse, change))
    folders_to_expire = [
        *warehouse.unused_folders(),
        *(part.folder for part in change.remove if part.is_attached),
    ]
    log.info("%d superseded folders remain to be expired", len(folders_to_expire))
    return folders_to_expire


def with_erased_id(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    people: DataFrame,
    settings: LoadSettings,
) -> DataFrame:
    """Add ``erased_id``: the matching participant ID from ``people``, or null if there is none.

    Rows from other source systems never match, because their IDs identify different people.
    """
    person_id: Column = F.col("participant_id")
    if table in (DIM_RESPONDENT, FACT_RESPONSE):
        non_feed_df = warehouse.read(DIM_SURVEY).filter(
            fold("source_system") != fold(F.lit(settings.source_system))
        )
        key = "survey_key"
        if table == FACT_RESPONSE:
            non_feed_df = lookups.filter_by_surveys(
                warehouse.read(DIM_QUESTION), non_feed_df
            )
            key = "question_key"
        rows = lookup_join(
            rows,
            non_feed_df.select(key, F.lit(True).alias("is_foreign")),
            {key: key},
            "left",
        )
        person_id = F.when(F.isnull("is_foreign"), F.col("respondent_key"))
    ids_to_erase = people.select(
        "participant_id", F.col("participant_id").alias("erased_id")
    )
    return skew_safe_join(
        rows, ids_to_erase, {"participant_id": person_key(person_id)}, "left"
    )


def _build_load_metadata(warehouse: Warehouse, change: Change) -> dict:
    """Build metadata that drops the last load's folder references but keeps its remaining batch marked as loaded."""
    last_load = get_last_load(warehouse)
    if not last_load or not change.remove:
        return {}
    batch = last_load.batch
    if batch in change.remove or batch not in warehouse.parts(STAGING):
        replacement_parts = [
            part
            for part in change.add
            if part.table == STAGING.name and batch in change.remove
        ]
        batch = (
            replacement_parts[0]
            if replacement_parts
            else replace(batch, folder="", rows=0)
        )
    return replace(last_load, batch=batch, appended={}).as_note()
