"""Delete recent surveys from the star schema so they can be reloaded without duplicates."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import functions as F

from surveymart.jobs.load import (
    LOAD_METADATA_KEY,
    Extractor,
    Load,
    load_submissions,
    resume_load,
)
from surveymart.plans import lookups
from surveymart.schemas import (
    DIM_QUESTION,
    DIM_RESPONDENT,
    DIM_SURVEY,
    FACT_RESPONSE,
    Table,
)
from surveymart.session import side_by_side
from surveymart.settings import LoadSettings
from surveymart.sources.pages import FeedRequest
from surveymart.storage.warehouse import Change, Warehouse

log = logging.getLogger(__name__)

# Answer options are not retracted because they are shared across surveys and their types are assigned manually.
RETRACTED_TABLES = (DIM_SURVEY, DIM_RESPONDENT, DIM_QUESTION, FACT_RESPONSE)


def get_recent_keys(
    warehouse: Warehouse, settings: LoadSettings
) -> dict[Table, tuple[str, list[int]]]:
    """Map each retracted table to the key column and values that identify its rows for recent surveys."""
    surveys = lookups.filter_recent_surveys(warehouse.read(DIM_SURVEY), settings)
    keys = surveys.join(warehouse.read(DIM_QUESTION), "survey_key", "left").agg(
        *[
            F.sort_array(F.collect_set(key)).alias(key)
            for key in ("survey_key", "question_key")
        ]
    )
    key_values = keys.first()
    key_columns = {
        table: "question_key" if table == FACT_RESPONSE else "survey_key"
        for table in RETRACTED_TABLES
    }
    return {
        table: (column, key_values[column]) for table, column in key_columns.items()
    }


def retract_recent(warehouse: Warehouse, settings: LoadSettings) -> dict[str, int]:
    """Delete the feed's surveys within the look-back window, along with their respondents, questions and facts.

    Partitions of other surveys are neither read nor rewritten. All four tables change in one atomic commit, so an
    interrupted run deletes nothing and is safe to retry. Returns the number of rows removed per table.
    """
    resume_load(warehouse)
    recent_keys = get_recent_keys(warehouse, settings)
    if not any(keys for _, keys in recent_keys.values()):
        return {table.name: 0 for table in RETRACTED_TABLES}

    def prepare_delete(
        table: Table, column: str, keys: list[int]
    ) -> tuple[Change, int]:
        change = warehouse.without(table, F.col(column).isin(keys))
        return change, warehouse.count(table, change.remove) - warehouse.count(
            table, change.add
        )

    changes, counts = zip(
        *side_by_side(
            warehouse.spark,
            [
                partial(prepare_delete, table, *recent_keys[table])
                for table in recent_keys
            ],
        )
    )
    change = Change.of_all(changes)
    # Clear the load state so the staged batch is no longer treated as loaded.
    warehouse.commit(change.add, change.remove, notes={LOAD_METADATA_KEY: None})
    rows_removed = {table.name: count for table, count in zip(recent_keys, counts)}
    log.info("rows removed: %s", rows_removed)
    return rows_removed


def rerun(
    warehouse: Warehouse, extract: Extractor, settings: LoadSettings
) -> tuple[dict[str, int], Load]:
    """Retract and reload recent surveys. Returns the number of rows removed per table, and the load.

    A full reload is needed because some answers to those surveys predate the cursor. The extract runs first, so
    nothing is deleted if the feed is unreachable or returns only errors.
    """
    full_request = FeedRequest(must_be_readable=True)
    submissions = extract(full_request)
    rows_removed = retract_recent(warehouse, settings)
    return rows_removed, load_submissions(
        warehouse, submissions, settings, request=full_request
    )
