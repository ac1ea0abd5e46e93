"""Load job: stage a batch of submissions and append its new rows to the star schema.

A load commits one table at a time and checkpoints its progress in each commit, so an interrupted load resumes instead
of starting over. The final commit replaces staging with the batch. The next extract derives its cursor from staging,
so the cursor advances only after the batch is fully loaded.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from surveymart.plans import staging, star
from surveymart.plans.submissions import get_latest_submissions
from surveymart.schemas import (
    DIM_QUESTION,
    DIM_RESPONDENT,
    DIM_RESPONSE_ITEM,
    DIM_SURVEY,
    FACT_RESPONSE,
    LOOKUP_TABLES,
    QUARANTINED_ROWS,
    STAGING,
    STAR_TABLES,
    Table,
)
from surveymart.session import side_by_side
from surveymart.settings import LoadSettings
from surveymart.sizing import has_small_inputs, repartition_by_cores
from surveymart.sources.pages import FeedRequest
from surveymart.storage.scratch import materialize
from surveymart.storage.warehouse import Part, Warehouse

log = logging.getLogger(__name__)

# Takes a feed request and returns nested submissions.
Extractor = Callable[[FeedRequest], DataFrame]

# Tables within a step are computed concurrently and committed in order. Questions do not depend on the batch's new
# options, because those have no response type yet and so cannot determine a question's type.
_STEPS = (
    (DIM_SURVEY,),
    (DIM_RESPONDENT, DIM_RESPONSE_ITEM, DIM_QUESTION),
    (FACT_RESPONSE,),
)

LOAD_METADATA_KEY = "load"


class LoadStopped(RuntimeError):
    """Raised when a load is stopped on request before it completes."""


@dataclass(frozen=True)
class Load:
    """The state of a load. It is persisted in the warehouse and holds everything needed to resume.

    Attributes:
        request: The feed request, or ``None`` if the batch came from another source.
        appended: The part appended to each star table so far, keyed by table name.
    """

    settings: LoadSettings
    batch: Part
    request: FeedRequest | None = None
    quarantined_rows: int = 0
    appended: Mapping[str, Part] = field(default_factory=dict)
    complete: bool = False

    @classmethod
    def of_nothing(cls, settings: LoadSettings) -> Load:
        """Return an empty, completed load for a run with no input."""
        return cls(settings, Part(STAGING.name, folder="", rows=0), complete=True)

    @property
    def query_date(self) -> str | None:
        """The cursor used to extract the batch, if any."""
        return self.request.after if self.request else None

    @property
    def rows_written(self) -> dict[str, int]:
        """The number of rows written to staging and to each star table."""
        row_counts = {
            STAGING.name: self.batch.rows,
            **{table.name: 0 for table in STAR_TABLES},
        }
        return row_counts | {name: part.rows for name, part in self.appended.items()}

    def appended_rows(self, warehouse: Warehouse, table: Table) -> DataFrame:
        """Return the rows that this load appended to a star table."""
        return warehouse.read(
            table, [part for name, part in self.appended.items() if name == table.name]
        )

    def as_note(self) -> dict[str, Any]:
        """Serialize the load state as commit metadata."""
        return {
            LOAD_METADATA_KEY: {**asdict(self), "settings": self.settings.to_json()}
        }


def get_last_load(warehouse: Warehouse) -> Load | None:
    """Return the most recent load that staged any rows, whether or not it completed."""
    metadata = warehouse.note(LOAD_METADATA_KEY)
    if metadata is None:
        return None
    nested_fields = {
        "settings": LoadSettings.from_json(metadata["settings"]),
        "batch": Part(**metadata["batch"]),
        "request": FeedRequest(**metadata["request"]) if metadata["request"] else None,
        "appended": {name: Part(**part) for name, part in metadata["appended"].items()},
    }
    return Load(**(metadata | nested_fields))


def run_load(
    warehouse: Warehouse,
    extract: Extractor,
    settings: LoadSettings,
    *,
    full_reload: bool = False,
) -> Load:
    """Run the weekly load, either incrementally from the day after the latest staged response or in full.

    A full reload resets staging but not the star schema, so it duplicates recent facts; use ``retract.rerun`` to
    avoid that. Any pending load is resumed first. If that load was itself a full extract, a retried full reload
    only resumes it and does not extract again.
    """
    resumed_load = resume_load(warehouse)
    if resumed_load and full_reload and resumed_load.request == FeedRequest():
        return resumed_load
    request = FeedRequest(
        after=(
            None
            if full_reload
            else staging.get_next_query_date(warehouse.read(STAGING))
        )
    )
    log.info(
        "extracting %s",
        f"responses from {request.after} on" if request.after else "all responses",
    )
    return load_submissions(warehouse, extract(request), settings, request=request)


def write_batch(warehouse: Warehouse, submissions: DataFrame) -> tuple[Part, Part]:
    """Flatten, cast and write submissions in one pass. Returns the valid and invalid parts, both uncommitted."""
    validated = staging.flatten_and_validate(
        repartition_by_cores(submissions)
        if has_small_inputs(submissions)
        else submissions
    )
    return warehouse.write_split(
        validated, "valid", if_true=STAGING, if_false=QUARANTINED_ROWS
    )


def replace_staging(warehouse: Warehouse, submissions: DataFrame) -> Part:
    """Overwrite staging with the submissions' valid rows, if there are any, without loading the star schema."""
    require_no_pending_load(warehouse)
    batch, quarantined = write_batch(warehouse, submissions)
    warehouse.commit(
        add=[batch, quarantined], remove=warehouse.parts(STAGING) if batch.rows else []
    )
    return batch


def load_submissions(
    warehouse: Warehouse,
    submissions: DataFrame,
    settings: LoadSettings,
    *,
    request: FeedRequest | None = None,
    notes: Mapping[str, Any] | None = None,
) -> Load:
    """Stage and load nested submissions. If there are no valid rows, staging and the star schema are unchanged.

    ``notes`` are written in the commit that registers the batch, so callers can checkpoint their own progress.
    """
    require_no_pending_load(warehouse)
    _require_lookups(warehouse)
    batch, quarantined = write_batch(warehouse, submissions)
    log.info("staged %d rows and quarantined %d", batch.rows, quarantined.rows)
    load = Load(settings, batch, request, quarantined.rows)
    if not batch.rows:
        warehouse.commit(add=[quarantined], notes=notes)
        return replace(load, complete=True)
    warehouse.commit(add=[quarantined], notes={**(notes or {}), **load.as_note()})
    return _finish_load(warehouse, load)


def load_staging(
    warehouse: Warehouse, settings: LoadSettings, *, stop_after: Table | None = None
) -> Load:
    """Load the star schema from the current staging table.

    Rerunning on the same batch resumes an incomplete load and is a no-op for a completed one.
    ``stop_after`` raises ``LoadStopped`` once that table is appended, for example to assign response types to new
    answer options before the questions are loaded.
    """
    parts = warehouse.parts(STAGING)
    last_load = get_last_load(warehouse)
    if last_load and parts == [last_load.batch]:
        return resume_load(warehouse, stop_after=stop_after) or last_load
    require_no_pending_load(warehouse)
    staged = warehouse.read(STAGING)
    batch = (
        replace(parts[0], rows=staged.count())
        if len(parts) == 1
        else warehouse.write(STAGING, staged)
    )
    if not batch.rows:
        return Load.of_nothing(settings)
    _require_lookups(warehouse)
    load = Load(settings, batch)
    warehouse.commit(add=[batch], remove=parts, notes=load.as_note())
    return _finish_load(warehouse, load, stop_after)


def resume_load(
    warehouse: Warehouse, *, stop_after: Table | None = None
) -> Load | None:
    """Resume a pending load with its original settings. Returns ``None`` if there is none."""
    load = get_last_load(warehouse)
    if load is None or load.complete:
        return None
    log.info("resuming the load of %s", load.settings.as_of)
    return _finish_load(warehouse, load, stop_after)


def backfill(warehouse: Warehouse, archive: DataFrame, settings: LoadSettings) -> Load:
    """Load the full history from the latest version of each archived submission. Requires an empty fact table."""
    if warehouse.parts(FACT_RESPONSE):
        raise ValueError(
            f"{warehouse.root} already holds facts, which a backfill would duplicate"
        )
    return load_submissions(
        warehouse,
        get_latest_submissions(archive),
        replace(settings, look_back_weeks=None),
    )


def require_no_pending_load(warehouse: Warehouse) -> None:
    """Raise if a load is pending, since resuming it later would duplicate or undo the caller's change."""
    load = get_last_load(warehouse)
    if load and not load.complete:
        raise RuntimeError(f"the load of {load.settings.as_of} has to be resumed first")


def _require_lookups(warehouse: Warehouse) -> None:
    """Raise if lookup tables are missing, since a load would drop every answer and still advance the cursor."""
    if missing := [table.name for table in LOOKUP_TABLES if not warehouse.parts(table)]:
        raise ValueError(f"{warehouse.root} lacks the lookups {missing}")


def _finish_load(
    warehouse: Warehouse, load: Load, stop_after: Table | None = None
) -> Load:
    try:
        load = _append_star_tables(warehouse, load, stop_after)
        load = replace(load, complete=True)
        warehouse.commit(
            add=[load.batch], remove=warehouse.parts(STAGING), notes=load.as_note()
        )
    except Exception as error:
        log.error(
            "the load of %s failed and can be resumed: %s", load.settings.as_of, error
        )
        raise
    log.info("the load of %s succeeded: %s", load.settings.as_of, load.rows_written)
    return load


def _append_star_tables(
    warehouse: Warehouse, load: Load, stop_after: Table | None
) -> Load:
    staged = warehouse.read(STAGING, [load.batch])
    settings = load.settings
    # Summarize a large batch once and reuse the result for all dimensions that do not depend on the respondent.
    summary_tables = [
        table
        for table in star.SUMMARY_DERIVED_TABLES
        if table.name not in load.appended
    ]
    summary = (
        materialize(star.summarize_batch(staged), "outline")
        if summary_tables and not has_small_inputs(staged)
        else staged
    )

    def write_new_rows(table: Table) -> Part:
        source = summary if table in summary_tables else staged
        return warehouse.write(
            table, star.build_new_rows(table, source, warehouse.read, settings)
        )

    for step in _STEPS:
        pending_tables = [table for table in step if table.name not in load.appended]
        if stop_after in pending_tables:
            pending_tables = pending_tables[: pending_tables.index(stop_after) + 1]
        for part in side_by_side(
            warehouse.spark,
            [partial(write_new_rows, table) for table in pending_tables],
        ):
            load = replace(load, appended={**load.appended, part.table: part})
            warehouse.commit(add=[part], notes=load.as_note())
            log.info("%s: appended %d rows", part.table, part.rows)
        if stop_after in pending_tables:
            raise LoadStopped(f"stopped after {stop_after.name}")
    return load
