"""Streaming ingestion of feed pages into an archive, and of submissions into the star schema."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveymart.functions.dates import leading_date
from surveymart.jobs.load import Load, load_submissions, resume_load
from surveymart.schemas import (
    DATE,
    INT,
    LONG,
    QUARANTINED_PAGES,
    SUBMISSIONS,
    Table,
    struct,
)
from surveymart.session import side_by_side
from surveymart.settings import LoadSettings
from surveymart.sources.page_json import record_count
from surveymart.sources.pages import (
    PAGE_KEY,
    select_latest_pages,
    list_pages,
    explode_pages,
)
from surveymart.storage.warehouse import Warehouse
from surveymart.streaming.runner import (
    Progress,
    filter_history_by_keys,
    read_parquet_stream,
    run_stream,
)

LANDED_PAGES = Table("landed_pages", struct(extract_id=LONG, page_number=INT))
# The submission archive used by the reports, with lineage columns identifying each submission's source page.
SUBMISSION_ARCHIVE = replace(
    SUBMISSIONS.with_columns(
        extract_id=LONG, page_number=INT, record_index=INT, response_date=DATE
    ),
    divided_by="response_date",
    always_divided=True,
)


def load_arrivals(
    warehouse: Warehouse, source_paths: Sequence[str], settings: LoadSettings
) -> list[Load]:
    """Stage and load all unprocessed submissions under ``source_paths``, and return the loads that ran.

    There is no date cursor, so late and undated submissions are loaded too. A load's output depends on how rows are
    batched, so all pending input is always processed as one load. An incomplete load from a previous run is
    resumed first, using that run's settings.
    """
    submissions = reduce(
        DataFrame.union,
        [
            read_parquet_stream(warehouse.spark, SUBMISSIONS, path)
            for path in source_paths
        ],
    )
    resumed_load = resume_load(warehouse)
    loads = [resumed_load] if resumed_load else []

    def apply_batch(batch_df: DataFrame, progress: Progress) -> None:
        loads.append(load_submissions(warehouse, batch_df, settings, notes=progress))

    run_stream(warehouse, "load", submissions, apply_batch)
    return loads


def land_pages(
    warehouse: Warehouse, pages: DataFrame, every: str | None = None
) -> None:
    """Archive each streamed page's submissions exactly once, and quarantine malformed pages.

    Pages can arrive out of order, so an empty page is not treated as the end of its extract.
    """

    def apply_batch(batch_df: DataFrame, progress: Progress) -> None:
        landed_keys = filter_history_by_keys(
            warehouse.read(LANDED_PAGES), batch_df.select(*PAGE_KEY)
        )
        flagged_pages = list_pages(batch_df).join(
            landed_keys.withColumn("landed", F.lit(True)), list(PAGE_KEY), "left"
        )
        new_pages = select_latest_pages(
            batch_df, flagged_pages, wanted=F.isnull("landed")
        )
        malformed_pages = new_pages.filter(record_count("body").isNull())
        submissions = explode_pages(new_pages).withColumnRenamed(
            "fetched_at", "received_at"
        )
        outputs = {
            SUBMISSION_ARCHIVE: submissions.withColumn(
                "response_date", leading_date("responded_at")
            ),
            QUARANTINED_PAGES: malformed_pages.join(
                warehouse.read(QUARANTINED_PAGES), list(PAGE_KEY), "left_anti"
            ),
            LANDED_PAGES: new_pages,
        }
        write_tasks = [
            partial(warehouse.write, table, df) for table, df in outputs.items()
        ]
        warehouse.commit(add=side_by_side(warehouse.spark, write_tasks), notes=progress)
        for table in outputs:
            warehouse.compact(table)

    run_stream(warehouse, "land_pages", pages, apply_batch, every)
