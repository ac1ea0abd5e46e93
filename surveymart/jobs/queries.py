"""Warehouse jobs exposed as named queries.

Each query runs the real job on a scratch warehouse seeded from the tables at ``location`` and returns the result.
The tables at ``location`` are never modified.
"""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveymart.functions.dates import timestamp_literal
from surveymart.jobs import (
    catch_up,
    consolidation,
    erasure,
    load,
    maintenance,
    merge,
    retract,
    summaries,
)
from surveymart.jobs.load import LoadStopped
from surveymart.plans import star
from surveymart.schemas import (
    DIM_QUESTION,
    DIM_RESPONDENT,
    DIM_RESPONSE_ITEM,
    DIM_SURVEY,
    ERASURE_REQUESTS,
    FACT_RESPONSE,
    FEED_PAGES,
    LOOKUP_TABLES,
    STAGING,
    STAR_TABLES,
    SUBMISSIONS,
    Table,
)
from surveymart.settings import SNAPSHOT, LoadSettings
from surveymart.sources.pages import FeedRequest, extract_pages
from surveymart.sources.tables import read_table, create_scratch_warehouse
from surveymart.storage.warehouse import Warehouse

_LOAD_TABLES = (*LOOKUP_TABLES, *STAR_TABLES)
_SEED_TABLES = (*LOOKUP_TABLES, DIM_RESPONSE_ITEM)


def staging_responses(spark: SparkSession, location: str) -> DataFrame:
    """Stage the full submission archive and return the new staging table."""
    warehouse = create_scratch_warehouse(spark, location)
    load.replace_staging(warehouse, read_table(spark, location, SUBMISSIONS))
    return warehouse.read(STAGING)


def sink_replace(spark: SparkSession, location: str) -> DataFrame:
    """Overwrite the staging table with the rows from the landed pages and return it."""
    warehouse = create_scratch_warehouse(spark, location, [STAGING])
    load.replace_staging(
        warehouse, extract_pages(warehouse, read_table(spark, location, FEED_PAGES))
    )
    return warehouse.read(STAGING)


def sink_append_nonempty(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Append the staged batch's facts and return the full fact table, including existing rows."""
    warehouse, _ = _append_table(spark, location, FACT_RESPONSE, settings)
    return warehouse.read(FACT_RESPONSE)


def load_dim_survey(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Append and return the staged batch's new surveys."""
    return _append_table(spark, location, DIM_SURVEY, settings)[1]


def load_dim_respondent(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Append and return the staged batch's new respondents."""
    return _append_table(spark, location, DIM_RESPONDENT, settings)[1]


def load_dim_response_item(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Append and return the staged batch's new answer options."""
    return _append_table(spark, location, DIM_RESPONSE_ITEM, settings)[1]


def load_dim_question(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Append and return the staged batch's new questions."""
    return _append_table(spark, location, DIM_QUESTION, settings)[1]


def load_fact_response(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Append and return the staged answers that resolve against the existing dimensions."""
    return _append_table(spark, location, FACT_RESPONSE, settings)[1]


def load_star_schema(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Load the staged batch into all five star tables and list the appended rows."""
    warehouse = create_scratch_warehouse(spark, location, [STAGING, *_LOAD_TABLES])
    return summaries.describe_appended(
        warehouse, load.load_staging(warehouse, settings)
    )


def load_full_reload(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Stage and load all landed pages, and list the rows written."""
    warehouse = create_scratch_warehouse(spark, location, _LOAD_TABLES)
    load_result = load.run_load(
        warehouse, _make_page_extractor(warehouse, location), settings, full_reload=True
    )
    return summaries.describe_load(warehouse, load_result)


def load_incremental(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Stage and load the landed responses that are newer than staging, and list the rows written."""
    warehouse = create_scratch_warehouse(spark, location, [STAGING, *_LOAD_TABLES])
    return summaries.describe_load(
        warehouse,
        load.run_load(warehouse, _make_page_extractor(warehouse, location), settings),
    )


def agg_load_counts(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Run the weekly load and return the written and total row counts for each table."""
    warehouse = create_scratch_warehouse(spark, location, [STAGING, *_LOAD_TABLES])
    return summaries.count_rows(
        warehouse,
        load.run_load(warehouse, _make_page_extractor(warehouse, location), settings),
    )


def load_weekly_series(
    spark: SparkSession,
    location: str,
    settings: LoadSettings = SNAPSHOT,
    weeks: int = 3,
) -> DataFrame:
    """Replay the most recent weekly loads from the archive into an empty warehouse and return row counts per run."""
    root = create_scratch_warehouse(spark, location, _SEED_TABLES).root
    archive = read_table(spark, location, SUBMISSIONS)

    def run_weekly_load(weeks_ago: int) -> DataFrame:
        as_of = settings.as_of - timedelta(weeks=weeks_ago)
        warehouse = Warehouse(spark, root)

        def extract(request: FeedRequest) -> DataFrame:
            return archive.filter(
                F.col("received_at") < timestamp_literal(as_of)
            ).filter(request.matches())

        return summaries.count_rows(
            warehouse, load.run_load(warehouse, extract, replace(settings, as_of=as_of))
        )

    return reduce(
        DataFrame.union,
        [run_weekly_load(weeks_ago) for weeks_ago in reversed(range(weeks))],
    )


def resume_stopped_load(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Exercise recovery: stop a load twice, resume it from its checkpoint, and compare row counts before and after."""
    warehouse = create_scratch_warehouse(spark, location, [STAGING, *_LOAD_TABLES])
    before = {table: warehouse.read(table) for table in STAR_TABLES}
    for stop_after in (DIM_RESPONDENT, FACT_RESPONSE):
        with suppress(LoadStopped):
            load.load_staging(
                Warehouse(spark, warehouse.root), settings, stop_after=stop_after
            )
    reopened_warehouse = Warehouse(spark, warehouse.root)
    load.load_staging(reopened_warehouse, settings)

    def count_rows(table: Table) -> DataFrame:
        snapshots = _union_snapshots(
            before[table].select(), reopened_warehouse.read(table).select()
        )
        return snapshots.agg(
            F.lit(table.name).alias("table_name"), *_before_and_after_counts()
        )

    rows_added = (F.col("rows_after") - F.col("rows_before")).alias("rows_added")
    return reduce(DataFrame.union, map(count_rows, STAR_TABLES)).select(
        "table_name", "rows_before", rows_added, "rows_after"
    )


def retract_window(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Retract recent surveys and return row counts per table and survey, before and after."""
    warehouse = create_scratch_warehouse(spark, location, retract.RETRACTED_TABLES)
    questions = warehouse.read(DIM_QUESTION).select("question_key", "survey_key")

    def read_survey_keys(table: Table) -> DataFrame:
        df = warehouse.read(table)
        with_survey_key = (
            df.join(questions, "question_key", "left") if table == FACT_RESPONSE else df
        )
        return with_survey_key.select(
            F.lit(table.name).alias("table_name"), "survey_key"
        )

    before = reduce(DataFrame.union, map(read_survey_keys, retract.RETRACTED_TABLES))
    retract.retract_recent(warehouse, settings)
    after = reduce(DataFrame.union, map(read_survey_keys, retract.RETRACTED_TABLES))
    return (
        _union_snapshots(before, after)
        .groupBy("table_name", "survey_key")
        .agg(*_before_and_after_counts())
    )


def rerun_last_week(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Retract recent surveys, reload all landed pages, and list the rows written by the reload."""
    warehouse = create_scratch_warehouse(spark, location, _LOAD_TABLES)
    _, load_result = retract.rerun(
        warehouse, _make_page_extractor(warehouse, location), settings
    )
    return summaries.describe_load(warehouse, load_result)


def backfill_star(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Backfill a new star schema from the full archive and count respondents, questions and facts per survey."""
    warehouse = create_scratch_warehouse(spark, location, LOOKUP_TABLES)
    warehouse.append(DIM_RESPONSE_ITEM, read_table(spark, location, DIM_RESPONSE_ITEM))
    load.backfill(warehouse, read_table(spark, location, SUBMISSIONS), settings)
    return summaries.count_rows_per_survey(warehouse)


def merge_facts(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Upsert the staged answers into the fact table and return it with each row's merge action."""
    warehouse = create_scratch_warehouse(spark, location, STAR_TABLES)
    return merge.merge_facts(warehouse, read_table(spark, location, STAGING), settings)


def merge_late_arrivals(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Merge the last week's late arrivals missed by the cursor, and count facts inserted and removed per survey."""
    warehouse = create_scratch_warehouse(spark, location, [STAGING, *_LOAD_TABLES])
    archive = read_table(spark, location, SUBMISSIONS)
    return (
        catch_up.merge_arrivals(
            warehouse, archive, settings, since=settings.as_of - timedelta(weeks=1)
        )
        .join(warehouse.read(DIM_QUESTION), "question_key")
        .join(warehouse.read(DIM_SURVEY), "survey_key")
        .groupBy("survey_name", "window_end")
        .agg(
            F.sum("inserted").alias("facts_inserted"),
            F.sum("removed").alias("facts_removed"),
        )
    )


def merge_changed_submissions(spark: SparkSession, location: str) -> DataFrame:
    """Upsert the landed pages into the archive's current submissions and summarize the latest version of each."""
    warehouse = create_scratch_warehouse(spark, location)
    merge.init_current_submissions(warehouse, read_table(spark, location, SUBMISSIONS))
    choices = F.flatten(F.array_compact("responses.choices"))
    return merge.merge_submissions(
        warehouse, read_table(spark, location, FEED_PAGES)
    ).select(
        "id",
        "merge_action",
        "version_at",
        "pulse_window_id",
        "participant_id",
        "responded_at",
        "needs_assistance",
        F.concat_ws("|", choices["choice"]).alias("choice_list"),
    )


def archive_staging_batch(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Archive the staged batch and count the history table's rows and submissions per response date."""
    warehouse = create_scratch_warehouse(spark, location, [STAGING])
    maintenance.archive_staging(warehouse, settings)
    grouped = warehouse.read(maintenance.STAGING_HISTORY).groupBy(
        "response_date", "last_updated"
    )
    return grouped.agg(
        F.count("*").alias("row_count"), F.count_distinct("id").alias("submissions")
    )


def dedupe_facts(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Deduplicate the feed's facts and return the resulting table."""
    return maintenance.dedupe_facts(
        create_scratch_warehouse(spark, location, STAR_TABLES), settings
    )


def apply_response_types(
    spark: SparkSession, location: str, min_agreement: float = 0.9
) -> DataFrame:
    """Append the staged batch's new options, fill in types that meet ``min_agreement``, and return all options."""
    warehouse, _ = _append_table(spark, location, DIM_RESPONSE_ITEM, SNAPSHOT)
    maintenance.fill_missing_response_types(warehouse, min_agreement)
    return warehouse.read(DIM_RESPONSE_ITEM)


def link_common_questions(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Link questions with the same cleaned text across surveys and return their survey and respondent counts."""
    warehouse = create_scratch_warehouse(spark, location, STAR_TABLES)
    linked_questions = maintenance.link_common_questions(warehouse, settings)
    return maintenance.compute_common_question_reach(
        linked_questions, warehouse.read(FACT_RESPONSE)
    )


def consolidate_dimensions(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Merge the feed's duplicate surveys, questions and respondents, and count each table's rows before and after."""
    warehouse = create_scratch_warehouse(
        spark, location, consolidation.CONSOLIDATED_TABLES
    )

    def read_keys() -> DataFrame:
        questions = warehouse.read(DIM_QUESTION).select("survey_key", "question_key")
        keys_by_table = {
            DIM_SURVEY: warehouse.read(DIM_SURVEY).select("survey_key"),
            DIM_QUESTION: questions,
            DIM_RESPONDENT: warehouse.read(DIM_RESPONDENT).select(
                "survey_key", "school_id"
            ),
            FACT_RESPONSE: warehouse.read(FACT_RESPONSE)
            .select("question_key")
            .join(questions, "question_key", "left"),
        }
        labeled_keys = [
            df.withColumn("table_name", F.lit(table.name))
            for table, df in keys_by_table.items()
        ]
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled_keys
        )

    before = read_keys()
    consolidation.consolidate(warehouse, settings)
    grouped = _union_snapshots(before, read_keys()).groupBy(
        "table_name", "survey_key", "question_key", "school_id"
    )
    return grouped.agg(*_before_and_after_counts())


def erase_participants(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Apply the erasure requests that are due and count rows per table and erased participant, before and after."""
    warehouse = create_scratch_warehouse(
        spark, location, [*erasure.ERASED_TABLES, DIM_SURVEY, DIM_QUESTION]
    )
    participants = erasure.get_participants_to_erase(
        read_table(spark, location, ERASURE_REQUESTS), settings
    )

    def read_erased_ids(table: Table) -> DataFrame:
        tagged = erasure.with_erased_id(
            warehouse, table, warehouse.read(table), participants, settings
        )
        return tagged.select(
            F.lit(table.name).alias("table_name"),
            F.col("erased_id").alias("participant_id"),
        )

    before = reduce(DataFrame.union, map(read_erased_ids, erasure.ERASED_TABLES))
    erasure.erase(warehouse, participants, settings)
    snapshots = _union_snapshots(
        before, reduce(DataFrame.union, map(read_erased_ids, erasure.ERASED_TABLES))
    )
    # Include every table and participant pair, even those with no rows. A null id stands for all other participants.
    table_names = F.explode(
        F.lit([table.name for table in erasure.ERASED_TABLES])
    ).alias("table_name")
    all_pairs = participants.union(spark.range(1).select(F.lit(None))).select(
        table_names, "participant_id"
    )
    grouped = snapshots.unionByName(all_pairs, allowMissingColumns=True).groupBy(
        "table_name", "participant_id"
    )
    return grouped.agg(*_before_and_after_counts())


def _make_page_extractor(warehouse: Warehouse, location: str) -> load.Extractor:
    return partial(
        extract_pages, warehouse, read_table(warehouse.spark, location, FEED_PAGES)
    )


def _append_table(
    spark: SparkSession, location: str, table: Table, settings: LoadSettings
) -> tuple[Warehouse, DataFrame]:
    warehouse = create_scratch_warehouse(spark, location, [STAGING, *_LOAD_TABLES])
    new_part = warehouse.append(
        table,
        star.build_new_rows(table, warehouse.read(STAGING), warehouse.read, settings),
    )
    return warehouse, warehouse.read(table, [new_part])


def _union_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    return before.withColumn("is_after", F.lit(False)).union(
        after.withColumn("is_after", F.lit(True))
    )


def _before_and_after_counts() -> list[Column]:
    return [
        F.count_if(~F.col("is_after")).alias("rows_before"),
        F.count_if("is_after").alias("rows_after"),
    ]
