"""Named streaming queries: each processes all available input at ``location``, stops, and returns its result."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveymart.jobs.summaries import describe_load
from surveymart.plans.submissions import length
from surveymart.schemas import (
    FEED_PAGES,
    LOOKUP_TABLES,
    STAR_TABLES,
    SUBMISSIONS,
    Table,
)
from surveymart.settings import SNAPSHOT, LoadSettings
from surveymart.sources.tables import open_tables, create_scratch_warehouse
from surveymart.streaming import alerts, ingest, live_figures
from surveymart.streaming.runner import read_parquet_stream


def load_stream(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Load pending submissions into staging and the star schema, and summarize what was written."""
    warehouse = create_scratch_warehouse(
        spark, location, [*LOOKUP_TABLES, *STAR_TABLES]
    )
    loads = ingest.load_arrivals(
        warehouse, _get_table_paths(spark, location, SUBMISSIONS), settings
    )
    return describe_load(warehouse, *loads)


def stream_land_pages(spark: SparkSession, location: str) -> DataFrame:
    """Archive submissions from pending pages, and return archive counts per response date."""
    warehouse = create_scratch_warehouse(spark, location)
    ingest.land_pages(warehouse, _read_table_stream(spark, location, FEED_PAGES))
    grouped_by_date = warehouse.read(ingest.SUBMISSION_ARCHIVE).groupBy("response_date")
    return grouped_by_date.agg(
        F.count("*").alias("records"),
        F.count_distinct("id").alias("submissions"),
        F.sum(length("responses.question_id")).alias("answers"),
        F.max("received_at").alias("last_fetched_at"),
    )


def stream_assistance_alerts(spark: SparkSession, location: str) -> DataFrame:
    """Return one alert for each submission that requested assistance in any version."""
    warehouse = create_scratch_warehouse(spark, location)
    alerts.track_alerts(warehouse, _read_table_stream(spark, location, SUBMISSIONS))
    return warehouse.read(alerts.ASSISTANCE_ALERTS).drop("raised_on")


def stream_question_favorability(spark: SparkSession, location: str) -> DataFrame:
    """Return the current favorability of each question in each window."""
    warehouse = create_scratch_warehouse(spark, location)
    live_figures.track_question_favorability(
        warehouse, _read_table_stream(spark, location, SUBMISSIONS)
    )
    return warehouse.read(live_figures.QUESTION_FAVORABILITY)


def stream_window_progress(spark: SparkSession, location: str) -> DataFrame:
    """Return daily submission and participant counts per window and district."""
    warehouse = create_scratch_warehouse(spark, location)
    live_figures.track_window_progress(
        warehouse, _read_table_stream(spark, location, SUBMISSIONS)
    )
    return warehouse.read(live_figures.WINDOW_PROGRESS)


def _get_table_paths(spark: SparkSession, location: str, table: Table) -> list[str]:
    paths = open_tables(spark, location).paths(table)
    if not paths:
        raise FileNotFoundError(f"{location} holds no {table.name} to stream from")
    return paths


def _read_table_stream(spark: SparkSession, location: str, table: Table) -> DataFrame:
    return reduce(
        DataFrame.union,
        [
            read_parquet_stream(spark, table, path)
            for path in _get_table_paths(spark, location, table)
        ],
    )
