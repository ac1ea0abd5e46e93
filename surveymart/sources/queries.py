"""Named source queries over the tables at ``location``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveymart.plans.staging import get_next_query_date
from surveymart.plans.submissions import total_choice_count, length
from surveymart.schemas import (
    DIM_QUESTION,
    DIM_RESPONDENT,
    DIM_SURVEY,
    FACT_RESPONSE,
    FEED_PAGES,
    STAGING,
)
from surveymart.sources.pages import (
    PAGE_KEY,
    FeedRequest,
    extract_pages,
    read_submissions,
)
from surveymart.sources.sql_models import (
    BUNDLED_MODELS,
    Model,
    append_model,
    get_known_tables,
    run_models,
)
from surveymart.sources.tables import read_table, read_tables, create_scratch_warehouse

EXAMPLE_REQUESTS: Mapping[str, FeedRequest] = {
    "pulse": FeedRequest(pulse_id="12"),
    "window": FeedRequest(pulse_window_id="20005"),
    "pulse_after": FeedRequest(pulse_id="11", after="2024-01-29"),
}

# Consecutive school year end dates. The last one is repeated to show that a rerun is idempotent.
EXAMPLE_CUTOFFS = (date(2023, 7, 1), date(2024, 7, 1), date(2024, 7, 1))

_SUMMARY_COLUMNS = (
    *PAGE_KEY,
    "record_index",
    "id",
    "pulse_id",
    "pulse_window_id",
    "participant_id",
    "responded_at",
)


def scan_paged_json(spark: SparkSession, location: str) -> DataFrame:
    """Return every submission on the landed pages, with its position and its answer and choice counts."""
    return extract_pages(
        create_scratch_warehouse(spark, location),
        read_table(spark, location, FEED_PAGES),
    ).select(
        *PAGE_KEY,
        "record_index",
        "id",
        "pulse_id",
        "pulse_name",
        "pulse_window_id",
        "participant_id",
        "display_id",
        "responded_at",
        "needs_assistance",
        length("responses").alias("answers"),
        total_choice_count().alias("choices"),
    )


def scan_pulse_filter(
    spark: SparkSession,
    location: str,
    requests: Mapping[str, FeedRequest] = EXAMPLE_REQUESTS,
) -> DataFrame:
    """Return the submissions matching each named request, parsing the pages only once for all requests."""
    matched_names = F.array(
        *[F.when(request.matches(), name) for name, request in requests.items()]
    )
    submissions = read_submissions(
        read_table(spark, location, FEED_PAGES), *requests.values()
    )
    return submissions.select(
        F.explode(matched_names).alias("request"), *_SUMMARY_COLUMNS
    ).filter(F.isnotnull("request"))


def scan_after_date(spark: SparkSession, location: str) -> DataFrame:
    """Return the landed submissions that the next incremental load would extract."""
    pages, staged = read_tables(spark, location, FEED_PAGES, STAGING)
    return read_submissions(
        pages, FeedRequest(after=get_next_query_date(staged))
    ).select(*_SUMMARY_COLUMNS)


def scan_table(spark: SparkSession, location: str) -> DataFrame:
    """Read the staging table with its declared schema."""
    return read_table(spark, location, STAGING)


def scan_sql_model(
    spark: SparkSession, location: str, start_month: int = 7
) -> DataFrame:
    """Run the bundled inventory model, append its result to a table, and return the appended rows."""
    warehouse = create_scratch_warehouse(
        spark, location, [DIM_SURVEY, DIM_RESPONDENT, DIM_QUESTION, FACT_RESPONSE]
    )
    model_file = BUNDLED_MODELS / "warehouse_inventory.sql"
    return append_model(
        warehouse, model_file, "warehouse_inventory", {"start_month": start_month}
    )


def run_sql_models(
    spark: SparkSession, location: str, cutoffs: Sequence[date] = EXAMPLE_CUTOFFS
) -> DataFrame:
    """Build a small student-domain mart by running three bundled models once per cutoff, and return its fact rows."""
    warehouse = create_scratch_warehouse(
        spark, location, [DIM_SURVEY, DIM_RESPONDENT, DIM_QUESTION, FACT_RESPONSE]
    )
    model_files = [
        BUNDLED_MODELS / f"{name}.sql"
        for name in ("dim_student", "dim_domain", "fact_student_domain")
    ]
    for cutoff in cutoffs:
        run_models(warehouse, model_files, {"until": cutoff})
    models = list(map(Model.read, model_files))
    tables = get_known_tables(warehouse, models)
    students, domains, facts = (
        warehouse.read(tables[model.table_name]) for model in models
    )
    return (
        facts.join(students, "student_key")
        .join(domains, "domain_key")
        .select(
            "survey_key",
            "local_id",
            "question_domain",
            "student_key",
            "domain_key",
            "questions_answered",
        )
    )
