"""Load summaries, built as DataFrames from the stored warehouse tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveymart.functions.dates import timestamp_literal
from surveymart.jobs.load import Load
from surveymart.schemas import (
    DIM_QUESTION,
    DIM_RESPONDENT,
    DIM_RESPONSE_ITEM,
    DIM_SURVEY,
    FACT_RESPONSE,
    STAGING,
    STAR_TABLES,
)
from surveymart.storage.warehouse import Warehouse

_DETAIL_COLUMNS = (
    "respondent_key",
    "school_id",
    "question",
    "response_type",
    "response_orig",
)


def describe_appended(warehouse: Warehouse, *loads: Load) -> DataFrame:
    """Count the rows the loads appended to the star schema, resolving keys to names and grouping identical rows."""
    parts = [part for load in loads for part in load.appended.values()]
    appended = {
        table: warehouse.read(
            table, [part for part in parts if part.table == table.name]
        )
        for table in STAR_TABLES
    }
    surveys = warehouse.read(DIM_SURVEY).select(
        "survey_key", "survey_name", "window_end"
    )
    questions = warehouse.read(DIM_QUESTION).select(
        "question_key", "survey_key", "question", "response_type"
    )
    details = {
        DIM_SURVEY: appended[DIM_SURVEY].select("survey_key"),
        DIM_RESPONDENT: appended[DIM_RESPONDENT].select(
            "survey_key", "respondent_key", "school_id"
        ),
        DIM_RESPONSE_ITEM: appended[DIM_RESPONSE_ITEM].select("response_orig"),
        DIM_QUESTION: appended[DIM_QUESTION].select(
            "survey_key", "question", "response_type"
        ),
        FACT_RESPONSE: appended[FACT_RESPONSE].join(questions, "question_key", "left"),
    }
    all_details = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        [
            detail.withColumn("table_name", F.lit(table.name))
            for table, detail in details.items()
        ],
    )
    return (
        all_details.join(surveys, "survey_key", "left")
        .groupBy("table_name", "survey_name", "window_end", *_DETAIL_COLUMNS)
        .agg(F.count("*").alias("row_count"))
    )


def describe_load(warehouse: Warehouse, *loads: Load) -> DataFrame:
    """Return the ``describe_appended`` summary plus one row with the staged row count."""
    batch = warehouse.read(STAGING, [load.batch for load in loads])
    staged_count = batch.agg(
        F.lit(STAGING.name).alias("table_name"), F.count("*").alias("row_count")
    )
    return describe_appended(warehouse, *loads).unionByName(
        staged_count, allowMissingColumns=True
    )


def count_rows(warehouse: Warehouse, load: Load) -> DataFrame:
    """Return the number of rows a load wrote and the current row count, for staging and each star schema table."""
    table_counts = [
        warehouse.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.lit(load.rows_written[table.name]).cast("bigint").alias("rows_written"),
            F.count("*").alias("rows_after"),
        )
        for table in (STAGING, *STAR_TABLES)
    ]
    return reduce(DataFrame.union, table_counts).select(
        timestamp_literal(load.settings.as_of).alias("as_of"),
        "table_name",
        F.lit(load.query_date).cast("date").alias("query_date"),
        "rows_written",
        "rows_after",
    )


def count_rows_per_survey(warehouse: Warehouse) -> DataFrame:
    """Return every survey with its respondent, question and fact row counts."""
    surveys, respondents, questions, facts = map(
        warehouse.read, (DIM_SURVEY, DIM_RESPONDENT, DIM_QUESTION, FACT_RESPONSE)
    )
    respondent_counts = respondents.groupBy("survey_key").agg(
        F.count("*").alias("respondents")
    )
    question_counts = (
        questions.join(facts.groupBy("question_key").count(), "question_key", "left")
        .groupBy("survey_key")
        .agg(F.count("*").alias("questions"), F.sum("count").alias("facts"))
    )
    count_columns = [
        F.zeroifnull(name).alias(name) for name in ("respondents", "questions", "facts")
    ]
    return (
        surveys.join(respondent_counts, "survey_key", "left")
        .join(question_counts, "survey_key", "left")
        .select(
            "survey_name",
            "audience",
            "window_start",
            "window_end",
            "school_year",
            *count_columns,
        )
    )
