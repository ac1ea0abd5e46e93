"""Maintenance jobs run between loads: archive staging, assign response types, link questions and deduplicate facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveymart.audits.batch import propose_response_types
from surveymart.functions.dates import leading_date, timestamp_literal
from surveymart.functions.text import fold, has_content, person_key, normalize_words
from surveymart.operators.distinct import deduplicate_normalized
from surveymart.operators.joins import lookup_join
from surveymart.plans import lookups
from surveymart.plans.staging import with_load_time
from surveymart.schemas import (
    DATE,
    DIM_QUESTION,
    DIM_RESPONSE_ITEM,
    DIM_SURVEY,
    FACT_RESPONSE,
    LONG,
    STAGED_FIELDS,
    STAGING,
    TIMESTAMP,
    Table,
    struct,
)
from surveymart.settings import LoadSettings
from surveymart.storage.warehouse import Change, Part, Warehouse

STAGING_HISTORY = Table(
    "staging_history",
    struct(**STAGED_FIELDS, last_updated=TIMESTAMP, response_date=DATE),
    divided_by="response_date",
    always_divided=True,
)

_ARCHIVE_METADATA_KEY = "archived_batches"


def archive_staging(warehouse: Warehouse, settings: LoadSettings) -> Part:
    """Write the staged batch, with the run timestamp, to a history table partitioned by response date.

    The history holds one batch per ``as_of``, so a rerun overwrites only that batch.
    """
    archived_runs = warehouse.note(_ARCHIVE_METADATA_KEY) or []
    run_id = settings.as_of.isoformat()
    staged = with_load_time(warehouse.read(STAGING), settings)
    batch = warehouse.write(
        STAGING_HISTORY,
        staged.withColumn("response_date", leading_date("responded_at")),
    )
    is_same_run = F.col("last_updated") == timestamp_literal(settings.as_of)
    deletion = (
        warehouse.without(STAGING_HISTORY, is_same_run)
        if run_id in archived_runs
        else Change()
    )
    warehouse.commit(
        [*deletion.add, batch],
        deletion.remove,
        notes={_ARCHIVE_METADATA_KEY: sorted({*archived_runs, run_id})},
    )
    return batch


def dedupe_facts(warehouse: Warehouse, settings: LoadSettings) -> DataFrame:
    """Deduplicate the feed's facts. Anonymous facts, orphaned facts and facts from other systems are unchanged.

    Returns the deduplicated table, where ``copies`` is the number of original rows merged into each row.
    """
    output_table = FACT_RESPONSE.with_columns(copies=LONG)
    deduplicated = drop_duplicate_facts(
        warehouse.read(FACT_RESPONSE), _read_feed_questions(warehouse, settings)
    )
    warehouse.replace(output_table, deduplicated)
    return warehouse.read(output_table)


def drop_duplicate_facts(facts: DataFrame, questions: DataFrame) -> DataFrame:
    """Deduplicate each respondent's answers to ``questions``, recording the original row count in ``copies``."""
    join_keys = {
        "question_key": F.when(F.isnotnull("respondent_key"), F.col("question_key"))
    }
    in_scope, out_of_scope = (
        lookup_join(facts, questions.select("question_key"), join_keys, how)
        for how in ("left_semi", "left_anti")
    )
    fact_counts = in_scope.groupBy(*facts.columns).agg(F.count("*").alias("copies"))
    deduplicated = deduplicate_normalized(
        fact_counts, case_sensitive=["respondent_key"], weight="copies"
    )
    return deduplicated.unionByName(out_of_scope.withColumn("copies", F.lit(1)))


def fill_missing_response_types(
    warehouse: Warehouse, min_agreement: float = 0.9
) -> None:
    """Infer missing response types where an option's staged questions agree on a scale.

    Uses the dimension's most common spelling of each type. Blank choices belong to no scale, so they stay untyped.
    """
    items = warehouse.read(DIM_RESPONSE_ITEM)
    most_common = F.min_by(
        "response_type", F.struct(-F.col("count"), "response_type")
    ).alias("response_type")
    spellings = (
        items.groupBy("response_type")
        .count()
        .groupBy(fold("response_type").alias("proposed_type"))
        .agg(most_common)
    )
    accepted_types = propose_response_types(warehouse.read(STAGING), items).filter(
        has_content("choice") & (F.col("votes") >= min_agreement * F.col("total_votes"))
    )
    type_options(
        warehouse,
        accepted_types.join(spellings, "proposed_type").withColumnRenamed(
            "choice", "response_orig"
        ),
    )


def type_options(warehouse: Warehouse, response_types: DataFrame) -> None:
    """Assign response types to untyped answer options from a ``response_orig`` to ``response_type`` mapping.

    A load inserts new options without a type, and skips questions that have only untyped options until types are
    assigned. Existing types are not overwritten. An option text mapped to several types gets one row per type.
    """
    items = warehouse.read(DIM_RESPONSE_ITEM)
    type_lookup = deduplicate_normalized(
        response_types.select(fold("response_orig"), "response_type")
        .toDF("text", "new_type")
        .dropna()
    )
    untyped_text = F.when(F.isnull("response_type"), fold("response_orig"))
    joined = lookup_join(items, type_lookup, {"text": untyped_text}, "left")
    warehouse.replace(
        DIM_RESPONSE_ITEM,
        joined.withColumn("response_type", F.coalesce("response_type", "new_type")),
    )


def link_common_questions(warehouse: Warehouse, settings: LoadSettings) -> DataFrame:
    """Store each feed question's cleaned text and assign one common key per text. Returns the updated rows."""
    cleaned = _read_feed_questions(warehouse, settings).withColumn(
        "question_cleaned", normalize_words("question")
    )
    first_keys = cleaned.groupBy("question_cleaned").agg(
        F.min("question_key").alias("first_key")
    )
    linked_questions = (
        cleaned.join(first_keys, "question_cleaned", "left")
        .withColumn("common_question_key", F.coalesce("first_key", "question_key"))
        .drop("first_key")
    )
    other_questions = warehouse.read(DIM_QUESTION).join(
        cleaned.select("question_key"), "question_key", "left_anti"
    )
    warehouse.replace(DIM_QUESTION, linked_questions.unionByName(other_questions))
    return _read_feed_questions(warehouse, settings)


def compute_common_question_reach(
    linked_questions: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return each linked question with the distinct survey and respondent counts for its common key."""
    key = "common_question_key"
    survey_counts = linked_questions.groupBy(key).agg(
        F.count_distinct("survey_key").alias("surveys")
    )
    respondent_counts = (
        facts.join(linked_questions.select("question_key", key), "question_key")
        .groupBy(key)
        .agg(F.count_distinct(person_key("respondent_key")).alias("respondents"))
    )
    return (
        linked_questions.join(survey_counts, key)
        .join(respondent_counts, key, "left")
        .select(
            "question_key",
            "question_cleaned",
            key,
            "surveys",
            F.zeroifnull("respondents").alias("respondents"),
        )
    )


def _read_feed_questions(warehouse: Warehouse, settings: LoadSettings) -> DataFrame:
    return lookups.filter_by_surveys(
        warehouse.read(DIM_QUESTION),
        lookups.filter_feed_surveys(warehouse.read(DIM_SURVEY), settings),
    )
