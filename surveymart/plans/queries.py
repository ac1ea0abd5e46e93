"""Diagnostic queries that expose each step of the load over the tables at ``location``.

They are read-only and use the same transformations as the load. When a row is missing from the star schema, they
show which step changed or dropped it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveymart.functions import dates
from surveymart.functions.parsing import is_rejected, parse, sentiment
from surveymart.functions.text import fold, person_key, to_roster_id
from surveymart.operators.distinct import deduplicate_normalized
from surveymart.operators.flatten import conform_to_schema, flatten
from surveymart.operators.joins import skew_safe_join
from surveymart.plans import lookups, roster, staging, star
from surveymart.plans.lookups import WINDOW_COLUMNS
from surveymart.schemas import (
    DEMOGRAPHICS,
    DIM_QUESTION,
    DIM_RESPONDENT,
    DIM_RESPONSE_ITEM,
    DIM_SURVEY,
    FACT_RESPONSE,
    FEED_PAGES,
    LONG,
    SCHOOLS,
    STAGED_FIELDS,
    STAGING,
    STUDENTS,
    SUBMISSIONS,
    TIMESTAMP,
    Table,
)
from surveymart.settings import SNAPSHOT, LoadSettings
from surveymart.sources.pages import read_submissions
from surveymart.sources.tables import open_tables, read_table, read_tables

# The columns that identify a staged row in query output.
_ANSWER_COLUMNS = ("id", "responses_question_id", "choice")


def flatten_nested(spark: SparkSession, location: str) -> DataFrame:
    """Flatten the archived submissions to one row per selected choice, keeping the raw feed values."""
    return flatten(read_table(spark, location, SUBMISSIONS), staging.RECORD_PATH)


def flatten_missing_fields(spark: SparkSession, location: str) -> DataFrame:
    """Count the missing values for each staging column in the flattened feed pages."""
    flattened = flatten(
        read_submissions(read_table(spark, location, FEED_PAGES)), staging.RECORD_PATH
    )
    null_counts = [F.count_if(F.isnull(name)).alias(name) for name in STAGED_FIELDS]
    return flattened.agg(F.count("*").alias("flat_rows"), *null_counts).unpivot(
        "flat_rows", None, "column_name", "missing"
    )


def project_columns(spark: SparkSession, location: str) -> DataFrame:
    """Project the flattened feed pages onto the staging columns, in schema order, leaving values as strings."""
    flattened = flatten(
        read_submissions(read_table(spark, location, FEED_PAGES)), staging.RECORD_PATH
    )
    return conform_to_schema(flattened, STAGING.schema)


def cast_numeric(spark: SparkSession, location: str) -> DataFrame:
    """Cast each archived choice's numeric ids to their staging types and flag whether the entire row is valid."""
    id_cols = [name for name, dtype in STAGED_FIELDS.items() if dtype == LONG]
    return staging.flatten_and_validate(
        read_table(spark, location, SUBMISSIONS)
    ).select("id", *id_cols, "valid")


def cast_timestamp(spark: SparkSession, location: str) -> DataFrame:
    """Parse each archived submission's window dates as staging does and flag rows with a rejected date."""
    start_col = "pulse_window_start_date"
    end_col = "pulse_window_end_date"
    parsed = read_table(spark, location, SUBMISSIONS).withColumns(
        {
            "window_start": parse(start_col, TIMESTAMP),
            "window_end": parse(end_col, TIMESTAMP),
        }
    )
    rejected = is_rejected(start_col, "window_start") | is_rejected(
        end_col, "window_end"
    )
    return parsed.select("id", "window_start", "window_end", rejected.alias("rejected"))


def cast_to_string(spark: SparkSession, location: str) -> DataFrame:
    """Convert each staged student number to the string used as the roster join key."""
    return read_table(spark, location, STAGING).select(
        "id", "display_id", to_roster_id("display_id").alias("student_id")
    )


def cast_flag_to_int(spark: SparkSession, location: str) -> DataFrame:
    """Convert each staged answer's favorability flag to the sentiment stored in the response item dimension."""
    return read_table(spark, location, STAGING).select(
        *_ANSWER_COLUMNS, sentiment("responses_is_favorable").alias("sentiment")
    )


def stamp_load_time(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Add the load timestamp to every staged row."""
    return staging.with_load_time(read_table(spark, location, STAGING), settings)


def school_year(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Return each staged window end with its school year under every labeling convention."""
    end_col = "pulse_window_end_date"
    labels = {
        f"{label}_label": dates.school_year(
            end_col, settings.school_year_start_month, label
        )
        for label in dates.SCHOOL_YEAR_LABELS
    }
    return (
        read_table(spark, location, STAGING)
        .groupBy(end_col)
        .agg(F.count("*").alias("staged_rows"))
        .withColumns(labels)
    )


def date_add_weeks(
    spark: SparkSession, location: str, look_back_weeks: int = 1
) -> DataFrame:
    """Return each staged window with the time at which its answers fall outside the look-back period."""
    windows = (
        read_table(spark, location, STAGING)
        .groupBy(*WINDOW_COLUMNS)
        .agg(F.count("*").alias("staged_rows"))
    )
    return windows.withColumn(
        "loadable_until", dates.add_weeks("pulse_window_end_date", look_back_weeks)
    )


def agg_high_water_mark(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest response time in staging."""
    return staging.compute_freshness(read_table(spark, location, STAGING)).select(
        "high_water_mark"
    )


def next_query_date(spark: SparkSession, location: str) -> DataFrame:
    """Return staging freshness and the start date of the next incremental extract."""
    return staging.compute_freshness(read_table(spark, location, STAGING))


def agg_distinct(spark: SparkSession, location: str) -> DataFrame:
    """Deduplicate the staged participants per window, using the same string normalization as the dimensions."""
    participants = read_table(spark, location, STAGING).select(
        "participant_id", "pulse_respondent_type", *WINDOW_COLUMNS
    )
    return deduplicate_normalized(
        participants.distinct(), case_sensitive=["participant_id"]
    )


def project_constants(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Project every staged window, loaded or not, onto the survey dimension schema without assigning keys."""
    return star.to_survey_rows(
        star.get_staged_windows(read_table(spark, location, STAGING)), settings
    )


def filter_source_scope(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Return the respondents of the surveys with the feed's source system and category."""
    respondents, surveys = read_tables(spark, location, DIM_RESPONDENT, DIM_SURVEY)
    return lookups.filter_by_surveys(
        respondents, lookups.filter_feed_surveys(surveys, settings)
    )


def filter_recent_window(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Return the staged answers whose window is recent enough to be loaded into the fact table."""
    recent = read_table(spark, location, STAGING).filter(
        settings.is_recent("pulse_window_end_date")
    )
    return recent.select(*_ANSWER_COLUMNS, *WINDOW_COLUMNS)


def filter_not_in(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Return the students eligible to be respondents and their schools, omitting excluded schools."""
    return roster.get_enrollments(
        *read_tables(spark, location, STUDENTS, SCHOOLS), settings
    )


def filter_not_like(spark: SparkSession, location: str) -> DataFrame:
    """Return the staged answers on a non-reverse scale, which are used to infer a question's response type."""
    return _read_answers_with_response_type(spark, location).select(
        *_ANSWER_COLUMNS, "response_type"
    )


def conditional_override(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Return each staged question's response type as inferred from its options and as stored after overrides."""
    stored_type = lookups.resolve_response_type(settings).alias("stored_type")
    grouped = _read_answers_with_response_type(spark, location).groupBy(
        "responses_question_id", "response_type", stored_type
    )
    return grouped.agg(F.count("*").alias("matches"))


def collation_compare(spark: SparkSession, location: str) -> DataFrame:
    """Flag whether each staged participant id matches a respondent, both case-sensitively and case-insensitively."""
    staged, respondents = read_tables(spark, location, STAGING, DIM_RESPONDENT)
    participants = staged.select(
        person_key("participant_id").alias("participant_id")
    ).distinct()
    for flag_col, normalize in (("known", person_key), ("known_ignoring_case", fold)):
        loaded = (
            respondents.select(normalize("respondent_key").alias("person"))
            .distinct()
            .withColumn(flag_col, F.lit(True))
        )
        join_keys = {"person": normalize("participant_id")}
        participants = skew_safe_join(
            participants, loaded, join_keys, "left", key_source=staged
        )
    return participants.fillna(False)


def join_left_survey(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Return every staged answer with its survey key, or null if the survey is not loaded."""
    return _read_answers_with_survey_key(spark, location, settings, "left").select(
        *_ANSWER_COLUMNS, *WINDOW_COLUMNS, "survey_key"
    )


def join_inner_survey(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Return the staged answers whose survey is loaded, with the survey key."""
    return _read_answers_with_survey_key(spark, location, settings, "inner").select(
        *_ANSWER_COLUMNS, *WINDOW_COLUMNS, "survey_key"
    )


def join_inner_question(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Return the staged answers whose survey and question are loaded, with both keys."""
    answers = _read_answers_with_survey_key(spark, location, settings, "inner")
    matched = lookups.with_question_key(
        answers, read_table(spark, location, DIM_QUESTION)
    )
    return matched.select(*_ANSWER_COLUMNS, "survey_key", "question_key")


def join_inner_respondent(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Return the staged answers whose survey and respondent are loaded, with both keys."""
    answers = _read_answers_with_survey_key(spark, location, settings, "inner")
    matched = lookups.with_respondent_key(
        answers, read_table(spark, location, DIM_RESPONDENT)
    )
    return matched.select(*_ANSWER_COLUMNS, "survey_key", "respondent_key")


def join_left_cast_key(spark: SparkSession, location: str) -> DataFrame:
    """Return each staged participant and student number with roster demographics, or nulls if unmatched."""
    staged, students = read_tables(spark, location, STAGING, STUDENTS)
    participants = staged.select("participant_id", "display_id").distinct()
    demographics = students.select("system_student_id", *DEMOGRAPHICS.values())
    return roster.join_students(participants, demographics, "left", key_source=staged)


def join_left_range(spark: SparkSession, location: str) -> DataFrame:
    """Return each roster entry with every school matching its campus and grade, or nulls if unmatched."""
    joined = roster.join_schools(
        *read_tables(spark, location, STUDENTS, SCHOOLS), "left"
    )
    student_cols = [
        "system_student_id",
        "school_key_most_recent",
        "grade_level_numeric",
    ]
    return joined.select(*student_cols, "school_id", "school_name")


def join_left_response_item(spark: SparkSession, location: str) -> DataFrame:
    """Return every staged answer with its option's response type, or null if the option is unknown or has no type."""
    staged, items = read_tables(spark, location, STAGING, DIM_RESPONSE_ITEM)
    return lookups.with_response_type(staged, items, "left").select(
        *_ANSWER_COLUMNS, "response_type"
    )


def anti_join_survey(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Return the staged answers whose survey window has no match in the survey dimension."""
    staged, surveys = read_tables(spark, location, STAGING, DIM_SURVEY)
    return lookups.exclude_loaded_surveys(staged, surveys, settings).select(
        *_ANSWER_COLUMNS, *WINDOW_COLUMNS
    )


def anti_join_respondent(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Return the staged answers whose survey and participant have no match in the respondent dimension."""
    answers = _read_answers_with_survey_key(spark, location, settings, "left")
    unmatched = lookups.exclude_loaded_respondents(
        answers, read_table(spark, location, DIM_RESPONDENT)
    )
    return unmatched.select(*_ANSWER_COLUMNS, "survey_key", "participant_id")


def anti_join_response_item(spark: SparkSession, location: str) -> DataFrame:
    """Return the staged answers whose choice text has no match in the response item dimension."""
    return lookups.exclude_loaded_items(
        *read_tables(spark, location, STAGING, DIM_RESPONSE_ITEM)
    ).select(*_ANSWER_COLUMNS)


def anti_join_question(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Return the staged answers whose survey and stem have no match in the question dimension."""
    answers = _read_answers_with_survey_key(spark, location, settings, "left")
    unmatched = lookups.exclude_loaded_questions(
        answers, read_table(spark, location, DIM_QUESTION)
    )
    return unmatched.select(*_ANSWER_COLUMNS, "survey_key", "responses_stem")


def assign_surrogate_keys(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Preview the question dimension after loading the staged batch. ``is_new`` flags rows with a new surrogate key."""
    existing = read_table(spark, location, DIM_QUESTION).withColumn(
        "is_new", F.lit(False)
    )
    return existing.union(
        _preview_new_rows(spark, location, DIM_QUESTION, settings).withColumn(
            "is_new", F.lit(True)
        )
    )


def dim_survey(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Preview the surveys that the staged batch would insert, without surrogate keys."""
    return _preview_new_rows(spark, location, DIM_SURVEY, settings).drop("survey_key")


def dim_respondent(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Preview the respondents that the staged batch would insert, given the current tables."""
    return _preview_new_rows(spark, location, DIM_RESPONDENT, settings)


def dim_response_item(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Preview the answer options that the staged batch would insert."""
    return _preview_new_rows(spark, location, DIM_RESPONSE_ITEM, settings)


def dim_question(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Preview the questions that the staged batch would insert, given the current tables, without surrogate keys."""
    return _preview_new_rows(spark, location, DIM_QUESTION, settings).drop(
        "question_key"
    )


def fact_response(
    spark: SparkSession, location: str, settings: LoadSettings = SNAPSHOT
) -> DataFrame:
    """Preview the fact rows that the staged batch would insert, given the current tables."""
    return _preview_new_rows(spark, location, FACT_RESPONSE, settings)


def _preview_new_rows(
    spark: SparkSession, location: str, table: Table, settings: LoadSettings
) -> DataFrame:
    read = open_tables(spark, location).read
    return star.build_new_rows(table, read(STAGING), read, settings)


def _read_answers_with_survey_key(
    spark: SparkSession, location: str, settings: LoadSettings, how: str
) -> DataFrame:
    staged, surveys = read_tables(spark, location, STAGING, DIM_SURVEY)
    return lookups.with_survey_key(
        staged, lookups.filter_feed_surveys(surveys, settings), how
    )


def _read_answers_with_response_type(spark: SparkSession, location: str) -> DataFrame:
    staged, items = read_tables(spark, location, STAGING, DIM_RESPONSE_ITEM)
    return lookups.with_response_type(staged, items.filter(lookups.is_plain_scale()))
