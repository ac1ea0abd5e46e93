"""Audits that profile a staged batch and predict how it will load into the star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveymart.functions.parsing import sentiment
from surveymart.functions.sketches import distinct_sketch
from surveymart.functions.text import fold, person_key, to_roster_id
from surveymart.operators.joins import lookup_join, skew_safe_join
from surveymart.plans import lookups, roster, scoring
from surveymart.plans.lookups import WINDOW_COLUMNS
from surveymart.settings import LoadSettings


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, blank count, maximum length and approximate distinct count in one pass."""

    def build_profile(name: str, is_string: bool) -> Column:
        blank_count = (
            F.count_if(F.trim(name) == "") if is_string else F.lit(0).cast("bigint")
        )
        max_length = F.max(F.length(name)) if is_string else F.lit(None).cast("int")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            blank_count.alias("blank_count"),
            max_length.alias("max_length"),
            F.hll_sketch_estimate(distinct_sketch(name)).alias("distinct_estimate"),
        )

    profiles = F.array(
        *[build_profile(name, dtype == "string") for name, dtype in df.dtypes]
    )
    return df.agg(profiles.alias("profiles")).select(F.inline_outer("profiles"))


def count_fact_outcomes(
    staged: DataFrame,
    surveys: DataFrame,
    questions: DataFrame,
    respondents: DataFrame,
    settings: LoadSettings,
) -> DataFrame:
    """Count staged rows per window by fact load outcome: loaded, duplicated, or dropped (by reason).

    Fact counts are derived from each dimension's row count per join key, so the audit's own joins never fan out.
    """
    feed_surveys = lookups.filter_feed_surveys(surveys, settings).select(
        "survey_key", fold("survey_name").alias("name"), "window_end"
    )
    join_keys = {"name": fold("pulse_name"), "window_end": "pulse_window_end_date"}
    loaded_windows = feed_surveys.select(
        *join_keys, F.lit(True).alias("has_survey")
    ).distinct()

    def count_rows_per_survey(
        dimension: DataFrame, key: Column, output_col: str
    ) -> DataFrame:
        """Map survey key to row count for each window and key. Few surveys share a name and end, so maps stay small."""
        recent_surveys = feed_surveys.filter(settings.is_recent("window_end"))
        counts = (
            dimension.join(recent_surveys, "survey_key")
            .groupBy(*join_keys, key.alias("key"), "survey_key")
            .count()
        )
        entries = F.collect_list(F.struct("survey_key", "count"))
        return counts.groupBy(*join_keys, "key").agg(
            F.map_from_entries(entries).alias(output_col)
        )

    question_counts = count_rows_per_survey(questions, fold("question"), "questions")
    respondent_counts = count_rows_per_survey(
        respondents, person_key("respondent_key"), "respondents"
    )
    df = lookup_join(staged, loaded_windows, join_keys, "left")
    df = skew_safe_join(
        df,
        question_counts,
        {**join_keys, "key": fold("responses_stem")},
        "left",
        key_source=staged,
    )
    df = skew_safe_join(
        df,
        respondent_counts,
        {**join_keys, "key": person_key("participant_id")},
        "left",
        key_source=staged,
    )

    facts_per_survey = F.map_values(
        F.map_zip_with("questions", "respondents", lambda _, left, right: left * right)
    )
    fact_count = F.aggregate(
        facts_per_survey, F.lit(0).cast("bigint"), lambda acc, x: acc + F.zeroifnull(x)
    )
    outcome = (
        F.when(F.isnull("has_survey"), "no_survey")
        .when(~settings.is_recent("pulse_window_end_date"), "too_old")
        .when(F.isnull("questions"), "no_question")
        .when(F.col("facts") == 0, "no_respondent")
        .when(F.col("facts") == 1, "loaded")
        .otherwise("multiplied")
    )
    return (
        df.withColumn("facts", F.zeroifnull(fact_count))
        .groupBy("pulse_window_id", outcome.alias("outcome"))
        .agg(F.count("*").alias("staged_rows"), F.sum("facts").alias("fact_rows"))
    )


def find_dropped_respondents(
    staged: DataFrame, students: DataFrame, schools: DataFrame, settings: LoadSettings
) -> DataFrame:
    """Return participants dropped by the roster and school lookups, with the reason and dropped row count."""
    school_counts = (
        roster.join_schools(roster.with_student_id(students), schools, "left")
        .groupBy("student_id")
        .agg(
            F.count("school_id").alias("schools"),
            F.count_if(roster.is_reported_school(settings)).alias("reported"),
        )
    )
    participant = person_key("participant_id").alias("participant_id")
    row_counts = staged.groupBy(participant, "pulse_window_id", "display_id").agg(
        F.count("*").alias("lost_rows")
    )
    reason = (
        F.when(F.isnull("display_id"), "no_display_id")
        .when(F.isnull("schools"), "no_student")
        .when(F.col("schools") == 0, "no_school")
        .otherwise("excluded_school")
    )
    return (
        skew_safe_join(
            row_counts,
            school_counts,
            {"student_id": to_roster_id("display_id")},
            "left",
            key_source=staged,
        )
        .filter(F.zeroifnull("reported") == 0)
        .select(
            "participant_id",
            "pulse_window_id",
            "display_id",
            reason.alias("reason"),
            "lost_rows",
        )
    )


def find_survey_collisions(
    staged: DataFrame, surveys: DataFrame, settings: LoadSettings
) -> DataFrame:
    """Return staged pulses that will never get a survey row because an existing survey has the same window end."""
    min_survey_key = F.min("survey_key").alias("blocking_survey_key")
    blocking_surveys = (
        lookups.filter_system_surveys(surveys, settings)
        .groupBy("window_end")
        .agg(min_survey_key)
    )
    unmatched = lookups.with_survey_key(
        staged, lookups.filter_feed_surveys(surveys, settings), "left_anti"
    )
    return (
        unmatched.join(
            blocking_surveys, F.col("pulse_window_end_date") == F.col("window_end")
        )
        .groupBy(
            fold("pulse_name").alias("survey_name"), "window_end", "blocking_survey_key"
        )
        .agg(
            F.count("*").alias("staged_rows"),
            F.count_distinct(person_key("participant_id")).alias("participants"),
        )
    )


def count_scale_disagreements(
    staged: DataFrame,
    surveys: DataFrame,
    questions: DataFrame,
    items: DataFrame,
    settings: LoadSettings,
) -> DataFrame:
    """Count answers per question where the stored scale's sentiment disagrees with the feed's favorability flag."""
    answer_counts = staged.groupBy(
        *WINDOW_COLUMNS, "responses_stem", "choice", "responses_is_favorable"
    ).count()
    keyed = lookups.with_survey_key(
        answer_counts, lookups.filter_feed_surveys(surveys, settings)
    )
    keyed = lookups.with_question_key(keyed, questions)
    typed = keyed.join(
        questions.select("question_key", "response_type"), "question_key"
    )
    is_mismatch = F.col("sentiment") != sentiment("responses_is_favorable")
    return (
        scoring.with_score(typed, items, "choice")
        .filter(is_mismatch.isNotNull())
        .groupBy("question_key", "response_type")
        .agg(
            F.sum("count").alias("compared"),
            F.sum(F.col("count") * is_mismatch.cast("int")).alias("disagreeing"),
        )
        .withColumn("suspect", 2 * F.col("disagreeing") > F.col("compared"))
    )


def propose_response_types(staged: DataFrame, items: DataFrame) -> DataFrame:
    """For each untyped choice, propose the most common non-reversed type among answers to the same questions."""
    question_col = "responses_question_id"
    types = items.select(
        fold("response_orig").alias("choice"),
        fold("response_type").alias("response_type"),
    )
    types = types.dropna().distinct()
    answer_counts = (
        staged.filter(F.isnotnull("choice"))
        .groupBy(question_col, fold("choice").alias("choice"))
        .count()
    )
    untyped = answer_counts.join(types, "choice", "left_anti")
    type_counts = (
        answer_counts.join(types.filter(lookups.is_plain_scale()), "choice")
        .groupBy(question_col, "response_type")
        .agg(F.sum("count").alias("votes"))
    )
    proposals = (
        untyped.join(type_counts, question_col)
        .groupBy("choice", "response_type")
        .agg(F.sum("votes").alias("votes"))
        .groupBy("choice")
        .agg(
            F.min_by("response_type", F.struct(-F.col("votes"), "response_type")).alias(
                "proposed_type"
            ),
            F.max("votes").alias("votes"),
            F.sum("votes").alias("total_votes"),
        )
    )
    choice_counts = untyped.groupBy("choice").agg(F.sum("count").alias("staged_rows"))
    return choice_counts.join(proposals, "choice", "left").fillna(
        0, ["votes", "total_votes"]
    )
