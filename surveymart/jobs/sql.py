"""Independent DuckDB SQL reference queries that the tests compare with the output of the warehouse jobs.

Each warehouse state is modeled as five CTEs with the same numeric suffix: ``survey_0`` to ``fact_0`` are the initial
state, and each load derives the next five from the previous ones.
"""

from __future__ import annotations

from surveymart.audits.sql import INFER_RESPONSE_TYPES
from surveymart.functions.sql import fold, leading_date, person, strip_whitespace
from surveymart.plans import sql as steps
from surveymart.plans.sql import (
    ANSWER_CTES,
    IS_FEED_SURVEY,
    LOOK_BACK_START,
    staged_rows_sql,
)
from surveymart.sources.sql import FEED_CTES, incremental_cursor, incremental_filter

_STAR = {
    "survey": "dim_survey",
    "respondent": "dim_respondent",
    "item": "dim_response_item",
    "question": "dim_question",
    "fact": "fact_response",
}
_MIN_TIMESTAMP = "TIMESTAMP '-infinity'"

_INITIAL_STAR_CTES = ", ".join(
    f"{name}_0 AS (FROM {table})" for name, table in _STAR.items()
)
_ITEMS_ONLY_CTES = ", ".join(
    f"{name}_0 AS (FROM {table} WHERE {name == 'item'})"
    for name, table in _STAR.items()
)
_RETRACTED_STAR_CTES = f"""
recent AS (SELECT survey_key FROM dim_survey WHERE {IS_FEED_SURVEY} AND window_end > {LOOK_BACK_START}),
survey_0 AS (FROM dim_survey ANTI JOIN recent USING (survey_key)),
respondent_0 AS (FROM dim_respondent ANTI JOIN recent USING (survey_key)),
item_0 AS (FROM dim_response_item),
question_0 AS (FROM dim_question ANTI JOIN recent USING (survey_key)),
fact_0 AS (FROM fact_response ANTI JOIN (FROM dim_question JOIN recent USING (survey_key)) USING (question_key))
"""


def _build_load_ctes(
    run: int,
    batch_sql: str,
    ended_after: str = LOOK_BACK_START,
    is_loaded: str = steps.WINDOW_END_JOIN_CONDITION,
) -> str:
    old = {name: f"{name}_{run - 1}" for name in _STAR}
    new = {name: f"{name}_{run}" for name in _STAR}
    staged = f"batch_{run}"

    def with_surrogate_key(name: str, query: str) -> str:
        max_key = f"(SELECT coalesce(max({name}_key), 0) FROM {old[name]})"
        return (
            f"SELECT {max_key} + row_number() OVER () AS {name}_key, * FROM ({query})"
        )

    new_row_queries = {
        "survey": with_surrogate_key(
            "survey", steps.new_surveys_sql(staged, old["survey"], is_loaded)
        ),
        "respondent": steps.new_respondents_sql(
            staged, new["survey"], old["respondent"]
        ),
        "item": steps.new_items_sql(staged, old["item"]),
        "question": with_surrogate_key(
            "question",
            steps.new_questions_sql(
                staged, new["survey"], new["item"], old["question"]
            ),
        ),
        "fact": steps.new_facts_sql(
            staged, new["survey"], new["question"], new["respondent"], ended_after
        ),
    }
    return f"{staged} AS MATERIALIZED ({batch_sql}), " + ", ".join(
        f"new_{new[name]} AS MATERIALIZED ({query}), {new[name]} AS (FROM {old[name]} UNION ALL FROM new_{new[name]})"
        for name, query in new_row_queries.items()
    )


def _build_row_counts_query(run: int, as_of: str) -> str:
    """Build the query for per-table row counts after a run whose cursor comes from ``staging_<run - 1>``."""
    ctes_by_table = {"staged_responses": (f"batch_{run}", f"staging_{run}")}
    ctes_by_table |= {
        table: (f"new_{name}_{run}", f"{name}_{run}") for name, table in _STAR.items()
    }
    return " UNION ALL ".join(f"""
        SELECT {as_of} AS as_of, '{table}' AS table_name, {incremental_cursor(f"staging_{run - 1}")} AS query_date,
            (SELECT count(*) FROM {written}) AS rows_written, (SELECT count(*) FROM {stored}) AS rows_after
        """ for table, (written, stored) in ctes_by_table.items())


def _build_incremental_load_ctes(run: int, submissions: str, as_of: str) -> str:
    batch_sql = staged_rows_sql(
        f"(FROM {submissions} WHERE {incremental_filter(f'staging_{run - 1}')})"
    )
    return f"""
    {_build_load_ctes(run, batch_sql, f"{as_of} - INTERVAL 7 DAY")},
    staging_{run} AS MATERIALIZED (
        FROM batch_{run} UNION ALL FROM staging_{run - 1} WHERE NOT EXISTS (FROM batch_{run})
    )
    """


_APPENDED_SUMMARY = """
SELECT table_name, survey_name, window_end, respondent_key, school_id, question, response_type, response_orig,
    count(*) AS row_count
FROM (
    SELECT 'dim_survey' AS table_name, survey_key FROM new_survey_1
    UNION ALL BY NAME
    SELECT 'dim_respondent' AS table_name, survey_key, respondent_key, school_id FROM new_respondent_1
    UNION ALL BY NAME
    SELECT 'dim_response_item' AS table_name, response_orig FROM new_item_1
    UNION ALL BY NAME
    SELECT 'dim_question' AS table_name, survey_key, question, response_type FROM new_question_1
    UNION ALL BY NAME
    SELECT 'fact_response' AS table_name, survey_key, respondent_key, question, response_type, response_orig
    FROM new_fact_1 JOIN question_1 USING (question_key)
) LEFT JOIN survey_1 USING (survey_key)
GROUP BY ALL
"""
_WRITTEN_SUMMARY = f"""
{_APPENDED_SUMMARY} UNION ALL BY NAME SELECT 'staged_responses' AS table_name, count(*) AS row_count FROM batch_1
"""

_RUN_TIMESTAMPS = {
    run: f"TIMESTAMP '2024-{day} 06:00:00'"
    for run, day in enumerate(["01-21", "01-28", "02-04"], start=1)
}
_WEEKLY_LOAD = f"""
{FEED_CTES}, {_INITIAL_STAR_CTES}, staging_0 AS (FROM staged_responses), {_build_incremental_load_ctes(1, "feed", _RUN_TIMESTAMPS[3])}
"""

STAGING_RESPONSES = staged_rows_sql("pulse_submissions")

SINK_REPLACE = f"""
WITH {FEED_CTES}, batch AS ({staged_rows_sql("feed")})
FROM batch UNION ALL FROM staged_responses WHERE NOT EXISTS (FROM batch)
"""

SINK_APPEND_NONEMPTY = f"FROM fact_response UNION ALL {steps.FACT_RESPONSE}"

LOAD_DIM_RESPONDENT = steps.DIM_RESPONDENT

LOAD_DIM_RESPONSE_ITEM = steps.DIM_RESPONSE_ITEM

LOAD_FACT_RESPONSE = steps.FACT_RESPONSE

LOAD_STAR_SCHEMA = f"WITH {_INITIAL_STAR_CTES}, {_build_load_ctes(1, 'FROM staged_responses')} {_APPENDED_SUMMARY}"

LOAD_FULL_RELOAD = f"WITH {FEED_CTES}, {_INITIAL_STAR_CTES}, {_build_load_ctes(1, staged_rows_sql('feed'))} {_WRITTEN_SUMMARY}"

LOAD_WHOLE_ARCHIVE = f"WITH {_INITIAL_STAR_CTES}, {_build_load_ctes(1, STAGING_RESPONSES)} {_WRITTEN_SUMMARY}"

LOAD_INCREMENTAL = f"WITH {_WEEKLY_LOAD} {_WRITTEN_SUMMARY}"

AGG_LOAD_COUNTS = (
    f"WITH {_WEEKLY_LOAD} {_build_row_counts_query(1, _RUN_TIMESTAMPS[3])}"
)

_WEEKLY_RUNS = ", ".join(
    _build_incremental_load_ctes(
        run, f"(FROM pulse_submissions WHERE received_at < {as_of})", as_of
    )
    for run, as_of in _RUN_TIMESTAMPS.items()
)

LOAD_WEEKLY_SERIES = f"""
WITH {_ITEMS_ONLY_CTES}, staging_0 AS (FROM staged_responses WHERE false), {_WEEKLY_RUNS}
{" UNION ALL ".join(_build_row_counts_query(run, as_of) for run, as_of in _RUN_TIMESTAMPS.items())}
"""

RESUME_STOPPED_LOAD = (
    f"WITH {_INITIAL_STAR_CTES}, {_build_load_ctes(1, 'FROM staged_responses')} "
    + " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {name}_0) AS rows_before,
        (SELECT count(*) FROM new_{name}_1) AS rows_added, (SELECT count(*) FROM {name}_1) AS rows_after
    """ for name, table in _STAR.items())
)

RETRACT_WINDOW = f"""
WITH {_RETRACTED_STAR_CTES}
SELECT table_name, survey_key, count(*) AS rows_before,
    CASE WHEN survey_key IN (FROM recent) THEN 0 ELSE count(*) END AS rows_after
FROM (
    SELECT 'dim_survey' AS table_name, survey_key FROM dim_survey
    UNION ALL SELECT 'dim_respondent', survey_key FROM dim_respondent
    UNION ALL SELECT 'dim_question', survey_key FROM dim_question
    UNION ALL SELECT 'fact_response', survey_key FROM fact_response LEFT JOIN dim_question USING (question_key)
)
GROUP BY table_name, survey_key
"""

RERUN_LAST_WEEK = f"WITH {FEED_CTES}, {_RETRACTED_STAR_CTES}, {_build_load_ctes(1, staged_rows_sql('feed'))} {_WRITTEN_SUMMARY}"

BACKFILL_STAR = f"""
WITH {ANSWER_CTES}, {_ITEMS_ONLY_CTES}, {_build_load_ctes(1, staged_rows_sql("latest"), _MIN_TIMESTAMP)}
SELECT survey_name, audience, window_start, window_end, school_year,
    (SELECT count(*) FROM respondent_1 r WHERE r.survey_key = s.survey_key) AS respondents,
    (SELECT count(*) FROM question_1 q WHERE q.survey_key = s.survey_key) AS questions,
    (SELECT count(*) FROM fact_1 JOIN question_1 q USING (question_key) WHERE q.survey_key = s.survey_key) AS facts
FROM survey_1 s
"""


def _build_merge_query(source_sql: str) -> str:
    return f"""
    WITH fresh AS (
        SELECT {person("respondent_key")} AS person, question_key, min(response_orig) AS response_orig
        FROM ({source_sql})
        GROUP BY 1, 2, {fold("response_orig")}
    ),
    stored AS (SELECT *, {person("respondent_key")} AS person FROM fact_response)
    SELECT * EXCLUDE (person), 'kept' AS merge_action FROM stored ANTI JOIN fresh USING (person, question_key)
    UNION ALL SELECT *, 'replaced' FROM fresh SEMI JOIN stored USING (person, question_key)
    UNION ALL SELECT *, 'inserted' FROM fresh ANTI JOIN stored USING (person, question_key)
    """


MERGE_FACTS = _build_merge_query(
    steps.new_facts_sql(
        "staged_responses",
        "dim_survey",
        "dim_question",
        "dim_respondent",
        _MIN_TIMESTAMP,
    )
)

_LATE_ROWS = f"""
FROM ({staged_rows_sql("late")})
WHERE pulse_name || participant_id || responses_stem IS NOT NULL AND pulse_window_end_date IS NOT NULL
"""


def _build_loadable_answers_query(submissions: str) -> str:
    return f"""
    SELECT b.id, q.question_key, {person("b.participant_id")} AS person, [{fold("b.choice")}]::VARCHAR AS answer
    FROM {steps.with_survey_key_sql(f"({staged_rows_sql(submissions)})", "survey_1")} b
    JOIN question_1 q ON {steps.QUESTION_JOIN_CONDITION} SEMI JOIN respondent_1 r ON {steps.RESPONDENT_JOIN_CONDITION}
    """


MERGE_LATE_ARRIVALS = f"""
WITH {ANSWER_CTES}, {_INITIAL_STAR_CTES},
passed AS MATERIALIZED (FROM latest WHERE NOT coalesce({incremental_filter("staged_responses")}, false)),
late AS MATERIALIZED (FROM passed WHERE received_at >= {LOOK_BACK_START}),
edited AS (SELECT s.* FROM pulse_submissions s JOIN late ON late.id = s.id AND late.received_at > s.received_at),
{_build_load_ctes(1, _LATE_ROWS, _MIN_TIMESTAMP, is_loaded=steps.SURVEY_JOIN_CONDITION)},
standing AS MATERIALIZED ({_build_loadable_answers_query("passed")}),
earlier AS MATERIALIZED ({_build_loadable_answers_query("edited")}),
touched AS (FROM standing SEMI JOIN late USING (id) UNION ALL FROM earlier),
tallies AS (
    SELECT question_key, count_if(kind = 'wanted') - count_if(kind = 'stored') AS missing,
        bool_or(kind = 'withdrawn') AS withdrawn
    FROM (
        SELECT question_key, person, answer, 'wanted' AS kind
        FROM standing SEMI JOIN touched USING (question_key, person)
        UNION ALL SELECT question_key, person, answer, 'withdrawn' FROM (FROM earlier EXCEPT FROM standing)
        UNION ALL SELECT question_key, {person("respondent_key")}, [{fold("response_orig")}]::VARCHAR, 'stored'
        FROM fact_response
    )
    GROUP BY question_key, person, answer
)
SELECT survey_name, window_end, sum(greatest(missing, 0))::BIGINT AS facts_inserted,
    sum(greatest(-missing, 0))::BIGINT AS facts_removed
FROM tallies JOIN question_1 USING (question_key) JOIN survey_1 USING (survey_key)
WHERE missing > 0 OR withdrawn AND missing < 0
GROUP BY ALL
"""

MERGE_CHANGED_SUBMISSIONS = f"""
WITH {FEED_CTES}, {ANSWER_CTES},
versions AS (
    SELECT *, received_at AS version_at, true AS is_stored FROM latest
    UNION ALL BY NAME
    SELECT *, fetched_at AS version_at, false AS is_stored FROM feed WHERE id IS NOT NULL
)
SELECT id,
    CASE WHEN is_stored THEN 'kept' WHEN bool_or(is_stored) OVER (PARTITION BY id) THEN 'updated' ELSE 'inserted' END
        AS merge_action,
    version_at, pulse_window_id, participant_id, responded_at, needs_assistance,
    coalesce(list_aggregate([c.choice FOR c IN flatten([a.choices FOR a IN responses])], 'string_agg', '|'), '')
        AS choice_list
FROM versions
QUALIFY 1 = row_number() OVER (
    PARTITION BY id ORDER BY version_at DESC, is_stored DESC, extract_id DESC, page_number DESC, record_index DESC
)
"""

ARCHIVE_STAGING_BATCH = f"""
SELECT {leading_date("responded_at")} AS response_date, {_RUN_TIMESTAMPS[3]} AS last_updated, count(*) AS row_count,
    count(DISTINCT id) AS submissions
FROM staged_responses
GROUP BY 1
"""

APPLY_RESPONSE_TYPES = f"""
WITH spellings AS (
    SELECT {fold("response_type")} AS proposed_type, first(response_type ORDER BY uses DESC, response_type) AS spelled
    FROM (SELECT response_type, count(*) AS uses FROM dim_response_item GROUP BY 1)
    GROUP BY 1
)
SELECT i.* REPLACE (coalesce(response_type, spelled) AS response_type)
FROM (FROM dim_response_item UNION ALL {steps.DIM_RESPONSE_ITEM}) i
LEFT JOIN (FROM ({INFER_RESPONSE_TYPES}) JOIN spellings USING (proposed_type) WHERE {strip_whitespace("choice")} <> '')
    ON choice = {fold("response_orig")} AND votes >= 0.9::DOUBLE * total_votes
"""

_FEED_QUESTIONS = f"SELECT q.* FROM dim_question q JOIN dim_survey USING (survey_key) WHERE {IS_FEED_SURVEY}"

DEDUPE_FACTS = f"""
WITH scoped AS (
    SELECT f.*, respondent_key IS NOT NULL AND q.question_key IS NOT NULL AS in_scope
    FROM fact_response f LEFT JOIN ({_FEED_QUESTIONS}) q ON q.question_key = f.question_key
)
SELECT min(respondent_key) AS respondent_key, question_key, min(response_orig) AS response_orig, count(*) AS copies
FROM scoped WHERE in_scope
GROUP BY {person("respondent_key")}, question_key, {fold("response_orig")}
UNION ALL
SELECT respondent_key, question_key, response_orig, 1 FROM scoped WHERE NOT in_scope
"""

LINK_COMMON_QUESTIONS = rf"""
WITH cleaned AS (
    SELECT question_key, survey_key,
        nullif(trim(regexp_replace(lower(question), '[^\pL\p{{Nd}}]+', ' ', 'g')), '') AS question_cleaned
    FROM ({_FEED_QUESTIONS})
),
linked AS (
    SELECT *, if(question_cleaned IS NULL, question_key, min(question_key) OVER (PARTITION BY question_cleaned)) AS link
    FROM cleaned
)
SELECT question_key, question_cleaned, link AS common_question_key, surveys, respondents
FROM linked JOIN (
    SELECT link, count(DISTINCT survey_key) AS surveys, count(DISTINCT {person("respondent_key")}) AS respondents
    FROM linked LEFT JOIN fact_response USING (question_key)
    GROUP BY link
) USING (link)
"""

CONSOLIDATE_DIMENSIONS = f"""
WITH own_surveys AS (
    SELECT survey_key, if(survey_name IS NULL OR window_end IS NULL, survey_key,
        min(survey_key) OVER (PARTITION BY {fold("survey_name")}, window_end)) AS new_survey
    FROM dim_survey WHERE {IS_FEED_SURVEY}
),
questions AS (
    SELECT question_key, survey_key, new_survey IS NOT NULL AS own, coalesce(new_survey, survey_key) AS survey_after,
        if(new_survey IS NULL OR question IS NULL, question_key,
            min(question_key) OVER (PARTITION BY new_survey, {fold("question")})) AS new_question
    FROM dim_question LEFT JOIN own_surveys USING (survey_key)
),
fates AS (
    SELECT 'dim_survey' AS table_name, survey_key, NULL::BIGINT AS question_key, NULL::BIGINT AS school_id,
        survey_key AS survey_after, NULL::BIGINT AS question_after, coalesce(new_survey = survey_key, true) AS stays
    FROM dim_survey LEFT JOIN own_surveys USING (survey_key)
    UNION ALL
    SELECT 'dim_question', survey_key, question_key, NULL, survey_after, question_key, new_question = question_key
    FROM questions
    UNION ALL
    SELECT 'dim_respondent', survey_key, NULL, school_id, coalesce(new_survey, survey_key), NULL,
        new_survey IS NULL OR respondent_key IS NULL
        OR 1 = row_number() OVER (PARTITION BY new_survey, {person("respondent_key")} ORDER BY school_id NULLS LAST)
    FROM dim_respondent LEFT JOIN own_surveys USING (survey_key)
    UNION ALL
    SELECT 'fact_response', survey_key, question_key, NULL, survey_after, coalesce(new_question, question_key),
        own IS NOT true OR respondent_key IS NULL
        OR 1 = row_number() OVER (PARTITION BY new_question, {person("respondent_key")}, {fold("response_orig")})
    FROM fact_response LEFT JOIN questions USING (question_key)
)
SELECT table_name, survey_key, question_key, school_id,
    count(*) FILTER (NOT is_after) AS rows_before, count(*) FILTER (is_after) AS rows_after
FROM (
    SELECT table_name, survey_key, question_key, school_id, false AS is_after FROM fates
    UNION ALL SELECT table_name, survey_after, question_after, school_id, true FROM fates WHERE stays
)
GROUP BY ALL
"""

_FEED_RESPONDENT_KEY = (
    f"CASE WHEN coalesce({steps.IS_FEED_SYSTEM}, true) THEN respondent_key END"
)

ERASE_PARTICIPANTS = f"""
WITH erased AS (
    SELECT DISTINCT {person("participant_id")} AS participant_id FROM erasure_requests
    WHERE {person("participant_id")} <> '' AND coalesce(requested_at <= {_RUN_TIMESTAMPS[3]}, true)
),
accounts AS (
    SELECT 'pulse_submissions' AS table_name, participant_id AS account FROM pulse_submissions
    UNION ALL SELECT 'staged_responses', participant_id FROM staged_responses
    UNION ALL SELECT 'dim_respondent', {_FEED_RESPONDENT_KEY} FROM dim_respondent LEFT JOIN dim_survey USING (survey_key)
    UNION ALL SELECT 'fact_response', {_FEED_RESPONDENT_KEY}
    FROM fact_response LEFT JOIN dim_question USING (question_key) LEFT JOIN dim_survey USING (survey_key)
)
SELECT table_name, participant_id, sum(n)::BIGINT AS rows_before,
    if(participant_id IS NULL, sum(n), 0)::BIGINT AS rows_after
FROM (
    SELECT table_name, participant_id, 1 AS n FROM accounts LEFT JOIN erased ON participant_id = {person("account")}
    UNION ALL
    SELECT unnest(['pulse_submissions', 'staged_responses', 'dim_respondent', 'fact_response']), participant_id, 0
    FROM (FROM erased UNION ALL SELECT NULL)
)
GROUP BY table_name, participant_id
"""
