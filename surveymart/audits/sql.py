"""Independent DuckDB SQL implementations of the audits, used for expected results in tests."""

from __future__ import annotations

from surveymart.functions.sql import (
    fold,
    leading_date,
    person,
    is_rejected_expr,
    normalized_equals,
    strip_whitespace,
)
from surveymart.plans.sql import (
    ANSWER_CTES,
    IS_FEED_SURVEY,
    IS_FEED_SYSTEM,
    GRADE_BAND_JOIN_CONDITION,
    QUESTION_JOIN_CONDITION,
    RESPONDENT_JOIN_CONDITION,
    STUDENT_JOIN_CONDITION,
    IS_REPORTED_SCHOOL,
    LOOK_BACK_START,
    with_survey_key_sql,
)
from surveymart.schemas import (
    ANSWER_FIELDS,
    CHOICE_FIELDS,
    DEMOGRAPHICS,
    RAW_ANSWER,
    RAW_CHOICE,
    RAW_SUBMISSION,
    STAGED_FIELDS,
    SUBMISSION_FIELDS,
    TEXT,
)
from surveymart.sources.sql import CHOICE_COUNT, FEED_CTES, incremental_cursor

AUDIT_FEED_PAGES = f"""
WITH {FEED_CTES}
SELECT extract_id, page_number,
    CASE WHEN page_number > end_page THEN 'stale' WHEN page_number = end_page THEN 'end'
        WHEN records IS NULL THEN 'unreadable' ELSE 'data' END AS status,
    len(records)::INT AS records, copies,
    page_number - lag(page_number, 1, -1) OVER (PARTITION BY extract_id ORDER BY page_number) - 1 AS missing_before,
    end_page IS NOT NULL AS finished
FROM page_lists
"""

AUDIT_FEED_FIELDS = f"""
WITH {FEED_CTES},
answer_values AS (SELECT unnest(json_extract(record, '$.responses[*]')) AS record FROM page_records),
objects AS (
    FROM (
        SELECT 'submission' AS object_level, {RAW_SUBMISSION.names} AS known, record FROM page_records
        UNION ALL SELECT 'answer', {RAW_ANSWER.names}, record FROM answer_values
        UNION ALL SELECT 'choice', {RAW_CHOICE.names}, unnest(json_extract(record, '$.choices[*]')) FROM answer_values
    )
    WHERE json_type(record) = 'OBJECT'
),
members AS (
    SELECT object_level, known, unnest(json_keys(record)) AS field_name, unnest(json_type(record, '$.*')) AS kind
    FROM objects
)
SELECT object_level, field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_kind,
    count(*) AS occurrences,
    (total - sum(count(*)) OVER (PARTITION BY object_level, field_name))::BIGINT AS absent,
    list_contains(known, field_name) AS declared
FROM members JOIN (SELECT object_level, count(*) AS total FROM objects GROUP BY 1) USING (object_level)
GROUP BY object_level, field_name, json_kind, known, total
"""

_INVALID_VALUES = " UNION ALL ".join(
    f"""
    SELECT id, received_at, {answer_index} AS answer_index, {choice_index} AS choice_index, '{name}' AS field_name,
        {prefix}{name} AS raw_value
    FROM {cte_name} WHERE {is_rejected_expr(prefix + name, dtype)}
    """
    for cte_name, prefix, fields, answer_index, choice_index in [
        ("versions", "", SUBMISSION_FIELDS, -1, -1),
        ("answers", "a.", ANSWER_FIELDS, "answer_place", -1),
        ("choices", "c.", CHOICE_FIELDS, "answer_place", "choice_place"),
    ]
    for name, dtype in fields.items()
    if dtype != TEXT
)

VALIDATE_SUBMISSIONS = f"""
WITH versions AS (SELECT DISTINCT ON (id, received_at) * FROM pulse_submissions),
answers AS (SELECT *, generate_subscripts(responses, 1)::INT - 1 AS answer_place, unnest(responses) AS a FROM versions),
choices AS (SELECT *, generate_subscripts(a.choices, 1)::INT - 1 AS choice_place, unnest(a.choices) AS c FROM answers)
{_INVALID_VALUES}
"""

STAGING_UNANSWERED = f"""
WITH {ANSWER_CTES}
SELECT id, answer_index, pulse_window_id, participant_id, a.question_id, a.stem, a.comment AS comment_text,
    CASE WHEN lower(a.skipped) = 'true' THEN 'skipped' WHEN {strip_whitespace("a.comment")} <> '' THEN 'comment_only'
        ELSE 'blank' END AS reason
FROM answers WHERE coalesce(len(a.choices), 0) = 0
UNION ALL
SELECT id, -1, pulse_window_id, participant_id, NULL, NULL, NULL, 'no_answers'
FROM latest WHERE coalesce(len(responses), 0) = 0
"""

AUDIT_CURSOR_GAP = f"""
WITH {ANSWER_CTES},
dated AS (
    SELECT *, {leading_date("responded_at")} AS response_date, {incremental_cursor("staged_responses")} AS query_date FROM latest
)
SELECT id, pulse_window_id, response_date, received_at,
    CASE WHEN id IN (SELECT id FROM pulse_submissions WHERE received_at < {LOOK_BACK_START}) THEN 'resent'
        WHEN response_date IS NULL THEN 'undated' WHEN response_date = query_date - 1 THEN 'same_day'
        ELSE 'late' END AS reason,
    {CHOICE_COUNT} AS lost_choices
FROM dated
WHERE received_at >= {LOOK_BACK_START} AND coalesce(response_date, DATE '-infinity') < query_date
"""

# Exact baseline for `profile_staging`, which approximates the distinct count.
EXACT_STAGING_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
        {f"count(*) FILTER (trim({name}, ' ') = '')" if dtype == TEXT else "0"} AS blank_count,
        {f"max(length({name}))" if dtype == TEXT else "NULL"}::INT AS max_length,
        count(DISTINCT {name}) AS distinct_values
    FROM staged_responses
    """ for name, dtype in STAGED_FIELDS.items())

RECONCILE_STAGING_TO_FACTS = f"""
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM staged_responses),
outcomes AS (
    SELECT pulse_window_id,
        count(*) FILTER (q.survey_key = r.survey_key AND pulse_window_end_date > {LOOK_BACK_START}) AS facts,
        CASE WHEN count(b.survey_key) = 0 THEN 'no_survey'
            WHEN pulse_window_end_date <= {LOOK_BACK_START} THEN 'too_old'
            WHEN count(q.question_key) = 0 THEN 'no_question' WHEN facts = 0 THEN 'no_respondent'
            WHEN facts = 1 THEN 'loaded' ELSE 'multiplied' END AS outcome
    FROM {with_survey_key_sql("numbered", "dim_survey")} b
    LEFT JOIN dim_question q ON {QUESTION_JOIN_CONDITION}
    LEFT JOIN dim_respondent r ON {RESPONDENT_JOIN_CONDITION}
    GROUP BY row_id, pulse_window_id, pulse_window_end_date
)
SELECT pulse_window_id, outcome, count(*) AS staged_rows, sum(facts)::BIGINT AS fact_rows FROM outcomes GROUP BY 1, 2
"""

AUDIT_DROPPED_RESPONDENTS = f"""
SELECT participant_id, pulse_window_id, display_id,
    CASE WHEN display_id IS NULL THEN 'no_display_id' WHEN count(system_student_id) = 0 THEN 'no_student'
        WHEN count(school_id) = 0 THEN 'no_school' ELSE 'excluded_school' END AS reason,
    lost_rows
FROM (
    SELECT {person("participant_id")} AS participant_id, pulse_window_id, display_id, count(*) AS lost_rows
    FROM staged_responses GROUP BY 1, 2, 3
) b
LEFT JOIN students ON {STUDENT_JOIN_CONDITION}
LEFT JOIN schools ON {GRADE_BAND_JOIN_CONDITION}
GROUP BY participant_id, pulse_window_id, display_id, lost_rows
HAVING count(*) FILTER ({IS_REPORTED_SCHOOL}) = 0
"""

AUDIT_SURVEY_COLLISIONS = f"""
SELECT name AS survey_name, window_end, min(survey_key) AS blocking_survey_key, staged_rows, participants
FROM (
    SELECT {fold("pulse_name")} AS name, pulse_window_end_date AS window_end, count(*) AS staged_rows,
        count(DISTINCT {person("participant_id")}) AS participants
    FROM staged_responses GROUP BY 1, 2
) JOIN dim_survey s USING (window_end)
WHERE {IS_FEED_SYSTEM}
GROUP BY name, window_end, staged_rows, participants
HAVING count(*) FILTER ({IS_FEED_SURVEY} AND {fold("s.survey_name")} = name) = 0
"""

AUDIT_SCALE_DIRECTION = f"""
SELECT question_key, response_type, count(*) AS compared, count(*) FILTER (disagrees) AS disagreeing,
    disagreeing > compared / 2 AS suspect
FROM (
    SELECT question_key, response_type, responses_is_favorable::INT <> (
        SELECT max(sentiment) FROM dim_response_item i
        WHERE {normalized_equals("i.response_type", "q.response_type")} AND {normalized_equals("i.response_orig", "b.choice")}
    ) AS disagrees
    FROM {with_survey_key_sql("staged_responses", "dim_survey")} b JOIN dim_question q ON {QUESTION_JOIN_CONDITION}
)
WHERE disagrees IS NOT NULL
GROUP BY 1, 2
"""

INFER_RESPONSE_TYPES = f"""
WITH given AS (
    SELECT responses_question_id AS question, {fold("choice")} AS choice FROM staged_responses WHERE choice IS NOT NULL
),
types AS (
    SELECT DISTINCT {fold("response_orig")} AS choice, {fold("response_type")} AS scale
    FROM dim_response_item WHERE response_type IS NOT NULL
),
untyped AS (FROM given ANTI JOIN types USING (choice)),
tallies AS (
    SELECT u.choice, scale, count(*) AS votes, sum(count(*)) OVER (PARTITION BY u.choice) AS total_votes
    FROM (SELECT DISTINCT * FROM untyped) u JOIN given g USING (question) JOIN types t ON t.choice = g.choice
    WHERE NOT contains(scale, 'reverse')
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY u.choice ORDER BY votes DESC, scale) = 1
)
SELECT choice, staged_rows, scale AS proposed_type, coalesce(votes, 0) AS votes,
    coalesce(total_votes, 0)::BIGINT AS total_votes
FROM (SELECT choice, count(*) AS staged_rows FROM untyped GROUP BY 1) LEFT JOIN tallies USING (choice)
"""

AUDIT_DUPLICATE_KEYS = f"""
SELECT *, count(*) AS row_count
FROM (
    SELECT 'dim_survey' AS table_name, {fold("survey_name")} AS key_text, NULL::BIGINT AS survey_key, window_end
    FROM dim_survey WHERE {IS_FEED_SURVEY}
    UNION ALL SELECT 'dim_question', {fold("question")}, survey_key, NULL FROM dim_question
    UNION ALL SELECT 'dim_respondent', {person("respondent_key")}, survey_key, NULL FROM dim_respondent
)
WHERE key_text IS NOT NULL AND (survey_key IS NOT NULL OR window_end IS NOT NULL)
GROUP BY ALL
HAVING count(*) > 1
"""

AUDIT_STAR_ORPHANS = f"""
WITH answered AS (
    SELECT survey_key, {person("respondent_key")} AS person FROM fact_response JOIN dim_question USING (question_key)
),
listed AS (SELECT survey_key, {person("respondent_key")} AS person FROM dim_respondent)
SELECT *, count(*) AS row_count
FROM (
    SELECT 'fact_without_question' AS problem, question_key AS ref_key
    FROM fact_response ANTI JOIN dim_question USING (question_key)
    UNION ALL SELECT 'question_without_survey', survey_key FROM dim_question ANTI JOIN dim_survey USING (survey_key)
    UNION ALL SELECT 'respondent_without_survey', survey_key FROM listed ANTI JOIN dim_survey USING (survey_key)
    UNION ALL SELECT 'fact_without_respondent', survey_key FROM answered ANTI JOIN listed USING (survey_key, person)
    UNION ALL SELECT 'respondent_without_facts', survey_key FROM listed ANTI JOIN answered USING (survey_key, person)
)
GROUP BY ALL
"""

AUDIT_GRADE_BANDS = f"""
SELECT school_key_most_recent AS school_key, grade_level_numeric, count(DISTINCT school_id)::INT AS bands,
    coalesce(array_to_string(list_sort(list_distinct(list(school_id))), ','), '') AS school_ids,
    count(DISTINCT {person("system_student_id")}) AS student_count
FROM students LEFT JOIN schools ON {GRADE_BAND_JOIN_CONDITION}
GROUP BY 1, 2
HAVING bands <> 1
"""

AUDIT_PARTICIPANT_CASE = f"""
SELECT survey_key, lower(person) AS folded_key, count(DISTINCT person)::INT AS spellings,
    string_agg(DISTINCT person, ',' ORDER BY person) AS respondent_keys, count(DISTINCT local_id)::INT AS local_ids
FROM (SELECT *, {person("respondent_key")} AS person FROM dim_respondent WHERE survey_key IS NOT NULL)
GROUP BY 1, 2
HAVING spellings > 1
"""

_MATCHING_STUDENTS = (
    f"FROM students s WHERE {person('system_student_id')} = r.local_id::VARCHAR"
)

AUDIT_RESPONDENT_DRIFT = " UNION ALL ".join(f"""
    SELECT survey_key, '{attribute}' AS attribute, count(*) FILTER (listed) AS compared,
        count(*) FILTER (listed AND NOT agrees) AS changed, count(*) FILTER (NOT listed) AS unmatched
    FROM (
        SELECT survey_key, EXISTS ({_MATCHING_STUDENTS}) AS listed,
            EXISTS ({_MATCHING_STUDENTS} AND {fold(f"s.{source}")} IS NOT DISTINCT FROM {fold(f"r.{attribute}")}) AS agrees
        FROM dim_respondent r
    )
    GROUP BY 1
    """ for attribute, source in DEMOGRAPHICS.items())
