"""Independent DuckDB SQL reference implementations of the source queries, used for expected results in tests."""

from __future__ import annotations

import json

from surveymart.functions.sql import fold, leading_date, person, school_year
from surveymart.schemas import ANSWER_FIELDS, CHOICE_FIELDS, SUBMISSION_FIELDS

_CHOICE_SCHEMA = dict.fromkeys(CHOICE_FIELDS, "VARCHAR")
_ANSWER_SCHEMA = {
    **dict.fromkeys(ANSWER_FIELDS, "VARCHAR"),
    "choices": [_CHOICE_SCHEMA],
}
_SUBMISSION_SCHEMA = {
    **dict.fromkeys(SUBMISSION_FIELDS, "VARCHAR"),
    "responses": [_ANSWER_SCHEMA],
}

# `landed` contains the submissions from every readable page; `feed` keeps those before their extract's end page.
FEED_CTES = f"""
page_arrays AS (
    SELECT extract_id, page_number, fetched_at, copies,
        CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]') END AS elements
    FROM (SELECT *, try_cast(body AS JSON) AS document FROM (SELECT *, count(*) AS copies FROM feed_pages GROUP BY ALL))
),
page_lists AS (
    SELECT * EXCLUDE (elements),
        CASE WHEN len([e FOR e IN elements IF json_type(e) = 'OBJECT']) = len(elements) THEN elements END AS records,
        min(page_number) FILTER (len(elements) = 0) OVER (PARTITION BY extract_id) AS end_page
    FROM page_arrays
),
page_records AS (
    SELECT extract_id, page_number, fetched_at, end_page,
        (generate_subscripts(records, 1) - 1)::INT AS record_index, unnest(records) AS record
    FROM page_lists
),
landed AS (SELECT * EXCLUDE (record), unnest(json_transform(record, '{json.dumps(_SUBMISSION_SCHEMA)}')) FROM page_records),
feed AS (SELECT * FROM landed WHERE end_page IS NULL OR page_number < end_page)
"""

CHOICE_COUNT = "coalesce(list_sum([len(a.choices) FOR a IN responses]), 0)::INT"


def incremental_cursor(table: str) -> str:
    return f"(SELECT max({leading_date('responded_at')}) + 1 FROM {table})"


def incremental_filter(table: str) -> str:
    return f"({incremental_cursor(table)} IS NULL OR {leading_date('responded_at')} >= {incremental_cursor(table)})"


_SUMMARY_COLUMNS = "extract_id, page_number, record_index, id, pulse_id, pulse_window_id, participant_id, responded_at"

SCAN_PAGED_JSON = f"""
WITH {FEED_CTES}
SELECT extract_id, page_number, record_index, id, pulse_id, pulse_name, pulse_window_id, participant_id, display_id,
    responded_at, needs_assistance, coalesce(len(responses), 0)::INT AS answers, {CHOICE_COUNT} AS choices
FROM feed
"""

SCAN_PULSE_FILTER = f"""
WITH {FEED_CTES}
SELECT 'pulse' AS request, {_SUMMARY_COLUMNS} FROM feed WHERE pulse_id = '12'
UNION ALL
SELECT 'window', {_SUMMARY_COLUMNS} FROM feed WHERE pulse_window_id = '20005'
UNION ALL
SELECT 'pulse_after', {_SUMMARY_COLUMNS} FROM feed WHERE pulse_id = '11' AND {leading_date("responded_at")} >= DATE '2024-01-29'
"""

SCAN_AFTER_DATE = f"WITH {FEED_CTES} SELECT {_SUMMARY_COLUMNS} FROM feed WHERE {incremental_filter('staged_responses')}"

SCAN_TABLE = "SELECT * FROM staged_responses"

SCAN_SQL_MODEL = f"""
SELECT {school_year("window_end")} AS school_year, {fold("source_system")} AS source_system,
    {fold("category")} AS category, count(*) AS surveys,
    sum((SELECT count(*) FROM dim_question q WHERE q.survey_key = s.survey_key))::BIGINT AS questions,
    sum((SELECT count(*) FROM dim_respondent r WHERE r.survey_key = s.survey_key))::BIGINT AS respondents,
    sum((
        SELECT count(*) FROM fact_response JOIN dim_question q USING (question_key) WHERE q.survey_key = s.survey_key
    ))::BIGINT AS facts
FROM dim_survey s
GROUP BY 1, 2, 3
"""

# Expected output of the bundled student and domain models, excluding their surrogate keys.
QUESTIONS_PER_STUDENT_AND_DOMAIN = f"""
SELECT q.survey_key, local_id, {fold("question_domain")} AS question_domain,
    count(DISTINCT question_key) AS questions_answered
FROM fact_response f
JOIN dim_question q USING (question_key)
JOIN dim_survey s ON s.survey_key = q.survey_key
JOIN dim_respondent r ON r.survey_key = q.survey_key AND {person("r.respondent_key")} = {person("f.respondent_key")}
WHERE window_end < TIMESTAMP '2024-07-01' AND local_id IS NOT NULL AND question_domain IS NOT NULL
GROUP BY 1, 2, 3
"""
