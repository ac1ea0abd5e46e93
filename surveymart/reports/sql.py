"""Independent DuckDB SQL reference implementations of the reports, used to verify results in tests."""

from __future__ import annotations

from surveymart.functions.sql import (
    flag,
    fold,
    person,
    normalized_equals,
    strip_whitespace,
)
from surveymart.plans.sql import (
    ANSWER_CTES,
    FILTER_NOT_IN,
    IS_FEED_SURVEY,
    GRADE_BAND_JOIN_CONDITION,
)
from surveymart.schemas import DEMOGRAPHICS

_OPTION_JOIN_CONDITION = f"{normalized_equals('i.response_type', 'q.response_type')} AND {normalized_equals('i.response_orig', 'f.response_orig')}"

_PICKS_CTE = f"""
picks AS (
    SELECT DISTINCT question_key, {person("respondent_key")} AS person, {fold("response_orig")} AS response_orig
    FROM fact_response WHERE respondent_key IS NOT NULL
)
"""

# `scores` assigns a `fact` ID to each distinct scored fact. `reached` fans it out to every matching respondent row.
_SCORE_CTES = f"""
{_PICKS_CTE},
scores AS MATERIALIZED (
    SELECT row_number() OVER () AS fact, question_key, question, survey_key, {fold("question_domain")} AS domain,
        person, max(sentiment) = 1 AS is_favorable
    FROM picks f JOIN dim_question q USING (question_key) JOIN dim_response_item i ON {_OPTION_JOIN_CONDITION}
    WHERE sentiment IS NOT NULL
    GROUP BY question_key, question, survey_key, question_domain, person, f.response_orig
),
reached AS (
    FROM scores JOIN (SELECT *, {person("respondent_key")} AS person FROM dim_respondent) USING (survey_key, person)
)
"""
_RESPONDENT_COUNT = "count(DISTINCT person)"
_SCORED_COUNT = "count(DISTINCT fact)"
_FAVORABLE_COUNT = "count(DISTINCT fact) FILTER (is_favorable)"
_FAVORABLE_RATE = f"{_FAVORABLE_COUNT} / {_SCORED_COUNT}"
_METRIC_COLUMNS = f"{_RESPONDENT_COUNT} AS respondents, {_SCORED_COUNT} AS scored, {_FAVORABLE_COUNT} AS favorable, {_FAVORABLE_RATE} AS favorable_rate"

FAVORABILITY_BY_SCHOOL = f"""
WITH {_SCORE_CTES}
SELECT survey_key, school_id, domain AS question_domain, {_METRIC_COLUMNS},
    rank() OVER (PARTITION BY survey_key, domain ORDER BY {_FAVORABLE_RATE} DESC)::INT AS school_rank
FROM reached WHERE school_id IS NOT NULL
GROUP BY 1, 2, 3
"""

_UNPIVOTED_DEMOGRAPHICS = " UNION ALL ".join(
    f"SELECT *, '{name}' AS attribute, {fold(name)} AS group_value FROM reached"
    for name in DEMOGRAPHICS
)

FAVORABILITY_GAPS = f"""
WITH {_SCORE_CTES}
SELECT survey_key, attribute, group_value, {_RESPONDENT_COUNT} AS respondents,
    CASE WHEN respondents >= 10 THEN {_FAVORABLE_RATE} END AS favorable_rate, survey_rate, favorable_rate - survey_rate AS gap
FROM ({_UNPIVOTED_DEMOGRAPHICS}) JOIN (SELECT survey_key, {_FAVORABLE_RATE} AS survey_rate FROM reached GROUP BY 1) USING (survey_key)
GROUP BY survey_key, attribute, group_value, survey_rate
"""

FAVORABILITY_TOTALS = f"""
WITH {_SCORE_CTES}
SELECT CASE grouping(school_year, school_id, grade) WHEN 0 THEN 'grade' WHEN 1 THEN 'school' WHEN 3 THEN 'year'
        ELSE 'all' END AS total_level,
    school_year, school_id, grade, {_METRIC_COLUMNS}
FROM (SELECT * REPLACE ({fold("grade")} AS grade) FROM reached) JOIN dim_survey USING (survey_key)
WHERE {IS_FEED_SURVEY}
GROUP BY ROLLUP (school_year, school_id, grade)
HAVING count(*) > 0
"""

FAVORABILITY_TREND = f"""
WITH {_SCORE_CTES}
SELECT *, lag(window_end) OVER in_time AS previous_end, lag(favorable_rate) OVER in_time AS previous_rate,
    favorable_rate - previous_rate AS rate_change
FROM (
    SELECT {fold("survey_name")} AS survey_name, school_id, window_end, {_SCORED_COUNT} AS scored, {_FAVORABLE_RATE} AS favorable_rate
    FROM reached JOIN dim_survey USING (survey_key)
    WHERE {IS_FEED_SURVEY} AND survey_name IS NOT NULL AND window_end IS NOT NULL AND school_id IS NOT NULL
    GROUP BY 1, 2, 3
)
WINDOW in_time AS (PARTITION BY survey_name, school_id ORDER BY window_end)
"""

LOWEST_QUESTIONS_PER_SCHOOL = f"""
WITH {_SCORE_CTES}
SELECT survey_key, school_id,
    row_number() OVER (PARTITION BY survey_key, school_id ORDER BY {_FAVORABLE_RATE}, question_key)::INT AS place,
    question_key, question, {_SCORED_COUNT} AS scored, {_FAVORABLE_RATE} AS favorable_rate
FROM reached WHERE school_id IS NOT NULL
GROUP BY survey_key, school_id, question_key, question
HAVING scored >= 5
QUALIFY place <= 3
"""

_QUASI_IDENTIFIERS = ", ".join(["school_id", *DEMOGRAPHICS])

EXPORT_SCORED_RESPONSES = f"""
SELECT f.*, q.survey_key, question_domain, survey_name, school_year,
    (SELECT max(sentiment) FROM dim_response_item i WHERE {_OPTION_JOIN_CONDITION}) AS sentiment,
    (SELECT max(item_value) FROM dim_response_item i WHERE {_OPTION_JOIN_CONDITION}) AS item_value,
    {_QUASI_IDENTIFIERS}
FROM fact_response f
LEFT JOIN dim_question q ON q.question_key = f.question_key
LEFT JOIN dim_survey s ON s.survey_key = q.survey_key
LEFT JOIN (
    SELECT *, {person("respondent_key")} AS person FROM dim_respondent
    QUALIFY row_number() OVER (PARTITION BY survey_key, person ORDER BY {_QUASI_IDENTIFIERS}) = 1
) r ON r.survey_key = q.survey_key AND r.person = {person("f.respondent_key")}
"""

ANSWER_DISTRIBUTION = f"""
WITH {_PICKS_CTE}
SELECT question_key, response_orig AS choice, survey_key, count(*) AS respondents, question_respondents,
    respondents / question_respondents AS respondent_share
FROM picks
JOIN dim_question USING (question_key)
JOIN (SELECT question_key, {_RESPONDENT_COUNT} AS question_respondents FROM picks GROUP BY 1) USING (question_key)
GROUP BY question_key, response_orig, survey_key, question_respondents
"""

MULTI_SELECT_PAIRS = f"""
WITH {_PICKS_CTE},
chosen AS (
    SELECT question_key, person, response_orig AS choice, count(*) OVER (PARTITION BY question_key, choice) AS takers,
        {_RESPONDENT_COUNT} OVER (PARTITION BY question_key) AS respondents
    FROM picks JOIN dim_question USING (question_key)
    WHERE {fold("response_type")} = 'multi-select' AND response_orig IS NOT NULL
)
SELECT question_key, a.choice AS choice_a, b.choice AS choice_b, count(*) AS together, a.takers AS count_a,
    b.takers AS count_b, together * a.respondents / (a.takers * b.takers) AS lift
FROM chosen a JOIN chosen b USING (question_key, person)
WHERE a.choice < b.choice
GROUP BY question_key, a.choice, b.choice, a.takers, b.takers, a.respondents
HAVING together >= 2
"""

RESPONDENT_ANSWER_SHEETS = f"""
WITH {_PICKS_CTE},
cells AS (
    SELECT survey_key, person, question_key, string_agg(response_orig, '|' ORDER BY response_orig) AS cell
    FROM picks JOIN dim_question USING (question_key)
    WHERE response_orig IS NOT NULL
    GROUP BY ALL
)
SELECT survey_key, person AS respondent_key, list(cell ORDER BY question_key) AS answers, count(cell)::INT AS answered
FROM (SELECT DISTINCT survey_key, person FROM cells)
JOIN dim_question USING (survey_key)
LEFT JOIN cells USING (survey_key, person, question_key)
GROUP BY 1, 2
"""

_ELIGIBLE_STUDENTS_CTE = f"""
invited AS (
    SELECT survey_key, window_start, window_end, school_id, student_id,
        EXISTS (FROM dim_respondent r WHERE r.survey_key = s.survey_key AND local_id::VARCHAR = student_id) AS took_part
    FROM dim_survey s, ({FILTER_NOT_IN})
    WHERE {IS_FEED_SURVEY} AND {fold("audience")} = 'students'
)
"""

PARTICIPATION_BY_SCHOOL = f"""
WITH {_ELIGIBLE_STUDENTS_CTE}
SELECT survey_key, school_id, count(*) AS enrolled, count(*) FILTER (took_part) AS responded,
    responded / enrolled AS participation_rate
FROM invited
GROUP BY 1, 2
"""

NONRESPONDENTS = f"""
WITH {_ELIGIBLE_STUDENTS_CTE}
SELECT survey_key, school_id, student_id, window_end
FROM invited SEMI JOIN dim_respondent USING (survey_key, school_id)
WHERE NOT took_part AND TIMESTAMP '2024-01-29 06:00:00' BETWEEN window_start AND window_end
"""

ASSISTANCE_FOLLOWUPS = f"""
WITH {ANSWER_CTES}
SELECT id, {person("participant_id")} AS participant_id, pulse_window_id, display_id, responded_at,
    (
        SELECT min(school_id) FROM students JOIN schools ON {GRADE_BAND_JOIN_CONDITION}
        WHERE {person("system_student_id")} = nullif(regexp_extract(display_id, '^ *0*([0-9]+) *$', 1), '')
    ) AS school_id,
    coalesce(len([a FOR a IN responses IF lower(a.is_favorable) = 'false']), 0)::INT AS unfavorable,
    nullif(count(participant_id) OVER (PARTITION BY {person("participant_id")}), 0) AS participant_requests
FROM latest WHERE lower(needs_assistance) = 'true'
"""

_SERIES_COLUMNS = f"{person('participant_id')} AS participant_id, pulse_id, pulse_window_number::BIGINT AS window_number"
_IS_IN_SERIES = "participant_id IS NOT NULL AND pulse_id IS NOT NULL AND regexp_full_match(pulse_window_number, '[0-9]{1,9}')"

ASSISTANCE_STREAKS = f"""
WITH {ANSWER_CTES}
SELECT participant_id, pulse_id, min(window_number) AS first_window, max(window_number) AS last_window,
    last_window - first_window + 1 AS window_count, count(*) AS requests
FROM (
    SELECT *, window_number - dense_rank() OVER (PARTITION BY participant_id, pulse_id ORDER BY window_number) AS run
    FROM (SELECT {_SERIES_COLUMNS} FROM latest WHERE {_IS_IN_SERIES} AND lower(needs_assistance) = 'true')
)
GROUP BY participant_id, pulse_id, run
HAVING window_count > 1
"""

FAVORABILITY_DROPS = f"""
WITH {ANSWER_CTES},
pools AS (
    SELECT {_SERIES_COLUMNS}, count({flag("a.is_favorable")}) AS rated, count(*) FILTER ({flag("a.is_favorable")}) AS favorable
    FROM answers WHERE {_IS_IN_SERIES}
    GROUP BY 1, 2, 3
    HAVING rated >= 3
)
SELECT participant_id, pulse_id, p.window_number, p.rated, p.favorable / p.rated AS score,
    earlier.window_number AS previous_window, earlier.favorable / earlier.rated AS previous_score
FROM (SELECT *, lag(pools) OVER (PARTITION BY participant_id, pulse_id ORDER BY window_number) AS earlier FROM pools) p
WHERE (2 * p.favorable + p.rated) * earlier.rated <= 2 * earlier.favorable * p.rated
"""

COMMENT_DIGEST = f"""
WITH {ANSWER_CTES}
SELECT pulse_window_id, a.question_id, a.stem, a.dimension, {flag("a.is_favorable")} AS is_favorable,
    {strip_whitespace("a.comment")} AS comment_text, coalesce({flag("a.comment_share_name")}, false) AS name_shared,
    if(name_shared, participant_id, NULL) AS participant_id, if(name_shared, email, NULL) AS email
FROM answers WHERE comment_text <> ''
"""

QUESTION_SKIP_RATES = f"""
WITH {ANSWER_CTES}
SELECT pulse_window_id, a.question_id, count(*) AS shown, count(*) FILTER (lower(a.skipped) = 'true') AS skipped,
    count(*) FILTER (len(a.choices) > 0) AS answered, count(*) FILTER (answer_index + 1 = len(responses)) AS ended_here,
    skipped / shown AS skip_rate, avg(answer_index) AS mean_place
FROM answers
GROUP BY 1, 2
"""

FLAG_DOUBTFUL_SUBMISSIONS = f"""
WITH {ANSWER_CTES},
checked AS (
    SELECT id, {person("participant_id")} AS participant_id, pulse_window_id,
        (SELECT min(received_at) FROM pulse_submissions p WHERE p.id = latest.id) AS first_received_at,
        [
            a.choices[1].number FOR a IN coalesce(responses, [])
            IF len(a.choices) = 1 AND regexp_full_match(a.choices[1].number, '[0-9]+')
        ] AS numbers
    FROM latest
)
SELECT id, participant_id, pulse_window_id, len(numbers)::INT AS single_answers,
    len(numbers) >= 6 AND list_unique(numbers) = 1 AS straight_lined,
    CASE WHEN participant_id IS NOT NULL AND pulse_window_id <> ''
        THEN row_number() OVER (PARTITION BY participant_id, pulse_window_id ORDER BY first_received_at, id)
    END AS attempt
FROM checked
QUALIFY straight_lined OR attempt > 1
"""
