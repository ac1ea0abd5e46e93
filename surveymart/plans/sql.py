"""Independent DuckDB SQL reference queries that give the expected output of each load step in tests.

The queries assume the snapshot settings. In join conditions, ``b`` is the alias of the staged batch.
"""

from __future__ import annotations

from surveymart.functions.sql import (
    fold,
    leading_date,
    parse_expr,
    person,
    is_rejected_expr,
    normalized_equals,
    school_year,
)
from surveymart.schemas import (
    ANSWER_FIELDS,
    ANSWER_PREFIX,
    DEMOGRAPHICS,
    LONG,
    STAGED_FIELDS,
    SUBMISSION_FIELDS,
    TIMESTAMP,
)
from surveymart.sources.sql import FEED_CTES

LOOK_BACK_START = "TIMESTAMP '2024-01-28 06:00:00'"

IS_FEED_SYSTEM = f"{fold('source_system')} = 'pulsefeed'"
IS_FEED_SURVEY = f"{IS_FEED_SYSTEM} AND {fold('category')} = 'pulse'"
WINDOW_END_JOIN_CONDITION = f"{IS_FEED_SYSTEM} AND window_end = b.pulse_window_end_date"
SURVEY_JOIN_CONDITION = f"{IS_FEED_SURVEY} AND window_end = b.pulse_window_end_date AND {normalized_equals('survey_name', 'b.pulse_name')}"
ITEM_JOIN_CONDITION = f"{normalized_equals('response_orig', 'b.choice')} AND sentiment = b.responses_is_favorable::INT"
QUESTION_JOIN_CONDITION = f"q.survey_key = b.survey_key AND {normalized_equals('q.question', 'b.responses_stem')}"
RESPONDENT_JOIN_CONDITION = f"r.survey_key = b.survey_key AND {person('r.respondent_key')} = {person('b.participant_id')}"
STUDENT_JOIN_CONDITION = f"{person('system_student_id')} = b.display_id::VARCHAR"
GRADE_BAND_JOIN_CONDITION = "school_key = school_key_most_recent AND grade_level_numeric BETWEEN low_grade AND high_grade"
IS_REPORTED_SCHOOL = "school_id NOT IN (8, 9, 20, 21, 22)"
IS_PLAIN_SCALE = "NOT contains(lower(response_type), 'reverse')"

# `latest` holds the latest version of each submission; `answers` has one row per answer, as the struct `a`.
ANSWER_CTES = """
latest AS (SELECT * FROM pulse_submissions QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1),
answers AS (SELECT *, (generate_subscripts(responses, 1) - 1)::INT AS answer_index, unnest(responses) AS a FROM latest)
"""


def flat_rows_sql(submissions: str, *extra_columns: str) -> str:
    columns = [
        *SUBMISSION_FIELDS,
        *extra_columns,
        *[f"a.{name} AS {ANSWER_PREFIX}{name}" for name in ANSWER_FIELDS],
    ]
    return f"""
    SELECT {", ".join(columns)}, c.*
    FROM (SELECT *, unnest(a.choices) AS c FROM (SELECT *, unnest(responses) AS a FROM {submissions}))
    """


_IS_INVALID = " OR ".join(
    is_rejected_expr(name, data_type) for name, data_type in STAGED_FIELDS.items()
)


def staged_rows_sql(submissions: str) -> str:
    columns = ", ".join(
        f"{parse_expr(name, data_type)} AS {name}"
        for name, data_type in STAGED_FIELDS.items()
    )
    return f"SELECT {columns} FROM (SELECT * FROM ({flat_rows_sql(submissions)}) WHERE NOT ({_IS_INVALID}))"


def with_survey_key_sql(batch: str, surveys: str) -> str:
    return f"(SELECT b.*, survey_key FROM {batch} b LEFT JOIN {surveys} ON {SURVEY_JOIN_CONDITION})"


def new_surveys_sql(
    batch: str, surveys: str, join_condition: str = WINDOW_END_JOIN_CONDITION
) -> str:
    return f"""
    SELECT min(pulse_name) AS survey_name, min(pulse_respondent_type) AS audience, 'PulseFeed' AS source_system,
        {school_year("pulse_window_end_date")} AS school_year, pulse_window_start_date AS window_start,
        pulse_window_end_date AS window_end, 0 AS currently_active, 'Pulse' AS category
    FROM {batch} b ANTI JOIN {surveys} ON {join_condition}
    GROUP BY {fold("pulse_name")}, {fold("pulse_respondent_type")}, pulse_window_start_date, pulse_window_end_date
    """


def new_respondents_sql(batch: str, surveys: str, respondents: str) -> str:
    normalized_attributes = ", ".join(
        map(fold, ["school_name", "pulse_respondent_type", *DEMOGRAPHICS.values()])
    )
    return f"""
    SELECT min(participant_id) AS respondent_key, b.survey_key, NULL::VARCHAR AS respondent_language,
        min(school_name) AS school, min(pulse_respondent_type) AS audience, min(grade_level) AS grade,
        min(gender) AS gender, min(primary_ethnicity) AS race, min(lunch_status) AS frl, NULL::VARCHAR AS lgbt,
        min(language_fluency) AS ell, min(primary_disability) AS sped, school_id, display_id AS local_id
    FROM (SELECT * FROM {with_survey_key_sql(batch, surveys)} b ANTI JOIN {respondents} r ON {RESPONDENT_JOIN_CONDITION}) b
    JOIN students ON {STUDENT_JOIN_CONDITION}
    JOIN schools ON {GRADE_BAND_JOIN_CONDITION} AND {IS_REPORTED_SCHOOL}
    GROUP BY {person("participant_id")}, b.survey_key, school_id, display_id, {normalized_attributes}
    """


def new_items_sql(batch: str, items: str) -> str:
    return f"""
    SELECT NULL::VARCHAR AS response_type, min(choice) AS response_orig, responses_is_favorable::INT AS sentiment,
        number AS item_value
    FROM {batch} b ANTI JOIN {items} i ON {normalized_equals("i.response_orig", "b.choice")}
    GROUP BY {fold("choice")}, responses_is_favorable, number
    """


_STORED_TYPE = "CASE responses_question_id WHEN 1453 THEN 'Likert-Agreement-Reverse' ELSE response_type END"


def new_questions_sql(batch: str, surveys: str, items: str, questions: str) -> str:
    return f"""
    SELECT survey_key, min(responses_stem) AS question, min(responses_dimension) AS question_domain,
        'School Culture' AS department, min(stored_type) AS response_type, NULL::BIGINT AS common_question_key,
        NULL::VARCHAR AS question_cleaned
    FROM (
        SELECT b.*, {_STORED_TYPE} AS stored_type
        FROM {with_survey_key_sql(batch, surveys)} b JOIN {items} ON {ITEM_JOIN_CONDITION} AND {IS_PLAIN_SCALE}
    ) b ANTI JOIN {questions} q ON {QUESTION_JOIN_CONDITION}
    GROUP BY survey_key, {fold("responses_stem")}, {fold("responses_dimension")}, {fold("stored_type")}
    """


def new_facts_sql(
    batch: str, surveys: str, questions: str, respondents: str, ended_after: str
) -> str:
    return f"""
    SELECT r.respondent_key, q.question_key, b.choice AS response_orig
    FROM {with_survey_key_sql(batch, surveys)} b JOIN {questions} q ON {QUESTION_JOIN_CONDITION} JOIN {respondents} r ON {RESPONDENT_JOIN_CONDITION}
    WHERE b.pulse_window_end_date > {ended_after}
    """


_ANSWER_COLUMNS = "id, responses_question_id, choice"
_WINDOW_COLUMNS = "pulse_name, pulse_window_end_date"
_STAGED_WITH_SURVEY_KEY = with_survey_key_sql("staged_responses", "dim_survey")
_STAGED_WITH_RESPONSE_TYPE = f"staged_responses b JOIN dim_response_item ON {ITEM_JOIN_CONDITION} AND {IS_PLAIN_SCALE}"

FLATTEN_NESTED = flat_rows_sql("pulse_submissions", "received_at")

PROJECT_COLUMNS = f"WITH {FEED_CTES} {flat_rows_sql('feed')}"

FLATTEN_MISSING_FIELDS = f"WITH flat AS ({PROJECT_COLUMNS}) " + " UNION ALL ".join(
    f"SELECT count(*) AS flat_rows, '{name}' AS column_name, count(*) - count({name}) AS missing FROM flat"
    for name in STAGED_FIELDS
)

CAST_NUMERIC = f"""
SELECT id, {", ".join(f"{parse_expr(name, data_type)} AS {name}" for name, data_type in STAGED_FIELDS.items() if data_type == LONG)}, valid
FROM (SELECT *, NOT ({_IS_INVALID}) AS valid FROM ({FLATTEN_NESTED}))
"""

CAST_TIMESTAMP = f"""
SELECT id, {parse_expr("pulse_window_start_date", TIMESTAMP)} AS window_start,
    {parse_expr("pulse_window_end_date", TIMESTAMP)} AS window_end,
    {is_rejected_expr("pulse_window_start_date", TIMESTAMP)} OR {is_rejected_expr("pulse_window_end_date", TIMESTAMP)} AS rejected
FROM pulse_submissions
"""

CAST_TO_STRING = (
    "SELECT id, display_id, display_id::VARCHAR AS student_id FROM staged_responses"
)

CAST_FLAG_TO_INT = f"SELECT {_ANSWER_COLUMNS}, responses_is_favorable::INT AS sentiment FROM staged_responses"

STAMP_LOAD_TIME = (
    "SELECT *, TIMESTAMP '2024-02-04 06:00:00' AS last_updated FROM staged_responses"
)

SCHOOL_YEAR = f"""
SELECT pulse_window_end_date, count(*) AS staged_rows, {school_year("pulse_window_end_date")} AS ending_label,
    ending_label - 1 AS starting_label,
    (right(starting_label::VARCHAR, 2) || right(ending_label::VARCHAR, 2))::INT AS span_label
FROM staged_responses
GROUP BY 1
"""

DATE_ADD_WEEKS = f"""
SELECT {_WINDOW_COLUMNS}, count(*) AS staged_rows, pulse_window_end_date + INTERVAL 7 DAY AS loadable_until
FROM staged_responses
GROUP BY 1, 2
"""

NEXT_QUERY_DATE = f"""
SELECT max(responded_at) FILTER (day IS NOT NULL) AS high_water_mark, (max(day) + 1)::VARCHAR AS query_date,
    count(*) AS staged_rows, count(*) - count(day) AS undated_rows
FROM (SELECT responded_at, {leading_date("responded_at")} AS day FROM staged_responses)
"""

AGG_HIGH_WATER_MARK = f"SELECT high_water_mark FROM ({NEXT_QUERY_DATE})"

AGG_DISTINCT = f"""
SELECT min(participant_id) AS participant_id, min(pulse_respondent_type) AS pulse_respondent_type,
    min(pulse_name) AS pulse_name, pulse_window_end_date
FROM staged_responses
GROUP BY {person("participant_id")}, {fold("pulse_respondent_type")}, {fold("pulse_name")}, pulse_window_end_date
"""

PROJECT_CONSTANTS = f"""
SELECT NULL::BIGINT AS survey_key, pulse_name AS survey_name, pulse_respondent_type AS audience,
    'PulseFeed' AS source_system, {school_year("pulse_window_end_date")} AS school_year,
    pulse_window_start_date AS window_start, pulse_window_end_date AS window_end, 0 AS currently_active,
    'Pulse' AS category
FROM staged_responses
GROUP BY ALL
"""

FILTER_SOURCE_SCOPE = f"SELECT * FROM dim_respondent WHERE survey_key IN (SELECT survey_key FROM dim_survey WHERE {IS_FEED_SURVEY})"

FILTER_RECENT_WINDOW = f"""
SELECT {_ANSWER_COLUMNS}, {_WINDOW_COLUMNS} FROM staged_responses WHERE pulse_window_end_date > {LOOK_BACK_START}
"""

FILTER_NOT_IN = f"""
SELECT DISTINCT {person("system_student_id")} AS student_id, school_id
FROM students JOIN schools ON {GRADE_BAND_JOIN_CONDITION}
WHERE system_student_id IS NOT NULL AND {IS_REPORTED_SCHOOL}
"""

FILTER_NOT_LIKE = (
    f"SELECT {_ANSWER_COLUMNS}, response_type FROM {_STAGED_WITH_RESPONSE_TYPE}"
)

CONDITIONAL_OVERRIDE = f"""
SELECT responses_question_id, response_type, {_STORED_TYPE} AS stored_type, count(*) AS matches
FROM {_STAGED_WITH_RESPONSE_TYPE}
GROUP BY ALL
"""

COLLATION_COMPARE = f"""
SELECT participant_id,
    EXISTS (FROM dim_respondent WHERE {person("respondent_key")} = participant_id) AS known,
    EXISTS (FROM dim_respondent WHERE {normalized_equals("respondent_key", "participant_id")}) AS known_ignoring_case
FROM (SELECT DISTINCT {person("participant_id")} AS participant_id FROM staged_responses)
"""

JOIN_LEFT_SURVEY = f"SELECT {_ANSWER_COLUMNS}, {_WINDOW_COLUMNS}, survey_key FROM {_STAGED_WITH_SURVEY_KEY}"

JOIN_INNER_SURVEY = f"{JOIN_LEFT_SURVEY} WHERE survey_key IS NOT NULL"

JOIN_INNER_QUESTION = f"""
SELECT {_ANSWER_COLUMNS}, b.survey_key, question_key FROM {_STAGED_WITH_SURVEY_KEY} b JOIN dim_question q ON {QUESTION_JOIN_CONDITION}
"""

JOIN_INNER_RESPONDENT = f"""
SELECT {_ANSWER_COLUMNS}, b.survey_key, respondent_key FROM {_STAGED_WITH_SURVEY_KEY} b JOIN dim_respondent r ON {RESPONDENT_JOIN_CONDITION}
"""

JOIN_LEFT_CAST_KEY = f"""
SELECT DISTINCT participant_id, display_id, {", ".join(DEMOGRAPHICS.values())}
FROM staged_responses b LEFT JOIN students ON {STUDENT_JOIN_CONDITION}
"""

JOIN_LEFT_RANGE = f"""
SELECT system_student_id, school_key_most_recent, grade_level_numeric, school_id, school_name
FROM students LEFT JOIN schools ON {GRADE_BAND_JOIN_CONDITION}
"""

JOIN_LEFT_RESPONSE_ITEM = f"""
SELECT {_ANSWER_COLUMNS}, response_type FROM staged_responses b LEFT JOIN dim_response_item ON {ITEM_JOIN_CONDITION}
"""

ANTI_JOIN_SURVEY = f"SELECT {_ANSWER_COLUMNS}, {_WINDOW_COLUMNS} FROM staged_responses b ANTI JOIN dim_survey ON {WINDOW_END_JOIN_CONDITION}"

ANTI_JOIN_RESPONDENT = f"""
SELECT {_ANSWER_COLUMNS}, survey_key, participant_id FROM {_STAGED_WITH_SURVEY_KEY} b ANTI JOIN dim_respondent r ON {RESPONDENT_JOIN_CONDITION}
"""

ANTI_JOIN_RESPONSE_ITEM = f"""
SELECT {_ANSWER_COLUMNS} FROM staged_responses ANTI JOIN dim_response_item ON {normalized_equals("response_orig", "choice")}
"""

ANTI_JOIN_QUESTION = f"""
SELECT {_ANSWER_COLUMNS}, survey_key, responses_stem FROM {_STAGED_WITH_SURVEY_KEY} b ANTI JOIN dim_question q ON {QUESTION_JOIN_CONDITION}
"""

DIM_SURVEY = new_surveys_sql("staged_responses", "dim_survey")

DIM_RESPONDENT = new_respondents_sql("staged_responses", "dim_survey", "dim_respondent")

DIM_RESPONSE_ITEM = new_items_sql("staged_responses", "dim_response_item")

DIM_QUESTION = new_questions_sql(
    "staged_responses", "dim_survey", "dim_response_item", "dim_question"
)

FACT_RESPONSE = new_facts_sql(
    "staged_responses", "dim_survey", "dim_question", "dim_respondent", LOOK_BACK_START
)
