"""DuckDB batch queries giving each stream's expected result after all input is processed, for use in tests."""

from __future__ import annotations

from surveymart.functions.sql import flag, leading_date, person
from surveymart.jobs.sql import LOAD_WHOLE_ARCHIVE
from surveymart.plans.sql import ANSWER_CTES
from surveymart.sources.sql import FEED_CTES

LOAD_STREAM = LOAD_WHOLE_ARCHIVE

STREAM_LAND_PAGES = f"""
WITH {FEED_CTES}
SELECT {leading_date("responded_at")} AS response_date, count(*) AS records, count(DISTINCT id) AS submissions,
    sum(coalesce(len(responses), 0))::BIGINT AS answers, max(fetched_at) AS last_fetched_at
FROM landed
GROUP BY 1
"""

STREAM_ASSISTANCE_ALERTS = """
WITH versions AS (
    SELECT DISTINCT id, received_at, participant_id, display_id, pulse_window_id,
        coalesce(lower(needs_assistance) = 'true', false) AS asks
    FROM pulse_submissions
)
SELECT id, received_at AS raised_at, participant_id, display_id, pulse_window_id,
    count(*) OVER per_id AS version_count, NOT arg_max(asks, received_at) OVER per_id AS withdrawn
FROM versions
WINDOW per_id AS (PARTITION BY id)
QUALIFY received_at = min(received_at) FILTER (asks) OVER per_id
"""

STREAM_QUESTION_FAVORABILITY = f"""
WITH {ANSWER_CTES}
SELECT pulse_window_id, a.question_id, count(*) AS rated, count(*) FILTER ({flag("a.is_favorable")}) AS favorable,
    favorable / rated AS favorable_rate
FROM answers
WHERE {flag("a.is_favorable")} IS NOT NULL
GROUP BY 1, 2
"""

STREAM_WINDOW_PROGRESS = f"""
SELECT pulse_window_id, district_id, response_date, count(*) AS submissions,
    count(DISTINCT {person("participant_id")}) AS participants,
    count(*) FILTER (received_at::DATE > response_date) AS late_submissions
FROM (
    SELECT *, {leading_date("responded_at")} AS response_date
    FROM pulse_submissions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at) = 1
)
GROUP BY 1, 2, 3
"""
