"""Reference DuckDB SQL implementations of the analytics queries, used for expected results in tests.

The ``EXACT_`` statements provide exact baselines for the approximate queries.
"""

from __future__ import annotations

from surveymart.functions.sql import flag, fold, leading_date, leading_timestamp, person
from surveymart.plans.sql import ANSWER_CTES
from surveymart.schemas import DEMOGRAPHICS

_RATING = flag("a.is_favorable")

SCALE_RELIABILITY = f"""
WITH {ANSWER_CTES},
scores AS (
    SELECT pulse_window_id, a.dimension, id, a.question_id, max({_RATING}::INT) AS score
    FROM answers
    WHERE pulse_window_id || a.dimension || a.question_id IS NOT NULL AND {_RATING} IS NOT NULL
    GROUP BY ALL
),
items AS (
    FROM scores
    QUALIFY count(*) OVER (PARTITION BY pulse_window_id, dimension, question_id)
        > count(DISTINCT id) OVER (PARTITION BY pulse_window_id, dimension) / 2
),
cases AS (
    SELECT *, sum(score) OVER sheet AS total FROM items
    WINDOW sheet AS (PARTITION BY pulse_window_id, dimension, id)
    QUALIFY count(*) OVER sheet = count(DISTINCT question_id) OVER (PARTITION BY pulse_window_id, dimension)
),
variances AS (
    SELECT pulse_window_id, dimension, count(*) AS complete_cases, var_pop(score) AS of_item, var_pop(total) AS of_total
    FROM cases GROUP BY pulse_window_id, dimension, question_id
)
SELECT * REPLACE (if(abs(alpha) < 1e-9, 0, alpha) AS alpha)
FROM (
    SELECT pulse_window_id, dimension, count(*)::INT AS item_count, complete_cases,
        item_count / (item_count - 1) * (1 - sum(of_item) / nullif(max(of_total), 0)) AS alpha
    FROM variances
    GROUP BY pulse_window_id, dimension, complete_cases
    HAVING item_count > 1 AND complete_cases > 1
)
"""

QUESTION_CORRELATIONS = f"""
WITH {ANSWER_CTES},
chosen AS (
    SELECT pulse_id, id, a.question_id, max(a.choices[1].number::INT) AS number
    FROM answers
    WHERE regexp_full_match(a.question_id, '[0-9]+') AND len(a.choices) = 1
        AND regexp_full_match(a.choices[1].number, '[0-9]{{1,3}}')
    GROUP BY ALL
)
SELECT pulse_id, x.question_id AS question_a, y.question_id AS question_b, count(*) AS submissions,
    CASE WHEN count(DISTINCT x.number) > 1 AND count(DISTINCT y.number) > 1
        THEN if(abs(corr(x.number, y.number)) < 1e-9, 0, corr(x.number, y.number))
    END AS correlation
FROM chosen x JOIN chosen y USING (pulse_id, id)
WHERE x.question_id < y.question_id
GROUP BY 1, 2, 3
HAVING submissions >= 10
"""

RESOLVE_PARTICIPANT_IDENTITIES = f"""
WITH RECURSIVE accounts AS (
    SELECT DISTINCT {person("participant_id")} AS account,
        CASE WHEN regexp_full_match(state_id, '[0-9]+') THEN state_id END AS state_id,
        CASE WHEN contains(email, '@') THEN lower(trim(email, ' ')) END AS email
    FROM pulse_submissions WHERE participant_id IS NOT NULL
),
links AS (
    SELECT x.account, y.account AS other FROM accounts x JOIN accounts y USING (state_id)
    UNION
    SELECT x.account, y.account FROM accounts x JOIN accounts y USING (email)
),
reachable AS (
    SELECT account AS participant_id, account FROM accounts
    UNION
    SELECT participant_id, other FROM reachable JOIN links USING (account)
)
SELECT participant_id, min(account) AS person_id, count(DISTINCT account) AS accounts FROM reachable GROUP BY 1
"""

_RAKED_ATTRIBUTES = ("gender", "frl", "ell")


def _build_raking_step(step: int, attribute: str) -> str:
    """Build one raking CTE. Each category's population is split evenly across its rows, so sums recover the totals."""
    by_survey = "(PARTITION BY survey_key)"
    by_category = f"(PARTITION BY survey_key, {attribute})"
    return f"""
    step_{step + 1} AS MATERIALIZED (
        SELECT * REPLACE (
            weight * (sum({attribute}_share) OVER {by_category} / sum({attribute}_share) OVER {by_survey})
                / (sum(weight) OVER {by_category} / sum(weight) OVER {by_survey}) AS weight
        )
        FROM step_{step}
    )
    """


_POPULATIONS = " ".join(f"""
    JOIN (
        SELECT coalesce({fold(DEMOGRAPHICS[name])}, '') AS {name}, count(*) AS {name}_count FROM students GROUP BY 1
    ) USING ({name})
    """ for name in _RAKED_ATTRIBUTES)
_SHARES = ", ".join(
    f"{name}_count / count(*) OVER (PARTITION BY survey_key, {name}) AS {name}_share"
    for name in _RAKED_ATTRIBUTES
)

RAKE_SURVEY_WEIGHTS = f"""
WITH people AS (
    SELECT survey_key, {person("respondent_key")} AS respondent_key,
        {", ".join(f"min(coalesce({fold(name)}, '')) AS {name}" for name in _RAKED_ATTRIBUTES)}
    FROM dim_respondent WHERE survey_key IS NOT NULL AND respondent_key IS NOT NULL
    GROUP BY 1, 2
),
step_0 AS (SELECT *, 1::DOUBLE AS weight, {_SHARES} FROM people {_POPULATIONS}),
{", ".join(_build_raking_step(step, name) for step, name in enumerate(_RAKED_ATTRIBUTES * 20))}
SELECT survey_key, respondent_key, weight FROM step_60
"""

EXACT_PARTICIPANT_REACH = f"""
SELECT ['pulse_month', 'pulse', 'month', 'all'][grouping(pulse_id, response_month) + 1] AS total_level,
    pulse_id, response_month, count(DISTINCT {person("participant_id")}) AS participants
FROM (SELECT *, strftime({leading_date("responded_at")}, '%Y-%m') AS response_month FROM pulse_submissions)
WHERE pulse_id || participant_id || response_month IS NOT NULL
GROUP BY CUBE (pulse_id, response_month)
"""

EXACT_ARRIVAL_DELAYS = f"""
SELECT pulse_id, (epoch_us(received_at) - epoch_us({leading_timestamp("responded_at")})) / 1e6 AS seconds
FROM (FROM pulse_submissions QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at) = 1)
WHERE seconds IS NOT NULL
"""

APPROX_COMMENT_TERMS = rf"""
WITH {ANSWER_CTES},
complaints AS (
    SELECT dimension, terms, count(*) OVER (PARTITION BY dimension) AS comments
    FROM (
        SELECT a.dimension, list_distinct(regexp_extract_all(lower(a.comment), '\pL{{4,}}')) AS terms
        FROM answers WHERE NOT {_RATING}
    )
    WHERE len(terms) > 0
)
SELECT dimension, term, count(*) AS term_comments, comments
FROM (SELECT dimension, comments, unnest(terms) AS term FROM complaints)
GROUP BY dimension, term, comments
HAVING term_comments >= 0.025::DOUBLE * comments
"""

RATED_ANSWERS = f"""
WITH {ANSWER_CTES}
SELECT pulse_window_id, {person("participant_id")} AS participant_id, a.question_id, {fold("a.dimension")} AS dimension,
    {_RATING}::INT AS score
FROM answers WHERE score IS NOT NULL
"""

SKIPPED_ANSWERS = f"""
WITH {ANSWER_CTES}
SELECT pulse_window_id, {person("participant_id")} AS participant_id, a.question_id
FROM answers WHERE {flag("a.skipped")} AND {_RATING} IS NULL
"""
