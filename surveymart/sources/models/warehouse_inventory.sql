-- What the warehouse holds per school year, source system and category.
-- Each table is counted before it is joined, so that no join multiplies another table's rows.
WITH facts_per_question AS (
    SELECT question_key, count(*) AS facts FROM fact_response GROUP BY question_key
),
questions_per_survey AS (
    SELECT survey_key, count(*) AS questions, sum(facts) AS facts
    FROM dim_question LEFT JOIN facts_per_question USING (question_key)
    GROUP BY survey_key
),
respondents_per_survey AS (
    SELECT survey_key, count(*) AS respondents FROM dim_respondent GROUP BY survey_key
),
surveys AS (
    SELECT
        survey_key,
        school_year(window_end, :start_month) AS school_year,
        lower(rtrim(source_system)) AS source_system,
        lower(rtrim(category)) AS category
    FROM dim_survey
)
SELECT
    school_year,
    source_system,
    category,
    count(*) AS surveys,
    coalesce(sum(questions), 0) AS questions,
    coalesce(sum(respondents), 0) AS respondents,
    coalesce(sum(facts), 0) AS facts
FROM surveys
LEFT JOIN questions_per_survey USING (survey_key)
LEFT JOIN respondents_per_survey USING (survey_key)
GROUP BY school_year, source_system, category
