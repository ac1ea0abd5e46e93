-- The students who answered a survey that ended before :until, and who are not loaded yet.
-- columns: student_key BIGINT, local_id BIGINT
-- generated key: student_key
SELECT local_id
FROM (
    SELECT DISTINCT local_id
    FROM dim_respondent JOIN dim_survey USING (survey_key)
    WHERE window_end < :until AND local_id IS NOT NULL
)
LEFT JOIN dim_student USING (local_id)
WHERE student_key IS NULL
