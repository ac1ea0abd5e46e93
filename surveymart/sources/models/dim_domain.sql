-- The domains that surveys ending before :until asked about, and that are not loaded yet.
-- columns: domain_key BIGINT, question_domain STRING
-- generated key: domain_key
SELECT lower(rtrim(question_domain)) AS question_domain
FROM dim_question JOIN dim_survey USING (survey_key)
WHERE window_end < :until AND question_domain IS NOT NULL
EXCEPT
SELECT question_domain FROM dim_domain
