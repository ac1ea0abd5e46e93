-- How many questions of each domain each student answered in each survey that ended before :until.
-- columns: survey_key BIGINT, student_key BIGINT, domain_key BIGINT, questions_answered BIGINT
WITH facts AS (
    -- The dimensions are joined one by one: Spark knows the size of each, but far overestimates a join of them.
    -- One shuffle by account then serves both the DISTINCT and the join to respondents.
    SELECT /*+ REPARTITION(survey_key, account) */
        survey_key, rtrim(respondent_key) AS account, domain_key, question_key
    FROM fact_response
    JOIN dim_question USING (question_key)
    JOIN dim_survey USING (survey_key)
    JOIN dim_domain ON dim_domain.question_domain = lower(rtrim(dim_question.question_domain))
    WHERE window_end < :until
),
-- With one row per account and question, the facts of a shared account are not multiplied by its students.
answered AS (
    SELECT DISTINCT survey_key, account, domain_key, question_key FROM facts
),
accounts AS (
    SELECT survey_key, rtrim(respondent_key) AS account, student_key
    FROM dim_respondent
    JOIN dim_survey USING (survey_key)
    JOIN dim_student USING (local_id)
    WHERE window_end < :until
),
counted AS (
    -- A student may have several accounts. Unlike count(DISTINCT), a set of a domain's questions takes a single
    -- shuffle. Hashing a task's accounts spares it from sorting its answers, which are several times as many.
    SELECT /*+ SHUFFLE_HASH(accounts) */
        survey_key, student_key, domain_key, size(collect_set(question_key)) AS questions_answered
    FROM answered JOIN accounts USING (survey_key, account)
    GROUP BY survey_key, student_key, domain_key
)
SELECT * FROM counted ANTI JOIN fact_student_domain USING (survey_key, student_key, domain_key)
