WITH
pieces AS (
    SELECT response_id, 'remote_work' AS question, remote_work AS piece FROM survey_results_public
    UNION ALL
    SELECT response_id, 'language_have_worked_with', unnest(split(language_have_worked_with, ';'))
    FROM survey_results_public
    UNION ALL
    SELECT response_id, 'learn_code_online', unnest(split(learn_code_online, ';'))
    FROM survey_results_public
)
SELECT question, trim(piece, ' ') AS answer, count(DISTINCT response_id) AS respondents,
       100 * respondents / (SELECT count(DISTINCT response_id) FROM survey_results_public)
           AS percent
FROM pieces
WHERE response_id IS NOT NULL AND answer != ''
GROUP BY question, answer
