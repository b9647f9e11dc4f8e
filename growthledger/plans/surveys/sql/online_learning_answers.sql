SELECT learn_code_online, count(*) AS responses, learn_code_online ILIKE '%online%' AS is_online
FROM survey_results_public
GROUP BY ALL
