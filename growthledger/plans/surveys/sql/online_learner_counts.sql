SELECT ed_level, count(*) FILTER (learn_code_online ILIKE '%online%') AS online_learners
FROM survey_results_public
GROUP BY ALL
