SELECT country,
       100 * count(*) FILTER (language_have_worked_with ILIKE '%python%')
           / nullif(count(DISTINCT response_id), 0) AS python_percent
FROM survey_results_public
GROUP BY ALL
