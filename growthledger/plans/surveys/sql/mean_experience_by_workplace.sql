SELECT remote_work, avg(work_exp) FILTER (isfinite(work_exp)) AS mean_work_exp
FROM survey_results_public
GROUP BY ALL
