SELECT ed_level, count(*) AS row_count, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min_value, max(v) AS max_value, median(v) AS median
FROM (SELECT ed_level, IF(isfinite(work_exp), work_exp, NULL) AS v FROM survey_results_public)
WHERE ed_level IS NOT NULL
GROUP BY ALL
