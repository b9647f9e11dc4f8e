WITH
measures AS (
    SELECT work_exp, unnest(['response_id', 'converted_comp_yearly']) AS measure,
           unnest([response_id, IF(isfinite(converted_comp_yearly), converted_comp_yearly, NULL)])
               AS v
    FROM survey_results_public
    WHERE isfinite(work_exp)
)
SELECT work_exp, measure, count(v) AS n, stddev_samp(v) AS std, median(v) AS median,
       min(v) AS min_value, max(v) AS max_value
FROM measures
GROUP BY ALL
