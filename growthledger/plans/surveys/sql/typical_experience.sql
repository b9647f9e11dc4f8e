WITH
answers AS (
    SELECT work_exp, count(*) OVER () AS n, avg(work_exp) OVER () AS mean,
           median(work_exp) OVER () AS median
    FROM survey_results_public
    WHERE isfinite(work_exp)
)
SELECT work_exp AS mode, count(*) AS mode_count, n, mean, median
FROM answers
GROUP BY work_exp, n, mean, median
QUALIFY rank() OVER (ORDER BY count(*) DESC) = 1
