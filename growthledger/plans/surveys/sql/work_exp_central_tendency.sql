WITH
answers AS (SELECT country, work_exp FROM survey_results_public WHERE isfinite(work_exp)),
modes AS (
    SELECT country, work_exp AS mode, count(*) AS mode_count
    FROM answers
    GROUP BY country, work_exp
    QUALIFY rank() OVER (PARTITION BY country ORDER BY count(*) DESC) = 1
)
SELECT modes.*, count(*) AS n, avg(work_exp) AS mean, median(work_exp) AS median
FROM modes JOIN answers USING (country)
GROUP BY ALL
