WITH
sample_values AS (
    SELECT country, converted_comp_yearly AS v FROM survey_results_public WHERE isfinite(v)
),
fenced AS (
    SELECT *, quantile_cont(v, 0.25) OVER box AS q1, quantile_cont(v, 0.75) OVER box AS q3,
           greatest(q1 - 1.5 * (q3 - q1) - v, v - (q3 + 1.5 * (q3 - q1))) AS distance
    FROM sample_values
    WINDOW box AS (PARTITION BY country)
)
SELECT country, count(*) AS n, q1, median(v) AS median, q3,
       least(min(v) FILTER (distance <= 1e-9), q1) AS whisker_low,
       greatest(max(v) FILTER (distance <= 1e-9), q3) AS whisker_high,
       count(*) FILTER (distance > 1e-9) AS outliers
FROM fenced
GROUP BY country, q1, q3
