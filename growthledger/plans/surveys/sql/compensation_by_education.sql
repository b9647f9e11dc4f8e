WITH
paid AS (
    SELECT country, ed_level, converted_comp_yearly AS pay,
           median(converted_comp_yearly) OVER (PARTITION BY country) AS country_median
    FROM survey_results_public
    WHERE isfinite(converted_comp_yearly)
)
SELECT ed_level, count(*) AS n, quantile_cont(pay, 0.25) AS q1, median(pay) AS median,
       quantile_cont(pay, 0.75) AS q3,
       median(IF(country IS NOT NULL AND country_median > 0, pay / country_median, NULL))
           AS median_relative_pay
FROM paid
WHERE ed_level IS NOT NULL
GROUP BY ALL
