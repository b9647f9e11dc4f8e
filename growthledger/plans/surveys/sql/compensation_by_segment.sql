SELECT country, language_have_worked_with ILIKE '%python%' AS uses_python, count(*) AS responses,
       count(pay) AS n, avg(pay) AS mean_comp, median(pay) AS median_comp
FROM (
    SELECT *, IF(isfinite(converted_comp_yearly), converted_comp_yearly, NULL) AS pay
    FROM survey_results_public
)
WHERE country IS NOT NULL AND language_have_worked_with IS NOT NULL
GROUP BY ALL
