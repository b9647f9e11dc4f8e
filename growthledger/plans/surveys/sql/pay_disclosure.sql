SELECT country, count(*) AS responses,
       count(*) FILTER (NOT isnan(converted_comp_yearly)) AS with_pay
FROM survey_results_public
GROUP BY ALL
