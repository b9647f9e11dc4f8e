WITH
paid AS (
    SELECT country, language_have_worked_with AS ticked, converted_comp_yearly AS pay,
           median(converted_comp_yearly) OVER (PARTITION BY country) AS country_median
    FROM survey_results_public
    WHERE isfinite(converted_comp_yearly)
),
users AS (
    SELECT unnest(list_distinct([trim(piece, ' ') FOR piece IN split(ticked, ';')])) AS language,
           pay / country_median AS multiple
    FROM paid
    WHERE country IS NOT NULL AND country_median > 0
)
SELECT language, count(*) AS n, quantile_cont(multiple, 0.25) AS q1, median(multiple) AS median,
       quantile_cont(multiple, 0.75) AS q3
FROM users
WHERE language != ''
GROUP BY language
