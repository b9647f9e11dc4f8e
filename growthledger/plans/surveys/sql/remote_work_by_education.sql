WITH
labelled AS (
    SELECT country, ed_level AS r, remote_work AS c
    FROM survey_results_public
    WHERE country IS NOT NULL AND r IS NOT NULL AND c IS NOT NULL
),
row_totals AS (SELECT country, r, count(*) AS row_total FROM labelled GROUP BY ALL),
column_totals AS (
    SELECT country, c, count(*) AS column_total, sum(count(*)) OVER (PARTITION BY country) AS n
    FROM labelled
    GROUP BY country, c
),
cells AS (
    SELECT country, r, c, coalesce(observed, 0) AS observed,
           row_total * column_total / n AS expected
    FROM row_totals
    JOIN column_totals USING (country)
    LEFT JOIN (SELECT *, count(*) AS observed FROM labelled GROUP BY ALL) USING (country, r, c)
)
SELECT country, r AS ed_level, c AS remote_work, observed, expected FROM cells
