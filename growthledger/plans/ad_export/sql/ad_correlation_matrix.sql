WITH
measures AS (
    UNPIVOT (SELECT row_number() OVER () AS row_id, COLUMNS('total_|romi')::DOUBLE
             FROM facebook_ads_data)
    ON COLUMNS('total_|romi') INTO NAME measure VALUE amount
),
pairs AS (
    SELECT a.measure AS column_a, b.measure AS column_b, a.amount AS x, b.amount AS y
    FROM measures AS a JOIN measures AS b USING (row_id)
    WHERE isfinite(a.amount) AND isfinite(b.amount)
),
names AS (
    SELECT ['total_spend', 'total_impressions', 'total_clicks', 'total_value', 'romi'] AS every
),
matrix AS (
    SELECT column_a, unnest(every) AS column_b
    FROM (SELECT every, unnest(every) AS column_a FROM names)
)
SELECT column_a, column_b, count(x) AS n,
       IF(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r
FROM matrix LEFT JOIN pairs USING (column_a, column_b)
GROUP BY ALL
