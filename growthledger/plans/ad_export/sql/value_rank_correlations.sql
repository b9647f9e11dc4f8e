WITH
points AS (
    UNPIVOT (SELECT COLUMNS('total_|romi')::DOUBLE FROM facebook_ads_data)
    ON total_spend, total_impressions, total_clicks, romi INTO NAME measure VALUE amount
),
ranked AS (
    SELECT measure, (rank() OVER by_amount + count(*) OVER by_amount) / 2 AS x,
           (rank() OVER by_value + count(*) OVER by_value) / 2 AS y
    FROM points
    WHERE isfinite(amount) AND total_value IS NOT NULL
    WINDOW by_amount AS (PARTITION BY measure ORDER BY amount),
           by_value AS (PARTITION BY measure ORDER BY total_value)
)
SELECT measure, count(*) AS n, IF(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS rho
FROM ranked
GROUP BY measure
