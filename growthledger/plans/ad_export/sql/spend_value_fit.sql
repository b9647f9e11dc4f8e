WITH
scoped AS (
    SELECT 'all' AS scope, * REPLACE (NULL AS campaign_name) FROM facebook_ads_data
    UNION ALL
    SELECT 'campaign', * FROM facebook_ads_data WHERE campaign_name IS NOT NULL
),
points AS (
    SELECT scope, campaign_name, total_spend AS x, total_value AS y
    FROM scoped
    WHERE x IS NOT NULL AND y IS NOT NULL
),
lines AS (
    SELECT scope, campaign_name, count(*) AS n,
           IF(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
           IF(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
           IF(min(x) < max(x) AND min(y) < max(y), pow(corr(x, y), 2), NULL) AS r2
    FROM points
    GROUP BY ALL
)
SELECT scope, campaign_name, n, IF(abs(slope) < 1e-9, 0, slope) AS slope,
       IF(abs(intercept) < 1e-9, 0, intercept) AS intercept, IF(r2 < 1e-9, 0, r2) AS r2
FROM lines
