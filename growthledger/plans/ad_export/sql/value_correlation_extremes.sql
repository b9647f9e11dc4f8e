WITH
scoped AS (
    SELECT 'all' AS scope, * REPLACE (NULL AS campaign_name) FROM facebook_ads_data
    UNION ALL
    SELECT 'campaign', * FROM facebook_ads_data WHERE campaign_name IS NOT NULL
),
candidates AS (
    SELECT scope, campaign_name, total_value,
           unnest(['romi', 'total_clicks', 'total_impressions', 'total_spend']) AS candidate,
           unnest([romi, total_clicks, total_impressions, total_spend]) AS amount
    FROM scoped
),
pairs AS (
    SELECT *, IF(isfinite(amount + total_value), amount, NULL) AS x,
           IF(isfinite(amount + total_value), total_value, NULL) AS y
    FROM candidates
),
measured AS (
    SELECT scope, campaign_name, candidate,
           IF(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r
    FROM pairs
    GROUP BY ALL
)
SELECT scope, campaign_name,
       first(candidate ORDER BY round(r, 9) DESC, candidate) FILTER (r IS NOT NULL)
           AS highest_column,
       first(r ORDER BY round(r, 9) DESC, candidate) FILTER (r IS NOT NULL) AS highest_r,
       first(candidate ORDER BY round(r, 9), candidate) FILTER (r IS NOT NULL) AS lowest_column,
       first(r ORDER BY round(r, 9), candidate) FILTER (r IS NOT NULL) AS lowest_r
FROM measured
GROUP BY ALL
UNION ALL
SELECT 'all', NULL, NULL, NULL, NULL, NULL WHERE NOT EXISTS (SELECT 1 FROM facebook_ads_data)
