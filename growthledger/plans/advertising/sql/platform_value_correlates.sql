WITH
ads AS (
    SELECT 'facebook' AS platform, * FROM facebook_ads_basic_daily
    UNION ALL BY NAME
    SELECT 'google' AS platform, *, conversions AS leads FROM google_ads_basic_daily
),
pairs AS (
    UNPIVOT (SELECT *, value AS y FROM ads)
    ON spend, impressions, reach, clicks, leads INTO NAME candidate VALUE x
),
measured AS (
    SELECT platform, candidate, IF(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r
    FROM pairs
    WHERE y IS NOT NULL
    GROUP BY ALL
)
SELECT platform,
       first(candidate ORDER BY round(r, 9) DESC, candidate) FILTER (r IS NOT NULL)
           AS highest_column,
       first(r ORDER BY round(r, 9) DESC, candidate) FILTER (r IS NOT NULL) AS highest_r,
       first(candidate ORDER BY round(r, 9), candidate) FILTER (r IS NOT NULL) AS lowest_column,
       first(r ORDER BY round(r, 9), candidate) FILTER (r IS NOT NULL) AS lowest_r
FROM measured
GROUP BY ALL
