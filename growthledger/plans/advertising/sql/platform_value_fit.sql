WITH
ads AS (
    SELECT 'facebook' AS platform, * FROM facebook_ads_basic_daily
    UNION ALL BY NAME
    SELECT 'google' AS platform, *, conversions AS leads FROM google_ads_basic_daily
),
points AS (SELECT platform, spend AS x, value AS y FROM ads WHERE x + y IS NOT NULL),
lines AS (
    SELECT platform, count(*) AS n,
           IF(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
           IF(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
           IF(min(x) < max(x) AND min(y) < max(y), pow(corr(x, y), 2), NULL) AS r2
    FROM points
    GROUP BY ALL
)
SELECT platform, n, IF(abs(slope) < 1e-9, 0, slope) AS slope,
       IF(abs(intercept) < 1e-9, 0, intercept) AS intercept, IF(r2 < 1e-9, 0, r2) AS r2
FROM lines
