WITH
ads AS (
    SELECT 'facebook' AS platform, * FROM facebook_ads_basic_daily
    UNION ALL BY NAME
    SELECT 'google' AS platform, *, conversions AS leads FROM google_ads_basic_daily
),
measures AS (
    FROM (SELECT row_number() OVER () AS row_id, * FROM ads)
    UNPIVOT INCLUDE NULLS (amount FOR measure IN (spend, impressions, clicks, "value"))
),
pairs AS (
    SELECT a.platform, a.measure AS column_a, b.measure AS column_b,
           IF(b.amount IS NULL, NULL, a.amount) AS x, IF(a.amount IS NULL, NULL, b.amount) AS y
    FROM measures AS a JOIN measures AS b USING (row_id)
)
SELECT platform, column_a, column_b, count(x) AS n,
       IF(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r
FROM pairs
GROUP BY ALL
