WITH
ads AS (
    SELECT 'facebook' AS platform, * FROM facebook_ads_basic_daily
    UNION ALL BY NAME
    SELECT 'google' AS platform, *, conversions AS leads FROM google_ads_basic_daily
)
SELECT platform, count(*) AS n, quantile_cont(spend, 0.5) AS p50, quantile_cont(spend, 0.9) AS p90,
       quantile_cont(spend, 0.99) AS p99
FROM ads
WHERE spend IS NOT NULL
GROUP BY ALL
