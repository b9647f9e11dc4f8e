WITH
ads AS (
    SELECT platform, ad_date, url_parameters,
           coalesce(COLUMNS(['spend', 'impressions', 'reach', 'clicks', 'leads', 'value']), 0)
    FROM (
        SELECT 'facebook' AS platform, * FROM facebook_ads_basic_daily
        UNION ALL BY NAME
        SELECT 'google' AS platform, *, conversions AS leads FROM google_ads_basic_daily
    )
),
months AS (
    SELECT platform, date_trunc('month', ad_date)::DATE AS ad_month, sum(spend) AS total_spend,
           lag(sum(spend)) OVER (PARTITION BY platform ORDER BY ad_month) AS base
    FROM ads
    WHERE ad_date IS NOT NULL
    GROUP BY platform, ad_month
)
SELECT * EXCLUDE (base),
       round(100000 * (total_spend - base) // nullif(base, 0) * 0.001, 2) AS spend_change_percent
FROM months
