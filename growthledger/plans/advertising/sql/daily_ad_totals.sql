WITH
ads AS (
    SELECT platform, ad_date, url_parameters,
           coalesce(COLUMNS(['spend', 'impressions', 'reach', 'clicks', 'leads', 'value']), 0)
    FROM (
        SELECT 'facebook' AS platform, * FROM facebook_ads_basic_daily
        UNION ALL BY NAME
        SELECT 'google' AS platform, *, conversions AS leads FROM google_ads_basic_daily
    )
)
SELECT ad_date, sum(spend) AS total_spend, sum(impressions) AS total_impressions,
       sum(reach) AS total_reach, sum(clicks) AS total_clicks, sum(leads) AS total_leads,
       sum(value) AS total_value
FROM ads
GROUP BY ALL
