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
SELECT platform, date_trunc('month', ad_date)::DATE AS ad_month,
       sum(spend) AS total_spend, sum(leads) AS total_leads,
       IF(total_leads > 0, round(1000 * total_spend // total_leads * 0.001, 2), NULL)
           AS cost_per_lead
FROM ads
GROUP BY platform, ad_month
