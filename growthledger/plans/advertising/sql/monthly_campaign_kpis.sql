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
SELECT date_trunc('month', ad_date)::DATE AS ad_month,
       nullif(regexp_extract(url_parameters, 'utm_campaign=([^&#$]+)', 1), '') AS utm_campaign,
       sum(spend) AS total_spend, sum(impressions) AS total_impressions,
       sum(clicks) AS total_clicks, sum(value) AS total_value,
       IF(total_impressions > 0,
          round(100000 * total_clicks // total_impressions * 0.001, 2), NULL) AS ctr,
       IF(total_clicks > 0, round(1000 * total_spend // total_clicks * 0.001, 2), NULL) AS cpc,
       IF(total_impressions > 0,
          round(1000000 * total_spend // total_impressions * 0.001, 2), NULL) AS cpm,
       IF(total_spend > 0,
          round(100000 * (total_value - total_spend) // total_spend * 0.001, 2), NULL) AS romi
FROM ads
GROUP BY ad_month, utm_campaign
