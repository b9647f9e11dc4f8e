WITH
ads AS (
    SELECT ad_date, campaign_name,
           coalesce(COLUMNS(['spend', 'impressions', 'clicks', 'value']), 0),
           nullif(lower(
               nullif(regexp_extract(url_parameters, 'utm_campaign=([^&#$]+)', 1), '')), 'nan')
               AS utm_campaign
    FROM (
        SELECT * FROM (SELECT * EXCLUDE (campaign_id) FROM facebook_ads_basic_daily)
        JOIN (facebook_adset JOIN facebook_campaign USING (campaign_id)) USING (adset_id)
        UNION ALL BY NAME
        SELECT * FROM google_ads_basic_daily
    )
)
SELECT ad_date, campaign_name,
       sum(spend) AS total_spend, sum(impressions) AS total_impressions,
       sum(clicks) AS total_clicks, sum(value) AS total_value,
       IF(total_clicks > 0, round(1000 * total_spend // total_clicks * 0.001, 2), NULL) AS cpc,
       IF(total_impressions > 0,
          round(1000000 * total_spend // total_impressions * 0.001, 2), NULL) AS cpm,
       IF(total_impressions > 0,
          round(100000 * total_clicks // total_impressions * 0.001, 2), NULL) AS ctr,
       IF(total_spend > 0,
          round(100000 * (total_value - total_spend) // total_spend * 0.001, 2), NULL) AS romi,
       utm_campaign
FROM ads
GROUP BY ad_date, campaign_name, utm_campaign
