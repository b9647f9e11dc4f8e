WITH
ads AS (
    SELECT ad_date, campaign_name, coalesce(COLUMNS(['spend', 'impressions', 'clicks', 'value']), 0)
    FROM (
        SELECT * FROM facebook_ads_basic_daily LEFT JOIN facebook_campaign USING (campaign_id)
        UNION ALL BY NAME
        SELECT * FROM google_ads_basic_daily
    )
),
campaigns AS (
    SELECT campaign_name,
           sum(spend) AS total_spend, sum(impressions) AS total_impressions,
           sum(clicks) AS total_clicks, sum(value) AS total_value
    FROM ads
    WHERE campaign_name IS NOT NULL
    GROUP BY ALL
)
SELECT campaign_name, total_spend, total_clicks,
       IF(total_clicks > 0, round(1000 * total_spend // total_clicks * 0.001, 2), NULL) AS cpc
FROM campaigns
