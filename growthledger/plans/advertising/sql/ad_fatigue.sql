WITH
aged AS (
    SELECT adset_id, (ad_date - min(ad_date) OVER (PARTITION BY adset_id)) // 7 + 1 AS week_no,
           coalesce(COLUMNS(['spend', 'impressions', 'clicks', 'value']), 0)
    FROM facebook_ads_basic_daily
    WHERE adset_id IS NOT NULL AND ad_date IS NOT NULL
)
SELECT week_no, count(DISTINCT adset_id) AS adsets,
       sum(spend) AS total_spend, sum(impressions) AS total_impressions,
       sum(clicks) AS total_clicks, sum(value) AS total_value,
       IF(total_clicks > 0, round(1000 * total_spend // total_clicks * 0.001, 2), NULL) AS cpc,
       IF(total_impressions > 0,
          round(1000000 * total_spend // total_impressions * 0.001, 2), NULL) AS cpm,
       IF(total_impressions > 0,
          round(100000 * total_clicks // total_impressions * 0.001, 2), NULL) AS ctr,
       IF(total_spend > 0,
          round(100000 * (total_value - total_spend) // total_spend * 0.001, 2), NULL) AS romi
FROM aged
GROUP BY week_no
