SELECT campaign_id, campaign_name, adset_id, adset_name,
       coalesce(sum(spend), 0) AS total_spend, coalesce(sum(value), 0) AS total_value
FROM (SELECT * EXCLUDE (campaign_id) FROM facebook_ads_basic_daily)
JOIN (facebook_adset JOIN facebook_campaign USING (campaign_id)) USING (adset_id)
GROUP BY ALL
