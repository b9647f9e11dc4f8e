SELECT campaign_id, campaign_name, adset_id, adset_name,
       coalesce(sum(spend), 0) AS total_spend, coalesce(sum(value), 0) AS total_value
FROM facebook_ads_basic_daily
LEFT JOIN facebook_campaign USING (campaign_id)
LEFT JOIN (SELECT adset_id, adset_name FROM facebook_adset) USING (adset_id)
GROUP BY ALL
