SELECT date_trunc('month', ad_date)::DATE AS ad_month,
       CASE WHEN adset.adset_id IS NULL THEN 'no_adset'
            WHEN campaign.campaign_id IS NULL THEN 'no_campaign'
            WHEN ads.campaign_id IS DISTINCT FROM adset.campaign_id THEN 'moved'
            ELSE 'matched' END AS outcome,
       count(*) AS ad_rows, count(DISTINCT ads.adset_id) AS adsets,
       coalesce(sum(spend), 0) AS total_spend, coalesce(sum(value), 0) AS total_value
FROM facebook_ads_basic_daily AS ads
LEFT JOIN facebook_adset AS adset ON adset.adset_id = ads.adset_id
LEFT JOIN facebook_campaign AS campaign ON campaign.campaign_id = adset.campaign_id
GROUP BY ALL
