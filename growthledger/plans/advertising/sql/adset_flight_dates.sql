SELECT adset_id, min(ad_date) AS first_date, max(ad_date) AS last_date
FROM facebook_ads_basic_daily
GROUP BY ALL
