WITH
days AS (
    SELECT campaign_id, ad_date,
           coalesce(sum(spend), 0) AS total_spend, coalesce(sum(value), 0) AS total_value
    FROM facebook_ads_basic_daily
    GROUP BY ALL
)
SELECT today.*, count(*) AS baseline_days, avg(earlier.total_spend) AS baseline_spend,
       today.total_spend / baseline_spend AS spike_ratio
FROM days AS today
JOIN days AS earlier
    ON earlier.campaign_id = today.campaign_id AND today.ad_date - earlier.ad_date BETWEEN 1 AND 28
GROUP BY today.campaign_id, today.ad_date, today.total_spend, today.total_value
HAVING count(*) >= 7 AND sum(earlier.total_spend) > 0
   AND today.total_spend * count(*) > 3 * sum(earlier.total_spend)
