WITH
payments AS (
    SELECT user_id, game_name, payment_date, loaded_at, revenue_amount_usd AS amount,
           date_trunc('month', payment_date)::DATE AS year_month
    FROM games_payments
    WHERE user_id IS NOT NULL AND payment_date IS NOT NULL AND revenue_amount_usd IS NOT NULL
),
ads AS (
    SELECT ad_date, campaign_name, coalesce(COLUMNS(['spend', 'impressions', 'clicks', 'value']), 0)
    FROM (
        SELECT * FROM facebook_ads_basic_daily LEFT JOIN facebook_campaign USING (campaign_id)
        UNION ALL BY NAME
        SELECT * FROM google_ads_basic_daily
    )
),
peaks AS (
    SELECT year_month, sum(amount) AS mrr
    FROM payments
    GROUP BY ALL
    ORDER BY mrr DESC, year_month
    LIMIT 3
)
SELECT year_month,
       row_number() OVER (PARTITION BY year_month ORDER BY sum(value - spend) DESC, campaign_name)
           AS position,
       mrr, campaign_name, sum(spend) AS total_spend, sum(value) AS total_value,
       sum(value - spend) AS net_value
FROM peaks JOIN ads ON date_trunc('month', ad_date) = year_month
WHERE campaign_name IS NOT NULL
GROUP BY year_month, mrr, campaign_name
QUALIFY position <= 10
