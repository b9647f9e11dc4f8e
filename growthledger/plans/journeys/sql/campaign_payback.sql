WITH
payments AS (
    SELECT user_id, game_name, payment_date, loaded_at, revenue_amount_usd AS amount,
           date_trunc('month', payment_date)::DATE AS year_month
    FROM games_payments
    WHERE user_id IS NOT NULL AND payment_date IS NOT NULL AND revenue_amount_usd IS NOT NULL
),
ads AS (
    SELECT platform, ad_date, url_parameters,
           coalesce(COLUMNS(['spend', 'impressions', 'reach', 'clicks', 'leads', 'value']), 0)
    FROM (
        SELECT 'facebook' AS platform, * FROM facebook_ads_basic_daily
        UNION ALL BY NAME
        SELECT 'google' AS platform, *, conversions AS leads FROM google_ads_basic_daily
    )
),
touches AS (
    SELECT user_id, ts,
           nullif(lower(
               nullif(regexp_extract(url_parameters, 'utm_campaign=([^&#$]+)', 1), '')), 'nan')
               AS tag
    FROM funnel_events
    WHERE tag IS NOT NULL
),
entries AS (
    SELECT user_id, amount, (
        SELECT tag FROM touches
        WHERE user_id = payments.user_id AND payment_date - ts::DATE BETWEEN 0 AND 30
        ORDER BY ts DESC, tag
        LIMIT 1
    ) AS utm_campaign
    FROM payments
    UNION ALL BY NAME
    SELECT spend, value,
           nullif(lower(
               nullif(regexp_extract(url_parameters, 'utm_campaign=([^&#$]+)', 1), '')), 'nan')
               AS utm_campaign
    FROM ads
)
SELECT utm_campaign, coalesce(sum(spend), 0) * 0.01 AS ad_spend,
       coalesce(sum(value), 0) * 0.01 AS reported_value, coalesce(sum(amount), 0) AS revenue,
       count(DISTINCT user_id) AS paid_users,
       IF(sum(spend) > 0, round((100000 * revenue)::HUGEINT // sum(spend) * 0.001, 2), NULL)
           AS revenue_per_ad_dollar
FROM entries
GROUP BY utm_campaign
