WITH
payments AS (
    SELECT user_id, game_name, payment_date, loaded_at, revenue_amount_usd AS amount,
           date_trunc('month', payment_date)::DATE AS year_month
    FROM games_payments
    WHERE user_id IS NOT NULL AND payment_date IS NOT NULL AND revenue_amount_usd IS NOT NULL
),
touches AS (
    SELECT user_id, ts,
           nullif(lower(
               nullif(regexp_extract(url_parameters, 'utm_campaign=([^&#$]+)', 1), '')), 'nan')
               AS tag
    FROM funnel_events
    WHERE tag IS NOT NULL
),
credited AS (
    SELECT *, (
        SELECT tag FROM touches
        WHERE user_id = payments.user_id AND payment_date - ts::DATE BETWEEN 0 AND 30
        ORDER BY ts DESC, tag
        LIMIT 1
    ) AS utm_campaign
    FROM payments
)
SELECT utm_campaign, count(*) AS payments, count(DISTINCT user_id) AS paid_users,
       sum(amount) AS revenue
FROM credited
GROUP BY ALL
