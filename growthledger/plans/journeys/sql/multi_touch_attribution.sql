WITH
payments AS (
    SELECT user_id, game_name, payment_date, loaded_at, revenue_amount_usd AS amount,
           date_trunc('month', payment_date)::DATE AS year_month
    FROM games_payments
    WHERE user_id IS NOT NULL AND payment_date IS NOT NULL AND revenue_amount_usd IS NOT NULL
),
touches AS (
    SELECT DISTINCT user_id, ts::DATE AS touch_date,
           nullif(lower(
               nullif(regexp_extract(url_parameters, 'utm_campaign=([^&#$]+)', 1), '')), 'nan')
               AS utm_campaign
    FROM funnel_events
    WHERE utm_campaign IS NOT NULL
),
weighted AS (
    SELECT payment_no, paid.user_id, amount, utm_campaign,
           coalesce(pow(0.5, (payment_date - touch_date) / 7), 1) AS weight
    FROM (SELECT *, row_number() OVER () AS payment_no FROM payments) AS paid
    LEFT JOIN touches
        ON touches.user_id = paid.user_id AND payment_date - touch_date BETWEEN 0 AND 30
),
shared AS (SELECT *, weight / sum(weight) OVER (PARTITION BY payment_no) AS share FROM weighted)
SELECT utm_campaign, count(DISTINCT user_id) AS paid_users, sum(share) AS payments,
       round(sum(share * amount), 6) AS revenue
FROM shared
GROUP BY utm_campaign
