WITH
payments AS (
    SELECT user_id, game_name, payment_date, loaded_at, revenue_amount_usd AS amount,
           date_trunc('month', payment_date)::DATE AS year_month
    FROM games_payments
    WHERE user_id IS NOT NULL AND payment_date IS NOT NULL AND revenue_amount_usd IS NOT NULL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY game_name, year_month, user_id) AS purchase
    FROM payments
)
SELECT game_name, year_month, sum(amount) AS mrr, count(DISTINCT user_id) AS paid_users,
       count(*) FILTER (purchase = 2) AS repeat_buyers,
       round((1000 * mrr)::HUGEINT // paid_users * 0.001, 2) AS arppu
FROM numbered
GROUP BY game_name, year_month
