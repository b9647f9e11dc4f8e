WITH
payments AS (
    SELECT user_id, game_name, payment_date, loaded_at, revenue_amount_usd AS amount,
           date_trunc('month', payment_date)::DATE AS year_month
    FROM games_payments
    WHERE user_id IS NOT NULL AND payment_date IS NOT NULL AND revenue_amount_usd IS NOT NULL
)
SELECT year_month, game_name, count(*) AS payments, sum(amount) AS mrr,
       count(DISTINCT user_id) AS paid_users,
       round((1000 * mrr)::HUGEINT // paid_users * 0.001, 2) AS arppu
FROM payments
GROUP BY year_month, game_name
