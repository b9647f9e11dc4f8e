WITH
payments AS (
    SELECT user_id, game_name, payment_date, loaded_at, revenue_amount_usd AS amount,
           date_trunc('month', payment_date)::DATE AS year_month
    FROM games_payments
    WHERE user_id IS NOT NULL AND payment_date IS NOT NULL AND revenue_amount_usd IS NOT NULL
)
SELECT game_name, amount::DOUBLE AS mode, count(*) AS mode_count
FROM payments
GROUP BY game_name, amount
QUALIFY rank() OVER (PARTITION BY game_name ORDER BY count(*) DESC) = 1
