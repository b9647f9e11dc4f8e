WITH
payments AS (
    SELECT user_id, game_name, payment_date, loaded_at, revenue_amount_usd AS amount,
           date_trunc('month', payment_date)::DATE AS year_month
    FROM games_payments
    WHERE user_id IS NOT NULL AND payment_date IS NOT NULL AND revenue_amount_usd IS NOT NULL
)
SELECT game_name, round((1000 * sum(amount))::HUGEINT // count(*) * 0.001, 2) AS average_payment
FROM payments
GROUP BY ALL
