WITH
payments AS (
    SELECT user_id, game_name, payment_date, loaded_at, revenue_amount_usd AS amount,
           date_trunc('month', payment_date)::DATE AS year_month
    FROM games_payments
    WHERE user_id IS NOT NULL AND payment_date IS NOT NULL AND revenue_amount_usd IS NOT NULL
)
SELECT game_name, count(*) AS n, avg(amount) AS mean,
       mean - 1.959964 * stddev_samp(amount) / sqrt(n) AS mean_low,
       mean + 1.959964 * stddev_samp(amount) / sqrt(n) AS mean_high
FROM payments
GROUP BY game_name
