WITH
payments AS (
    SELECT user_id, game_name, payment_date, loaded_at, revenue_amount_usd AS amount,
           date_trunc('month', payment_date)::DATE AS year_month
    FROM games_payments
    WHERE user_id IS NOT NULL AND payment_date IS NOT NULL AND revenue_amount_usd IS NOT NULL
),
payer_months AS (
    SELECT user_id, year_month, sum(amount) AS mrr, count(*) AS payments FROM payments GROUP BY ALL
)
SELECT user_id, year_month, mrr, language, age, (10 * floor(age / 10))::INT AS age_band,
       has_older_device_model AS older_device
FROM payer_months LEFT JOIN games_paid_users USING (user_id)
