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
SELECT now.user_id, now.year_month, now.mrr, later.year_month AS next_month
FROM payer_months AS now
ASOF LEFT JOIN payer_months AS later
    ON now.user_id = later.user_id AND now.year_month < later.year_month
