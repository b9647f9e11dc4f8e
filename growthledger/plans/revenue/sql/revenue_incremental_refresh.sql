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
SELECT *, lag(year_month) OVER history AS previous_month, lag(mrr) OVER history AS previous_mrr,
       lead(year_month) OVER history AS next_month
FROM payer_months
WINDOW history AS (PARTITION BY user_id ORDER BY year_month)
