WITH
payments AS (
    SELECT user_id, game_name, payment_date, loaded_at, revenue_amount_usd AS amount,
           date_trunc('month', payment_date)::DATE AS year_month
    FROM games_payments
    WHERE user_id IS NOT NULL AND payment_date IS NOT NULL AND revenue_amount_usd IS NOT NULL
),
payer_months AS (
    SELECT user_id, year_month, sum(amount) AS mrr, count(*) AS payments FROM payments GROUP BY ALL
),
firsts AS (
    SELECT user_id, year_month, game_name FROM payments
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY payment_date, game_name NULLS LAST) = 1
)
SELECT year_month, game_name, count(*) AS new_paid_users, sum(mrr) AS new_mrr,
       count(*) / sum(count(*)) OVER (PARTITION BY year_month) AS share_of_month
FROM firsts JOIN payer_months USING (user_id, year_month)
GROUP BY year_month, game_name
