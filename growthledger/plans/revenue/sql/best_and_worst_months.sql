WITH
payments AS (
    SELECT user_id, game_name, payment_date, loaded_at, revenue_amount_usd AS amount,
           date_trunc('month', payment_date)::DATE AS year_month
    FROM games_payments
    WHERE user_id IS NOT NULL AND payment_date IS NOT NULL AND revenue_amount_usd IS NOT NULL
),
game_months AS (
    SELECT game_name, year_month, sum(amount) AS mrr FROM payments GROUP BY ALL
)
SELECT game_name,
       first(year_month ORDER BY mrr DESC, year_month) AS best_month, max(mrr) AS best_mrr,
       first(year_month ORDER BY mrr, year_month) AS worst_month, min(mrr) AS worst_mrr
FROM game_months
GROUP BY ALL
