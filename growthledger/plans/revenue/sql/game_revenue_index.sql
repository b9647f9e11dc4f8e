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
SELECT *, lag(mrr) OVER (PARTITION BY game_name ORDER BY year_month) AS previous_mrr,
       IF(previous_mrr > 0,
          round((10000000 * mrr)::HUGEINT // (100 * previous_mrr)::HUGEINT * 0.001, 2),
          0) AS percent_of_previous
FROM game_months
