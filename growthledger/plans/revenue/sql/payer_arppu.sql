WITH
report_rows AS (
    SELECT user_id, game_name, date_trunc('month', payment_date)::DATE AS year_month,
           count(DISTINCT user_id) AS paid_users, sum(revenue_amount_usd) AS mrr
    FROM games_payments
    GROUP BY ALL
)
SELECT user_id, game_name, year_month, IF(paid_users > 0, mrr, NULL) AS arppu FROM report_rows
