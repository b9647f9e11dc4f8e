WITH
report_rows AS (
    SELECT user_id, game_name, date_trunc('month', payment_date)::DATE AS year_month,
           count(DISTINCT user_id) AS paid_users, sum(revenue_amount_usd) AS mrr
    FROM games_payments
    GROUP BY ALL
),
linked AS (
    SELECT *, lag(mrr) OVER history AS earlier_mrr, lag(paid_users) OVER history AS earlier_users,
           lead(year_month) OVER history IS NULL AS is_last
    FROM report_rows
    WINDOW history AS (PARTITION BY user_id ORDER BY year_month NULLS LAST, game_name NULLS LAST)
)
SELECT user_id, game_name, year_month, IF(is_last, paid_users, 0) AS churned_users FROM linked
