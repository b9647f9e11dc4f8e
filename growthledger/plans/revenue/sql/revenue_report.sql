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
SELECT user_id, game_name, language, age, year_month, paid_users, mrr,
       IF(paid_users > 0, mrr, NULL) AS arppu,
       IF(earlier_mrr IS NULL, mrr, 0) AS new_mrr,
       IF(is_last, paid_users, 0) AS churned_users,
       IF(is_last, mrr, 0) AS churned_revenue,
       IF(earlier_users > 0, 100 * churned_users // earlier_users, 0)::DECIMAL(18, 2) AS churn_rate,
       IF(earlier_mrr > 0,
          round((10000000 * churned_revenue)::HUGEINT // (100 * earlier_mrr)::HUGEINT * 0.001, 2),
          0) AS revenue_churn_rate,
       greatest(mrr - earlier_mrr, 0) AS expansion_mrr,
       greatest(earlier_mrr - mrr, 0) AS contraction_mrr
FROM linked LEFT JOIN games_paid_users USING (user_id)
