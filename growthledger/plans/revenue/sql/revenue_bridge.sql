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
ledger AS (
    SELECT user_id, year_month, now.mrr AS paid, carried.mrr AS paid_before,
           year_month = min(year_month) OVER (PARTITION BY user_id) AS is_first
    FROM payer_months AS now
    FULL JOIN (
        SELECT user_id, (year_month + INTERVAL 1 MONTH)::DATE AS year_month, mrr FROM payer_months
    ) AS carried USING (user_id, year_month)
    WHERE year_month <= (SELECT max(year_month) FROM payments)
),
calendar AS (
    SELECT unnest(generate_series(min(year_month), max(year_month), INTERVAL 1 MONTH))::DATE
               AS year_month
    FROM payments
),
months AS (
    SELECT year_month,
           count(paid) AS paid_users,
           count(*) FILTER (is_first) AS new_users,
           count(*) FILTER (paid_before IS NULL AND NOT is_first) AS reactivated_users,
           count(paid_before) FILTER (paid IS NULL) AS churned_users,
           coalesce(sum(paid), 0) AS mrr,
           coalesce(sum(paid) FILTER (is_first), 0) AS new_mrr,
           coalesce(sum(paid) FILTER (paid_before IS NULL AND NOT is_first), 0) AS reactivated_mrr,
           coalesce(sum(paid - paid_before) FILTER (paid > paid_before), 0) AS expansion_mrr,
           coalesce(sum(paid_before - paid) FILTER (paid < paid_before), 0) AS contraction_mrr,
           coalesce(sum(paid_before) FILTER (paid IS NULL), 0) AS churned_revenue
    FROM calendar LEFT JOIN ledger USING (year_month)
    GROUP BY year_month
),
compared AS (
    SELECT *, lag(paid_users) OVER (ORDER BY year_month) AS earlier_users,
           lag(mrr) OVER (ORDER BY year_month) AS earlier_mrr
    FROM months
)
SELECT year_month, paid_users, mrr,
       round((1000 * mrr)::HUGEINT // nullif(paid_users, 0) * 0.001, 2) AS arppu,
       new_users, new_mrr, reactivated_users, reactivated_mrr, expansion_mrr, contraction_mrr,
       churned_users, churned_revenue,
       round(100000 * churned_users // nullif(earlier_users, 0) * 0.001, 2) AS churn_rate,
       IF(earlier_mrr > 0,
          round((10000000 * churned_revenue)::HUGEINT // (100 * earlier_mrr)::HUGEINT * 0.001, 2),
          NULL) AS revenue_churn_rate
FROM compared
