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
)
SELECT user_id, year_month, coalesce(paid, 0) AS mrr, coalesce(paid_before, 0) AS previous_mrr,
       mrr - previous_mrr AS mrr_change,
       CASE WHEN paid IS NULL THEN 'churned' WHEN is_first THEN 'new'
            WHEN paid_before IS NULL THEN 'reactivated' WHEN paid > paid_before THEN 'expansion'
            WHEN paid < paid_before THEN 'contraction' ELSE 'flat' END AS movement
FROM ledger
