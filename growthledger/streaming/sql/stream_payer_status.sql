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
payers AS (
    SELECT user_id, min(year_month) AS first_month, max(year_month) AS last_month,
           date_diff('month', min(year_month), max(year_month)) + 1 AS lifetime_months,
           count(DISTINCT year_month) AS paid_months, sum(amount) AS ltv
    FROM payments
    GROUP BY user_id
),
last_starts AS (
    SELECT user_id, max(year_month) AS run_start
    FROM payer_months AS now
    WHERE NOT EXISTS (
        SELECT 1 FROM payer_months
        WHERE user_id = now.user_id AND year_month = now.year_month - INTERVAL 1 MONTH
    )
    GROUP BY ALL
)
SELECT user_id, first_month, last_month, ltv,
       date_diff('month', run_start, last_month) + 1 AS run_months,
       CASE WHEN last_month < max(last_month) OVER () THEN 'churned'
            WHEN first_month = last_month THEN 'new'
            WHEN run_months = 1 THEN 'reactivated' ELSE 'retained' END AS status
FROM payers JOIN last_starts USING (user_id)
