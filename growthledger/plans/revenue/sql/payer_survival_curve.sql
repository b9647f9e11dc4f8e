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
first_breaks AS (
    SELECT user_id, min(year_month) AS run_end
    FROM payer_months AS now
    WHERE NOT EXISTS (
        SELECT 1 FROM payer_months
        WHERE user_id = now.user_id AND year_month = now.year_month + INTERVAL 1 MONTH
    )
    GROUP BY ALL
),
runs AS (
    SELECT language, date_diff('month', first_month, run_end) + 1 AS run,
           run_end = max(last_month) OVER () AS is_open
    FROM payers JOIN first_breaks USING (user_id) LEFT JOIN games_paid_users USING (user_id)
),
steps AS (
    SELECT *, unnest(generate_series(1, longest)) AS months
    FROM (SELECT *, max(run) OVER (PARTITION BY language) AS longest FROM runs)
),
counts AS (
    SELECT language, months,
           count(*) FILTER (run > months OR (run = months AND NOT is_open)) AS at_risk,
           count(*) FILTER (run = months AND NOT is_open) AS churned,
           count(*) FILTER (run = months AND is_open) AS censored
    FROM steps
    GROUP BY ALL
)
SELECT *, product(1 - churned / greatest(at_risk, 1)) OVER (PARTITION BY language ORDER BY months)
           AS survival
FROM counts
