WITH
payments AS (
    SELECT user_id, game_name, payment_date, loaded_at, revenue_amount_usd AS amount,
           date_trunc('month', payment_date)::DATE AS year_month
    FROM games_payments
    WHERE user_id IS NOT NULL AND payment_date IS NOT NULL AND revenue_amount_usd IS NOT NULL
),
payers AS (
    SELECT user_id, min(year_month) AS first_month, max(year_month) AS last_month,
           date_diff('month', min(year_month), max(year_month)) + 1 AS lifetime_months,
           count(DISTINCT year_month) AS paid_months, sum(amount) AS ltv
    FROM payments
    GROUP BY user_id
),
cohorts AS (
    SELECT first_month AS cohort_month, count(*) AS cohort_size,
           date_diff('month', first_month, (SELECT max(year_month) FROM payments)) AS age
    FROM payers
    GROUP BY first_month
),
activity AS (
    SELECT first_month AS cohort_month, date_diff('month', first_month, year_month) AS months_since,
           count(DISTINCT user_id) AS users, sum(amount) AS paid
    FROM payments JOIN payers USING (user_id)
    GROUP BY ALL
)
SELECT cohort_month, months_since, cohort_size, coalesce(users, 0) AS paid_users,
       coalesce(paid, 0) AS revenue, paid_users / cohort_size AS retention,
       sum(paid) OVER (PARTITION BY cohort_month ORDER BY months_since) / cohort_size
           AS cumulative_revenue_per_user
FROM (SELECT *, unnest(generate_series(0, age)) AS months_since FROM cohorts)
LEFT JOIN activity USING (cohort_month, months_since)
