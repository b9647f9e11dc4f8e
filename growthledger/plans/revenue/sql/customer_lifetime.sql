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
)
SELECT first_month, count(*) AS users, avg(lifetime_months) AS mean_lifetime_months,
       avg(ltv) AS mean_ltv
FROM payers
GROUP BY ALL
