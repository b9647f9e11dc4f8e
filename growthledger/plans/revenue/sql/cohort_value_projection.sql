WITH
payments AS (
    SELECT user_id, game_name, payment_date, loaded_at, revenue_amount_usd AS amount,
           date_trunc('month', payment_date)::DATE AS year_month
    FROM games_payments
    WHERE user_id IS NOT NULL AND payment_date IS NOT NULL AND revenue_amount_usd IS NOT NULL
),
payers AS (SELECT user_id, min(year_month) AS cohort_month FROM payments GROUP BY user_id),
cohorts AS (
    SELECT cohort_month, count(*) AS cohort_size,
           date_diff('month', cohort_month, (SELECT max(year_month) FROM payments)) AS age
    FROM payers
    GROUP BY cohort_month
),
cells AS (
    SELECT cohort_month, months_since, sum(amount) AS earned
    FROM (SELECT *, unnest(generate_series(0, age)) AS months_since FROM cohorts)
    JOIN payers USING (cohort_month)
    JOIN payments USING (user_id)
    WHERE date_diff('month', cohort_month, year_month) <= months_since
    GROUP BY ALL
),
growths AS (
    SELECT later.months_since AS step,
           IF(sum(earlier.earned) > 0, sum(later.earned) / sum(earlier.earned), NULL) AS growth
    FROM cells AS earlier JOIN cells AS later USING (cohort_month)
    WHERE later.months_since = earlier.months_since + 1 AND later.months_since < 12
    GROUP BY step
)
SELECT cohort_month, cohort_size, (months_since + 1)::INT AS months_observed, earned AS revenue,
       IF(count(growth) = 11 - months_since, earned * coalesce(product(growth), 1), NULL)
           AS projected_revenue,
       projected_revenue / cohort_size AS projected_value_per_user
FROM cohorts JOIN cells USING (cohort_month) LEFT JOIN growths ON step > months_since
WHERE months_since = least(age, 11)
GROUP BY cohort_month, cohort_size, months_since, earned
