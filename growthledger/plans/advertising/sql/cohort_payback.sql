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
costs AS (
    SELECT date_trunc('month', ad_date)::DATE AS cohort_month, sum(spend) * 0.01 AS cost
    FROM (
        SELECT ad_date, spend FROM facebook_ads_basic_daily
        UNION ALL
        SELECT ad_date, spend FROM google_ads_basic_daily
    )
    GROUP BY ALL
)
SELECT cohort_month, cohort_size, coalesce(cost, 0) AS ad_spend_usd,
       count(*)::INT AS months_observed, arg_max(earned, months_since) AS revenue,
       (min(months_since + 1) FILTER (cost > 0 AND earned >= cost))::INT AS payback_months,
       IF(cost > 0, revenue / cost, NULL) AS recovered_share
FROM cohorts JOIN cells USING (cohort_month) LEFT JOIN costs USING (cohort_month)
GROUP BY cohort_month, cohort_size, cost
