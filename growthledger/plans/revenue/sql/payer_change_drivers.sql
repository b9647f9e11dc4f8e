WITH
payer_months AS (
    SELECT DISTINCT user_id, date_trunc('month', payment_date)::DATE AS year_month, true AS pays
    FROM games_payments
    WHERE user_id IS NOT NULL AND payment_date IS NOT NULL AND revenue_amount_usd IS NOT NULL
),
ledger AS (
    SELECT user_id, year_month, now.pays, carried.pays AS paid_before,
           year_month = min(year_month) OVER (PARTITION BY user_id) AS is_first
    FROM payer_months AS now
    FULL JOIN (
        SELECT user_id, (year_month + INTERVAL 1 MONTH)::DATE AS year_month, pays FROM payer_months
    ) AS carried USING (user_id, year_month)
    WHERE year_month <= (SELECT max(year_month) FROM payer_months)
),
segments AS (
    SELECT year_month, language, (10 * floor(age / 10))::INT AS age_band, has_older_device_model,
           count(pays) AS paid_users,
           count(paid_before) AS previous_users,
           count(*) FILTER (is_first) AS new_users,
           count(*) FILTER (paid_before IS NULL AND NOT is_first) AS reactivated_users,
           count(*) FILTER (pays IS NULL) AS churned_users,
           count(pays) - count(paid_before) AS users_change
    FROM ledger LEFT JOIN games_paid_users USING (user_id)
    GROUP BY ALL
)
SELECT *, sum(users_change) OVER (PARTITION BY year_month)::BIGINT AS total_change,
       rank() OVER (PARTITION BY year_month ORDER BY abs(users_change) DESC) AS driver_rank
FROM segments
