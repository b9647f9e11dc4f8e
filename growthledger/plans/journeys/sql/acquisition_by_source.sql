WITH
payers AS (
    SELECT user_id, min(payment_date) AS first_paid, sum(revenue_amount_usd) AS ltv
    FROM games_payments
    WHERE user_id IS NOT NULL AND payment_date IS NOT NULL AND revenue_amount_usd IS NOT NULL
    GROUP BY user_id
),
touches AS (
    SELECT user_id, ts, lower(regexp_extract(url_parameters, 'utm_source=([^&#$]+)', 1)) AS tag
    FROM funnel_events
    WHERE tag NOT IN ('', 'nan')
),
credited AS (
    SELECT *, (
        SELECT tag FROM touches
        WHERE user_id = payers.user_id AND first_paid - ts::DATE BETWEEN 0 AND 30
        ORDER BY ts DESC, tag
        LIMIT 1
    ) AS utm_source
    FROM payers
)
SELECT language, utm_source, count(*) AS new_paid_users, sum(ltv) AS revenue, avg(ltv) AS mean_ltv,
       count(*) / sum(count(*)) OVER (PARTITION BY language) AS share_of_language
FROM credited LEFT JOIN games_paid_users USING (user_id)
GROUP BY language, utm_source
