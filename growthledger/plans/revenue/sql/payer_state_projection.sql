WITH RECURSIVE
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
user_calendar AS (
    SELECT user_id, closing,
           unnest(generate_series(first_month, closing, INTERVAL 1 MONTH))::DATE AS year_month
    FROM (SELECT *, max(last_month) OVER () AS closing FROM payers)
),
states AS (
    SELECT user_id, language, year_month, closing,
           least(date_diff('month', max(IF(mrr IS NULL, NULL, year_month)) OVER history,
               year_month),
                 3) AS state
    FROM user_calendar
    LEFT JOIN payer_months USING (user_id, year_month)
    LEFT JOIN games_paid_users USING (user_id)
    WINDOW history AS (PARTITION BY user_id ORDER BY year_month)
),
chances AS (
    SELECT language, state, target,
           count(*) / sum(count(*)) OVER (PARTITION BY language, state) AS chance
    FROM (SELECT *, lead(state) OVER (PARTITION BY user_id ORDER BY year_month) AS target
        FROM states)
    WHERE target IS NOT NULL
    GROUP BY language, state, target
),
projection AS (
    SELECT language, 0 AS months_ahead, state, count(*)::DOUBLE AS users
    FROM states
    WHERE year_month = closing
    GROUP BY language, state
    UNION ALL
    SELECT now.language, months_ahead + 1, coalesce(target, now.state),
           sum(users * coalesce(chance, 1))
    FROM projection AS now
    LEFT JOIN chances
        ON chances.language IS NOT DISTINCT FROM now.language AND chances.state = now.state
    WHERE months_ahead < 12
    GROUP BY ALL
)
SELECT language, months_ahead, sum(IF(state = 0, users, 0)) AS expected_payers
FROM projection
WHERE months_ahead > 0
GROUP BY ALL
