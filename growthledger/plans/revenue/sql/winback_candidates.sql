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
starts AS (
    SELECT user_id, count(*) - 1 AS earlier_returns
    FROM payer_months AS now
    WHERE NOT EXISTS (
        SELECT 1 FROM payer_months
        WHERE user_id = now.user_id AND year_month = now.year_month - INTERVAL 1 MONTH
    )
    GROUP BY ALL
),
favourites AS (
    SELECT user_id, first(game_name ORDER BY spent DESC, game_name NULLS LAST) AS top_game
    FROM (SELECT user_id, game_name, sum(amount) AS spent FROM payments GROUP BY ALL)
    GROUP BY ALL
),
lapsed AS (
    SELECT *, date_diff('month', last_month, max(last_month) OVER ()) AS months_away
    FROM payers
    QUALIFY months_away > 0
)
SELECT language, row_number() OVER (PARTITION BY language ORDER BY ltv DESC, user_id) AS position,
       user_id, ltv, months_away, earlier_returns, top_game
FROM lapsed
JOIN starts USING (user_id)
JOIN favourites USING (user_id)
LEFT JOIN games_paid_users USING (user_id)
QUALIFY position <= 100
