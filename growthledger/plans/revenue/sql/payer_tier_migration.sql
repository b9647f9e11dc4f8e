WITH
payments AS (
    SELECT user_id, game_name, payment_date, loaded_at, revenue_amount_usd AS amount,
           date_trunc('month', payment_date)::DATE AS year_month
    FROM games_payments
    WHERE user_id IS NOT NULL AND payment_date IS NOT NULL AND revenue_amount_usd IS NOT NULL
),
tiered AS (
    SELECT user_id, year_month, sum(amount) AS mrr,
           CASE WHEN mrr >= 200 THEN 4 WHEN mrr >= 50 THEN 3 WHEN mrr >= 10 THEN 2 ELSE 1 END
               AS step
    FROM payments
    GROUP BY user_id, year_month
),
carried AS (SELECT * REPLACE ((year_month + INTERVAL 1 MONTH)::DATE AS year_month) FROM tiered),
moves AS (
    SELECT year_month, coalesce(carried.step, 0) AS previous_tier, coalesce(tiered.step, 0) AS tier,
           count(*) AS users, sum(coalesce(tiered.mrr, 0) - coalesce(carried.mrr, 0)) AS mrr_change
    FROM tiered FULL JOIN carried USING (user_id, year_month)
    WHERE year_month <= (SELECT max(year_month) FROM payments)
    GROUP BY ALL
)
SELECT *, users / sum(users) OVER (PARTITION BY year_month, previous_tier) AS share
FROM moves
