WITH
payments AS (
    SELECT user_id, game_name, payment_date, loaded_at, revenue_amount_usd AS amount,
           date_trunc('month', payment_date)::DATE AS year_month
    FROM games_payments
    WHERE user_id IS NOT NULL AND payment_date IS NOT NULL AND revenue_amount_usd IS NOT NULL
),
game_months AS (
    SELECT game_name, year_month, sum(amount) AS mrr FROM payments GROUP BY ALL
),
calendar AS (
    SELECT game_name,
           unnest(generate_series(min(year_month), max(year_month), INTERVAL 1 MONTH))::DATE
               AS year_month
    FROM game_months
    WHERE game_name IS NOT NULL
    GROUP BY game_name
),
series AS (
    SELECT game_name, year_month, coalesce(mrr, 0) AS mrr
    FROM calendar LEFT JOIN game_months USING (game_name, year_month)
),
trends AS (
    SELECT *, (sum(mrr) OVER (history ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
               + 0.5 * (lag(mrr, 6) OVER history + lead(mrr, 6) OVER history)) / 12 AS trend
    FROM series
    WINDOW history AS (PARTITION BY game_name ORDER BY year_month)
)
SELECT *,
       avg(IF(trend > 0, mrr / trend, NULL)) OVER (PARTITION BY game_name, month(year_month))
           AS seasonal_index,
       IF(seasonal_index > 0, mrr / seasonal_index, NULL) AS adjusted_mrr
FROM trends
