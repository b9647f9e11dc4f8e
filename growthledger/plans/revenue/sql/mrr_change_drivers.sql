WITH
payments AS (
    SELECT user_id, game_name, payment_date, loaded_at, revenue_amount_usd AS amount,
           date_trunc('month', payment_date)::DATE AS year_month
    FROM games_payments
    WHERE user_id IS NOT NULL AND payment_date IS NOT NULL AND revenue_amount_usd IS NOT NULL
),
calendar AS (
    SELECT unnest(generate_series(min(year_month), max(year_month), INTERVAL 1 MONTH)[2:])::DATE
               AS report_month
    FROM payments
),
segments AS (
    SELECT report_month, game_name, language, (10 * floor(age / 10))::INT AS age_band,
           sum(IF(year_month = report_month, amount, 0)) AS mrr,
           sum(IF(year_month < report_month, amount, 0)) AS previous_mrr
    FROM calendar
    JOIN payments ON year_month BETWEEN report_month - INTERVAL 1 MONTH AND report_month
    LEFT JOIN games_paid_users USING (user_id)
    GROUP BY ALL
)
SELECT report_month AS year_month,
       row_number() OVER (
           PARTITION BY report_month
           ORDER BY abs(mrr - previous_mrr) DESC, game_name, language, age_band
       ) AS position,
       game_name, language, age_band, mrr, previous_mrr, mrr - previous_mrr AS mrr_change,
       sum(mrr - previous_mrr) OVER (PARTITION BY report_month) AS total_change
FROM segments
QUALIFY position <= 5 AND mrr_change != 0
