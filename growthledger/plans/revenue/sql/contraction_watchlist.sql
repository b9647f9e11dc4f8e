WITH
payments AS (
    SELECT user_id, revenue_amount_usd AS amount,
           date_diff('month', date_trunc('month', payment_date),
                     date_trunc('month', max(payment_date) OVER ())) AS months_ago
    FROM games_payments
    WHERE user_id IS NOT NULL AND payment_date IS NOT NULL AND revenue_amount_usd IS NOT NULL
),
fading AS (
    SELECT user_id, sum(amount) FILTER (months_ago BETWEEN 3 AND 5) AS earlier_spend,
           sum(amount) FILTER (months_ago < 3) AS recent_spend,
           (100 * earlier_spend)::HUGEINT AS base, base - (100 * recent_spend)::HUGEINT AS lost
    FROM payments
    GROUP BY user_id
    HAVING min(months_ago) = 0 AND earlier_spend > 0 AND 2 * recent_spend <= earlier_spend
)
SELECT user_id, language, (10 * floor(age / 10))::INTEGER AS age_band, earlier_spend, recent_spend,
       (-((20000 * lost + base) // (2 * base))::BIGINT * 0.01)::DECIMAL(18, 2) AS change_percent
FROM fading LEFT JOIN games_paid_users USING (user_id)
