WITH
payments AS (
    SELECT user_id, game_name, payment_date, loaded_at, revenue_amount_usd AS amount,
           date_trunc('month', payment_date)::DATE AS year_month
    FROM games_payments
    WHERE user_id IS NOT NULL AND payment_date IS NOT NULL AND revenue_amount_usd IS NOT NULL
),
calendar AS (
    SELECT game_name, unnest(generate_series(
               min(payment_date), (SELECT max(payment_date) FROM payments), INTERVAL 1 DAY))::DATE
               AS payment_date
    FROM payments
    GROUP BY game_name
),
days AS (
    SELECT game_name, payment_date, count(amount) AS n, coalesce(sum(amount), 0) AS revenue
    FROM (SELECT * FROM calendar UNION ALL BY NAME SELECT * FROM payments)
    GROUP BY ALL
)
SELECT today.game_name, today.payment_date, today.n AS payments, today.revenue,
       avg(past.n) AS usual_payments,
       (today.n - avg(past.n)) / sqrt(greatest(var_samp(past.n), avg(past.n), 1)) AS deviations
FROM days AS today
JOIN days AS past ON today.game_name IS NOT DISTINCT FROM past.game_name
    AND isodow(today.payment_date) = isodow(past.payment_date)
    AND today.payment_date - past.payment_date BETWEEN 1 AND 56
GROUP BY today.game_name, today.payment_date, today.n, today.revenue
HAVING count(*) = 8 AND round(abs(deviations), 9) > 4
