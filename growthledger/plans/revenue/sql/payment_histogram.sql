WITH
payments AS (
    SELECT user_id, game_name, payment_date, loaded_at, revenue_amount_usd AS amount,
           date_trunc('month', payment_date)::DATE AS year_month
    FROM games_payments
    WHERE user_id IS NOT NULL AND payment_date IS NOT NULL AND revenue_amount_usd IS NOT NULL
),
sample_values AS (SELECT [game_name] AS game, amount::DOUBLE AS v FROM payments),
axes AS (
    SELECT game, 20 AS k,
           min(v) - IF(min(v) = max(v), 0.5, 0) AS low, max(v) + IF(min(v) = max(v), 0.5, 0) AS high
    FROM sample_values
    GROUP BY game
),
bins AS (SELECT *, unnest(range(k)) AS bin FROM axes)
SELECT bins.game[1] AS game_name, bin,
       low + bin * (high - low) / k AS bin_low, low + (bin + 1) * (high - low) / k AS bin_high,
       count(*) FILTER (least(floor((v - low) * k / (high - low)), k - 1) = bin) AS n
FROM bins JOIN sample_values ON bins.game IS NOT DISTINCT FROM sample_values.game
GROUP BY ALL
