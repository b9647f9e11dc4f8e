WITH
payments AS (
    SELECT user_id, game_name, payment_date, loaded_at, revenue_amount_usd AS amount,
           date_trunc('month', payment_date)::DATE AS year_month
    FROM games_payments
    WHERE user_id IS NOT NULL AND payment_date IS NOT NULL AND revenue_amount_usd IS NOT NULL
),
named AS (SELECT * FROM payments WHERE game_name IS NOT NULL),
firsts AS (
    SELECT DISTINCT ON (user_id) user_id, game_name AS first_game, payment_date AS first_date
    FROM named
    ORDER BY user_id, payment_date, game_name
),
won AS (SELECT first_game, count(*) AS won_users FROM firsts GROUP BY first_game),
played AS (
    SELECT user_id, game_name, min(payment_date) AS since, sum(amount) AS spent
    FROM named
    GROUP BY ALL
)
SELECT first_game, game_name, count(*) AS paid_users, sum(spent) AS revenue,
       avg(since - first_date) AS mean_days_to_first_payment,
       count(*) / won_users AS share_of_first_game
FROM played JOIN firsts USING (user_id) JOIN won USING (first_game)
GROUP BY first_game, game_name, won_users
