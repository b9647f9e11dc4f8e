-- u, f and p are the payers, the payments per payer and the mean payment.
WITH
months AS (
    SELECT game_name, date_trunc('month', payment_date)::DATE AS year_month,
           sum(revenue_amount_usd) AS mrr, count(DISTINCT user_id) AS u,
           count(*) / u AS f, mrr::DOUBLE / count(*) AS p
    FROM games_payments
    WHERE user_id IS NOT NULL AND payment_date IS NOT NULL AND revenue_amount_usd IS NOT NULL
    GROUP BY game_name, year_month
),
changes AS (
    SELECT later.game_name, later.year_month, later.mrr, later.mrr - earlier.mrr AS mrr_change,
           earlier.u, earlier.f, earlier.p,
           later.u - earlier.u AS du, later.f - earlier.f AS df, later.p - earlier.p AS dp
    FROM months AS later
    JOIN months AS earlier ON earlier.game_name IS NOT DISTINCT FROM later.game_name
                          AND earlier.year_month + INTERVAL 1 MONTH = later.year_month
)
SELECT game_name, year_month, mrr, mrr_change,
       du * (f * p + (df * p + f * dp) / 2 + df * dp / 3) AS payers_effect,
       df * (u * p + (du * p + u * dp) / 2 + du * dp / 3) AS frequency_effect,
       dp * (u * f + (du * f + u * df) / 2 + du * df / 3) AS price_effect
FROM changes
