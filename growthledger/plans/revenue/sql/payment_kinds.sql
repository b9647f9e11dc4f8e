SELECT game_name,
       coalesce(['refund', 'free', 'purchase'][sign(revenue_amount_usd) + 2], 'unknown') AS kind,
       count(*) AS payments
FROM games_payments
GROUP BY ALL
