WITH
payments AS (
    SELECT user_id, game_name, payment_date, loaded_at, revenue_amount_usd AS amount,
           date_trunc('month', payment_date)::DATE AS year_month
    FROM games_payments
    WHERE user_id IS NOT NULL AND payment_date IS NOT NULL AND revenue_amount_usd IS NOT NULL
),
payer_months AS (
    SELECT user_id, year_month, sum(amount) AS mrr, count(*) AS payments FROM payments GROUP BY ALL
)
SELECT base.year_month AS starting_month, count(*) AS paid_users, sum(base.mrr) AS starting_mrr,
       coalesce(sum(later.mrr), 0) AS later_mrr,
       sum(least(base.mrr, coalesce(later.mrr, 0))) AS kept_mrr,
       IF(starting_mrr > 0,
          round((10000000 * later_mrr)::HUGEINT // (100 * starting_mrr)::HUGEINT * 0.001, 2),
          NULL) AS net_retention,
       IF(starting_mrr > 0,
          round((10000000 * kept_mrr)::HUGEINT // (100 * starting_mrr)::HUGEINT * 0.001, 2),
          NULL) AS gross_retention
FROM payer_months AS base
LEFT JOIN payer_months AS later
    ON later.user_id = base.user_id AND later.year_month = base.year_month + INTERVAL 12 MONTH
WHERE base.year_month + INTERVAL 12 MONTH <= (SELECT max(year_month) FROM payments)
GROUP BY base.year_month
