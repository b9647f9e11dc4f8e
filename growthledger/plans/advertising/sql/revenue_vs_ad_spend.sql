WITH
payments AS (
    SELECT user_id, game_name, payment_date, loaded_at, revenue_amount_usd AS amount,
           date_trunc('month', payment_date)::DATE AS year_month
    FROM games_payments
    WHERE user_id IS NOT NULL AND payment_date IS NOT NULL AND revenue_amount_usd IS NOT NULL
),
payers AS (
    SELECT user_id, min(year_month) AS first_month, max(year_month) AS last_month,
           date_diff('month', min(year_month), max(year_month)) + 1 AS lifetime_months,
           count(DISTINCT year_month) AS paid_months, sum(amount) AS ltv
    FROM payments
    GROUP BY user_id
),
ads AS (
    SELECT platform, ad_date, url_parameters,
           coalesce(COLUMNS(['spend', 'impressions', 'reach', 'clicks', 'leads', 'value']), 0)
    FROM (
        SELECT 'facebook' AS platform, * FROM facebook_ads_basic_daily
        UNION ALL BY NAME
        SELECT 'google' AS platform, *, conversions AS leads FROM google_ads_basic_daily
    )
),
entries AS (
    SELECT year_month, amount, IF(year_month = first_month, user_id, NULL) AS newcomer
    FROM payments JOIN payers USING (user_id)
    UNION ALL BY NAME
    SELECT date_trunc('month', ad_date)::DATE AS year_month, spend FROM ads
),
calendar AS (
    SELECT unnest(generate_series(min(year_month), max(year_month), INTERVAL 1 MONTH))::DATE
               AS year_month
    FROM entries
)
SELECT year_month, coalesce(sum(amount), 0) AS mrr, count(DISTINCT newcomer) AS new_paid_users,
       coalesce(sum(amount) FILTER (newcomer IS NOT NULL), 0) AS new_mrr,
       coalesce(sum(spend), 0) * 0.01 AS ad_spend_usd,
       round(10 * coalesce(sum(spend), 0) // nullif(new_paid_users, 0) * 0.001, 2)
           AS cost_per_new_payer,
       IF(sum(spend) > 0, round((100000 * mrr)::HUGEINT // sum(spend) * 0.001, 2), NULL)
           AS mrr_per_ad_dollar
FROM calendar LEFT JOIN entries USING (year_month)
GROUP BY year_month
