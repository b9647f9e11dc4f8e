WITH
versions AS (
    SELECT *, row_number() OVER (
        PARTITION BY ad_date, adset_id ORDER BY loaded_at DESC, spend DESC NULLS LAST
    ) = 1 AS is_current
    FROM facebook_ads_basic_daily
    WHERE ad_date IS NOT NULL AND adset_id IS NOT NULL
)
SELECT date_trunc('month', ad_date)::DATE AS ad_month, count(*) AS delivered_rows,
       count(*) FILTER (is_current) AS current_rows, coalesce(sum(spend), 0) AS delivered_spend,
       coalesce(sum(spend) FILTER (is_current), 0) AS current_spend,
       round(100000 * (delivered_spend - current_spend) // nullif(current_spend, 0) * 0.001, 2)
           AS overstated_percent
FROM versions
GROUP BY ad_month
