WITH
dated AS (
    SELECT * EXCLUDE (ad_date),
           IF(regexp_full_match(ad_date, '\d{4}-\d{2}-\d{2}') AND ad_date >= '0001',
              TRY_CAST(ad_date AS DATE), NULL) AS ad_date
    FROM facebook_ads_data
),
year_rows AS (SELECT * FROM dated WHERE year(ad_date) = 2021),
labelled AS (
    SELECT *, unnest(['day', 'campaign']) AS grain,
           unnest([ad_date::VARCHAR, campaign_name]) AS label
    FROM year_rows
)
SELECT grain, label, coalesce(sum(total_spend), 0) AS total_spend,
       avg(romi) FILTER (isfinite(romi)) AS mean_romi
FROM labelled
WHERE label IS NOT NULL
GROUP BY ALL
