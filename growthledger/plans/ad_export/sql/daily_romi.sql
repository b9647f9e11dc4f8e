WITH
dated AS (
    SELECT * EXCLUDE (ad_date),
           IF(regexp_full_match(ad_date, '\d{4}-\d{2}-\d{2}') AND ad_date >= '0001',
              TRY_CAST(ad_date AS DATE), NULL) AS ad_date
    FROM facebook_ads_data
),
year_rows AS (SELECT * FROM dated WHERE year(ad_date) = 2021)
SELECT ad_date, avg(romi) FILTER (isfinite(romi)) AS mean_romi
FROM year_rows
GROUP BY ALL
ORDER BY ad_date
