WITH
dated AS (
    SELECT * EXCLUDE (ad_date),
           IF(regexp_full_match(ad_date, '\d{4}-\d{2}-\d{2}') AND ad_date >= '0001',
              TRY_CAST(ad_date AS DATE), NULL) AS ad_date
    FROM facebook_ads_data
),
year_rows AS (SELECT * FROM dated WHERE year(ad_date) = 2021 AND campaign_name IS NOT NULL)
SELECT campaign_name, quantile_cont(romi, 0.025) AS percentile_low,
       quantile_cont(romi, 0.975) AS percentile_high
FROM year_rows
WHERE isfinite(romi)
GROUP BY ALL
