WITH
dated AS (
    SELECT * EXCLUDE (ad_date),
           IF(regexp_full_match(ad_date, '\d{4}-\d{2}-\d{2}') AND ad_date >= '0001',
              TRY_CAST(ad_date AS DATE), NULL) AS ad_date
    FROM facebook_ads_data
),
year_rows AS (SELECT * FROM dated WHERE year(ad_date) = 2021 AND campaign_name IS NOT NULL)
SELECT campaign_name, count(total_spend) AS n, min(total_spend) AS min_spend,
       avg(total_spend) AS mean_spend, max(total_spend) AS max_spend
FROM year_rows
GROUP BY ALL
