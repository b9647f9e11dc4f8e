WITH
dated AS (
    SELECT * EXCLUDE (ad_date),
           IF(regexp_full_match(ad_date, '\d{4}-\d{2}-\d{2}') AND ad_date >= '0001',
              TRY_CAST(ad_date AS DATE), NULL) AS ad_date
    FROM facebook_ads_data
),
year_rows AS (SELECT * FROM dated WHERE year(ad_date) = 2021 AND campaign_name IS NOT NULL),
campaigns AS (
    SELECT campaign_name, count(DISTINCT ad_date) AS active_days,
           coalesce(sum(total_spend), 0) AS total_spend,
           coalesce(sum(total_value), 0) AS total_value,
           avg(romi) FILTER (isfinite(romi)) AS mean_romi
    FROM year_rows
    GROUP BY ALL
)
SELECT * EXCLUDE (mean_romi),
       IF(total_spend > 0,
          round(100000 * (total_value - total_spend) // total_spend * 0.001, 2), NULL)
           AS overall_romi,
       mean_romi
FROM campaigns
