WITH
dated AS (
    SELECT * EXCLUDE (ad_date),
           IF(regexp_full_match(ad_date, '\d{4}-\d{2}-\d{2}') AND ad_date >= '0001',
              TRY_CAST(ad_date AS DATE), NULL) AS ad_date
    FROM facebook_ads_data
),
year_rows AS (SELECT * FROM dated WHERE year(ad_date) = 2021 AND campaign_name IS NOT NULL),
sample_values AS (SELECT campaign_name, romi AS v FROM year_rows WHERE isfinite(romi)),
fenced AS (
    SELECT *, quantile_cont(v, 0.25) OVER box AS q1, quantile_cont(v, 0.75) OVER box AS q3,
           greatest(q1 - 1.5 * (q3 - q1) - v, v - (q3 + 1.5 * (q3 - q1))) AS distance
    FROM sample_values
    WINDOW box AS (PARTITION BY campaign_name)
)
SELECT campaign_name, count(*) AS n, q1, median(v) AS median, q3,
       least(min(v) FILTER (distance <= 1e-9), q1) AS whisker_low,
       greatest(max(v) FILTER (distance <= 1e-9), q3) AS whisker_high,
       count(*) FILTER (distance > 1e-9) AS outliers
FROM fenced
GROUP BY campaign_name, q1, q3
