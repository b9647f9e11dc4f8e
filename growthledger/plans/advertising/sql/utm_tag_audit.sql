WITH
ads AS (
    SELECT platform, ad_date, url_parameters,
           coalesce(COLUMNS(['spend', 'impressions', 'reach', 'clicks', 'leads', 'value']), 0)
    FROM (
        SELECT 'facebook' AS platform, * FROM facebook_ads_basic_daily
        UNION ALL BY NAME
        SELECT 'google' AS platform, *, conversions AS leads FROM google_ads_basic_daily
    )
)
SELECT nullif(regexp_extract(url_parameters, 'utm_campaign=([^&#$]+)', 1), '') AS raw_tag,
       nullif(lower(raw_tag), 'nan') AS clean_tag, count(*) AS ad_rows, sum(spend) AS total_spend,
       min(ad_date) AS first_date, max(ad_date) AS last_date,
       count(*) OVER (PARTITION BY clean_tag) AS spellings
FROM ads
GROUP BY raw_tag
