WITH
ads AS (
    SELECT platform, ad_date, url_parameters,
           coalesce(COLUMNS(['spend', 'impressions', 'reach', 'clicks', 'leads', 'value']), 0)
    FROM (
        SELECT 'facebook' AS platform, * FROM facebook_ads_basic_daily
        UNION ALL BY NAME
        SELECT 'google' AS platform, *, conversions AS leads FROM google_ads_basic_daily
    )
),
tagged AS (
    SELECT *, lower(regexp_extract(url_parameters, 'utm_content=([^&#$]+)', 1)) AS content_tag,
           lower(regexp_extract(url_parameters, 'utm_source=([^&#$]+)', 1)) AS source_tag,
           IF(content_tag IN ('', 'nan'), NULL, content_tag) AS ad_format,
           IF(source_tag IN ('', 'nan'), NULL, source_tag) AS utm_source
    FROM ads
)
SELECT CASE grouping(ad_format, utm_source)
           WHEN 0 THEN 'format_source' WHEN 1 THEN 'format' ELSE 'all' END AS level,
       ad_format, utm_source,
       sum(spend) AS total_spend, sum(impressions) AS total_impressions,
       sum(clicks) AS total_clicks, sum(value) AS total_value,
       IF(total_clicks > 0, round(1000 * total_spend // total_clicks * 0.001, 2), NULL) AS cpc,
       IF(total_impressions > 0,
          round(1000000 * total_spend // total_impressions * 0.001, 2), NULL) AS cpm,
       IF(total_impressions > 0,
          round(100000 * total_clicks // total_impressions * 0.001, 2), NULL) AS ctr,
       IF(total_spend > 0,
          round(100000 * (total_value - total_spend) // total_spend * 0.001, 2), NULL) AS romi
FROM tagged
GROUP BY ROLLUP (ad_format, utm_source)
HAVING count(*) > 0
