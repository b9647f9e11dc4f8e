SELECT ad_date AS date_text, count(*) AS export_rows,
       IF(regexp_full_match(ad_date, '\d{4}-\d{2}-\d{2}') AND ad_date >= '0001',
          TRY_CAST(ad_date AS DATE), NULL) AS ad_date
FROM facebook_ads_data
GROUP BY ALL
