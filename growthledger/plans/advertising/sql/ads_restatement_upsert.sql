SELECT ad_date, adset_id, campaign_id, spend, impressions, reach, clicks, leads, value,
       url_parameters, loaded_at
FROM facebook_ads_basic_daily
WHERE ad_date IS NOT NULL AND adset_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ad_date, adset_id
    ORDER BY loaded_at DESC, spend DESC NULLS LAST, impressions DESC NULLS LAST,
             reach DESC NULLS LAST, clicks DESC NULLS LAST, leads DESC NULLS LAST,
             value DESC NULLS LAST, campaign_id DESC NULLS LAST, url_parameters DESC NULLS LAST
) = 1
