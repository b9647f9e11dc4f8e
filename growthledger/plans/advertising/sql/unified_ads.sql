SELECT platform, ad_date, campaign_name, adset_name,
       coalesce(COLUMNS(['spend', 'impressions', 'reach', 'clicks', 'leads', 'value']), 0),
       url_parameters
FROM (
    SELECT 'facebook' AS platform, *
    FROM facebook_ads_basic_daily
    LEFT JOIN facebook_campaign USING (campaign_id)
    LEFT JOIN (SELECT adset_id, adset_name FROM facebook_adset) USING (adset_id)
    UNION ALL BY NAME
    SELECT 'google' AS platform, *, conversions AS leads FROM google_ads_basic_daily
)
