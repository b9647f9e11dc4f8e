SELECT platform, ad_date, campaign_name, adset_name,
       coalesce(COLUMNS(['spend', 'impressions', 'reach', 'clicks', 'leads', 'value']), 0),
       url_parameters
FROM (
    SELECT 'facebook' AS platform, *
    FROM (SELECT * EXCLUDE (campaign_id) FROM facebook_ads_basic_daily)
    JOIN (facebook_adset JOIN facebook_campaign USING (campaign_id)) USING (adset_id)
    UNION ALL BY NAME
    SELECT 'google' AS platform, *, conversions AS leads FROM google_ads_basic_daily
)
