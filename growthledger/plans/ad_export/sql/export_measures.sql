SELECT * EXCLUDE (campaign_name) FROM facebook_ads_data
