SELECT DISTINCT campaign_name FROM facebook_ads_data
