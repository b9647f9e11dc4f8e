WITH
ads AS (
    SELECT ad_date, campaign_name, coalesce(COLUMNS(['spend', 'impressions', 'clicks', 'value']), 0)
    FROM (
        SELECT * FROM facebook_ads_basic_daily LEFT JOIN facebook_campaign USING (campaign_id)
        UNION ALL BY NAME
        SELECT * FROM google_ads_basic_daily
    )
),
campaigns AS (
    SELECT campaign_name,
           sum(spend) AS total_spend, sum(impressions) AS total_impressions,
           sum(clicks) AS total_clicks, sum(value) AS total_value
    FROM ads
    WHERE campaign_name IS NOT NULL
    GROUP BY ALL
),
scored AS (
    SELECT *,
           IF(total_spend > 0,
              round(100000 * (total_value - total_spend) // total_spend * 0.001, 2), NULL) AS romi,
           IF(total_impressions > 0,
              round(100000 * total_clicks // total_impressions * 0.001, 2), NULL) AS ctr
    FROM campaigns
)
SELECT *, rank() OVER (ORDER BY romi DESC NULLS LAST, ctr DESC NULLS LAST) AS romi_rank,
       coalesce(total_spend > median(total_spend::DOUBLE) OVER ()
                AND 100 * romi < median((100 * romi)::DOUBLE) OVER (), false) AS needs_review
FROM scored
