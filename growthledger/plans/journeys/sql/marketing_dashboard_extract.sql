WITH
visits AS (
    SELECT visit_date AS report_date, user_id,
           first(url_parameters ORDER BY ts, url_parameters) FILTER (url_parameters IS NOT NULL)
               AS url_parameters,
           bool_or(step = 'signup') AS signed_up, bool_or(step = 'purchase') AS purchased
    FROM funnel_events
    WHERE user_id IS NOT NULL AND visit_date IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
),
everything AS (
    SELECT ad_date AS report_date, * FROM facebook_ads_basic_daily
    UNION ALL BY NAME
    SELECT ad_date AS report_date, * FROM google_ads_basic_daily
    UNION ALL BY NAME
    SELECT * FROM visits
)
SELECT report_date,
       nullif(nullif(lower(regexp_extract(url_parameters, 'utm_source=([^&#$]+)', 1)), ''), 'nan')
           AS utm_source,
       nullif(nullif(lower(regexp_extract(url_parameters, 'utm_campaign=([^&#$]+)', 1)), ''), 'nan')
           AS utm_campaign,
       coalesce(sum(COLUMNS('^(spend|impressions|clicks|value)$')), 0)::BIGINT AS "total_\1",
       count(user_id) AS visits,
       count(*) FILTER (signed_up) AS signup_visits,
       count(*) FILTER (purchased) AS purchase_visits
FROM everything
GROUP BY ALL
