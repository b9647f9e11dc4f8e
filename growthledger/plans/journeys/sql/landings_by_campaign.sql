WITH
actions AS (SELECT * FROM funnel_events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
SELECT nullif(lower(
           nullif(regexp_extract(url_parameters, 'utm_campaign=([^&#$]+)', 1), '')), 'nan')
           AS utm_campaign,
       count(*) AS landings
FROM actions
WHERE url_parameters IS NOT NULL
GROUP BY ALL
