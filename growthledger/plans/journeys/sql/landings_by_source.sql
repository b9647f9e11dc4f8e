WITH
actions AS (SELECT * FROM funnel_events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
SELECT nullif(regexp_extract(url_parameters, 'utm_source=([^&#$]+)', 1), '') AS utm_source,
       nullif(regexp_extract(url_parameters, 'utm_medium=([^&#$]+)', 1), '') AS utm_medium,
       count(*) AS landings
FROM actions
WHERE url_parameters IS NOT NULL
GROUP BY ALL
