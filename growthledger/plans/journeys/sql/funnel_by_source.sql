WITH
actions AS (
    SELECT user_id, visit_date, ts, step,
           nullif(lower(
               nullif(regexp_extract(url_parameters, 'utm_source=([^&#$]+)', 1), '')), 'nan') AS tag
    FROM funnel_events
    WHERE user_id IS NOT NULL AND visit_date IS NOT NULL AND ts IS NOT NULL
),
timelines AS (
    SELECT first(tag ORDER BY ts, tag) FILTER (tag IS NOT NULL) AS utm_source,
           min(ts) FILTER (step = 'view') AS viewed, list(ts) FILTER (step = 'click') AS clicks,
           list(ts) FILTER (step = 'signup') AS signups,
           list(ts) FILTER (step = 'purchase') AS purchases
    FROM actions
    GROUP BY user_id, visit_date
),
arrivals AS (
    SELECT utm_source, viewed, list_min([t FOR t IN clicks IF t > viewed]) AS clicked, signups,
           purchases
    FROM timelines
    WHERE viewed IS NOT NULL
),
counts AS (
    SELECT utm_source,
           [count(viewed), count(clicked), count(signed_up),
            count(*) FILTER (list_max(purchases) > signed_up)] AS reached
    FROM (SELECT *, list_min([t FOR t IN signups IF t > clicked]) AS signed_up FROM arrivals)
    GROUP BY utm_source
)
SELECT utm_source, step_no, ['view', 'click', 'signup', 'purchase'][step_no] AS step,
       reached[step_no] AS visits, visits / nullif(reached[step_no - 1], 0) AS step_rate,
       visits / reached[1] AS overall_rate
FROM (SELECT *, unnest([1, 2, 3, 4]) AS step_no FROM counts)
