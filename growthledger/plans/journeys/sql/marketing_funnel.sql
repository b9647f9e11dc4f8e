WITH
actions AS (SELECT * FROM funnel_events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
timelines AS (
    SELECT user_id, visit_date,
           min(ts) FILTER (step = 'view') AS viewed, list(ts) FILTER (step = 'click') AS clicks,
           list(ts) FILTER (step = 'signup') AS signups, list(ts) FILTER (step = 'purchase') AS buys
    FROM actions
    GROUP BY ALL
),
progress AS (
    SELECT *, list_min([t FOR t IN buys IF t > signed_up]) AS bought
    FROM (
        SELECT *, list_min([t FOR t IN signups IF t > clicked]) AS signed_up
        FROM (SELECT *, list_min([t FOR t IN clicks IF t > viewed]) AS clicked FROM timelines)
    )
),
months AS (
    SELECT date_trunc('month', visit_date)::DATE AS visit_month,
           [count(viewed), count(clicked), count(signed_up), count(bought)] AS reached
    FROM progress
    WHERE visit_date IS NOT NULL AND viewed IS NOT NULL
    GROUP BY visit_month
)
SELECT visit_month, step_no, ['view', 'click', 'signup', 'purchase'][step_no] AS step,
       reached[step_no] AS visits, visits / nullif(reached[step_no - 1], 0) AS step_rate,
       visits / reached[1] AS overall_rate
FROM (SELECT *, unnest([1, 2, 3, 4]) AS step_no FROM months)
