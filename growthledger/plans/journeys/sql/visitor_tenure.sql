WITH
actions AS (SELECT * FROM funnel_events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
SELECT user_id, min(ts) AS first_seen, max(ts) AS last_seen,
       date_sub('day', min(ts), max(ts)) + 1 AS tenure_days
FROM actions
GROUP BY ALL
