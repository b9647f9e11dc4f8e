WITH
actions AS (SELECT * FROM funnel_events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
gaps AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE AS is_break
    FROM actions
),
numbered AS (
    SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY user_id ORDER BY ts) AS session_no
    FROM gaps
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS actions,
       coalesce(max(list_position(['view', 'click', 'signup', 'purchase'], step)), 0)
           AS deepest_step
FROM numbered
GROUP BY user_id, session_no
