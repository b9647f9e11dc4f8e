SELECT experiment_id, min(timestamp) AS started_at, max(timestamp) AS ended_at,
       date_sub('day', min(timestamp), max(timestamp)) + 1 AS duration_days
FROM ab_test_data
WHERE experiment_id IS NOT NULL
GROUP BY ALL
