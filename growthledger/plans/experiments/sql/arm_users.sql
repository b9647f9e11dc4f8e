SELECT experiment_id, test_group, count(DISTINCT user_id) AS users
FROM ab_test_data
WHERE experiment_id IS NOT NULL AND test_group IS NOT NULL
GROUP BY ALL
