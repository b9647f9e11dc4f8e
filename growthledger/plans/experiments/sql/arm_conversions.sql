SELECT experiment_id, test_group, coalesce(sum(conversion), 0) AS conversions
FROM ab_test_data
WHERE experiment_id IS NOT NULL AND test_group IS NOT NULL
GROUP BY ALL
