SELECT experiment_id, test_group,
       coalesce(sum(conversion), 0) / nullif(count(DISTINCT user_id), 0) AS conversion_rate
FROM ab_test_data
WHERE experiment_id IS NOT NULL AND test_group IS NOT NULL
GROUP BY ALL
