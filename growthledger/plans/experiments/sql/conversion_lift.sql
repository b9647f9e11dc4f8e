SELECT experiment_id,
       count(DISTINCT user_id) FILTER (test_group = 'a') AS users_a,
       count(DISTINCT user_id) FILTER (test_group = 'b') AS users_b,
       coalesce(sum(conversion) FILTER (test_group = 'a'), 0) / nullif(users_a, 0) AS rate_a,
       coalesce(sum(conversion) FILTER (test_group = 'b'), 0) / nullif(users_b, 0) AS rate_b,
       100 * (rate_b - rate_a) AS lift_points,
       IF(rate_a > 0, 100 * (rate_b - rate_a) / rate_a, NULL) AS lift_percent
FROM ab_test_data
WHERE experiment_id IS NOT NULL AND test_group IN ('a', 'b')
GROUP BY experiment_id
