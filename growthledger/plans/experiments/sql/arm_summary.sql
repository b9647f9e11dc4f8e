WITH
observations AS (SELECT * FROM ab_test_data WHERE experiment_id IS NOT NULL)
SELECT experiment_id, test_group, count(*) AS observations, count(DISTINCT user_id) AS users,
       coalesce(sum(conversion), 0) AS conversions,
       conversions / nullif(users, 0) AS conversion_rate,
       round(100000 * conversions // nullif(users, 0) * 0.001, 2) || '%' AS rate_text
FROM observations
WHERE test_group IS NOT NULL
GROUP BY experiment_id, test_group
