-- 280.1585218112968 is 100 times the sum of the normal quantiles 0.975 and 0.8.
WITH
observations AS (
    SELECT * FROM ab_test_data
    WHERE experiment_id IS NOT NULL AND test_group IN ('a', 'b') AND conversion IN (0, 1)
)
SELECT experiment_id,
       count(*) FILTER (test_group = 'a') AS n_a, count(*) FILTER (test_group = 'b') AS n_b,
       avg(conversion) AS joint_rate,
       280.1585218112968 * nullif(stddev_pop(conversion), 0) * sqrt(1 / n_a + 1 / n_b)
           AS detectable_lift_points,
       ceil(2 * nullif(var_pop(conversion), 0) * pow(280.1585218112968, 2))::BIGINT
           AS rows_for_one_point
FROM observations
GROUP BY experiment_id
HAVING count(DISTINCT test_group) = 2
