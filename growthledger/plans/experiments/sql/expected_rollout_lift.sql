WITH
measured AS (
    SELECT experiment_id,
           100 * (avg(conversion) FILTER (test_group = 'b')
                  - avg(conversion) FILTER (test_group = 'a')) AS lift_points,
           var_pop(100 * conversion) * (1 / count(*) FILTER (test_group = 'a')
                                        + 1 / count(*) FILTER (test_group = 'b')) AS noise
    FROM ab_test_data
    WHERE experiment_id IS NOT NULL AND test_group IN ('a', 'b') AND conversion IN (0, 1)
    GROUP BY experiment_id
    HAVING count(DISTINCT test_group) = 2 AND count(DISTINCT conversion) = 2
),
centred AS (
    SELECT 1 / noise AS weight, lift_points - sum(lift_points / noise) OVER ()
                                              / sum(1 / noise) OVER () AS deviation
    FROM measured
),
between_experiments AS (
    SELECT IF(count(*) < 2, 0, greatest(0, (sum(weight * deviation * deviation) - count(*) + 1)
                                           / (sum(weight) - sum(weight * weight) / sum(weight))))
    FROM centred
),
varied AS (SELECT *, (FROM between_experiments) AS variety FROM measured),
pooled AS (
    SELECT *, sum(lift_points / (noise + variety)) OVER () / sum(1 / (noise + variety)) OVER ()
                  AS typical_lift_points
    FROM varied
)
SELECT experiment_id, lift_points, sqrt(noise) AS standard_error, typical_lift_points,
       typical_lift_points + (lift_points - typical_lift_points) * variety / (noise + variety)
           AS expected_lift_points
FROM pooled
