WITH
samples AS (
    SELECT experiment_id, IF(test_group = 'a', conversion, NULL) AS a,
           IF(test_group = 'b', conversion, NULL) AS b
    FROM ab_test_data
    WHERE experiment_id IS NOT NULL AND test_group IN ('a', 'b')
),
pooled AS (
    SELECT * EXCLUDE (a, b), count(a) AS n_a, count(b) AS n_b, avg(a) AS mean_a, avg(b) AS mean_b,
           IF(min(a) < max(a) OR min(b) < max(b),
              var_pop(a) * count(a) + var_pop(b) * count(b), NULL) AS squares
    FROM samples
    GROUP BY ALL
),
statistics AS (
    SELECT * EXCLUDE (squares), IF(squares > 0, n_a + n_b - 2, NULL) AS dof,
           (mean_a - mean_b) / sqrt(squares / dof * (1 / n_a + 1 / n_b)) AS t,
           atan(abs(t) / sqrt(dof)) AS angle,
           least(pi() / 2 - angle, 12 / sqrt(dof)) / 4000 AS width
    FROM pooled
),
-- The two tails by Simpson's rule, with t written as sqrt(dof) * tan(angle).
student AS (
    SELECT * EXCLUDE (angle, width, tail), IF(tail < 1e-12, 0, tail) AS p_value
    FROM (
        SELECT *, 2 * exp(lgamma((dof + 1) / 2) - lgamma(dof / 2)) / sqrt(pi()) * width / 3
            * list_sum([IF(i % 4000 = 0, 1, 2 + i % 2 * 2)
                * pow(abs(cos(angle + i * width)), dof - 1)
                        FOR i IN range(4001)]) AS tail
        FROM statistics
    )
)
SELECT experiment_id, n_a, n_b, mean_a, mean_b, t, dof, p_value FROM student
