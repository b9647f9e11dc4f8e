WITH
observations AS (
    SELECT * FROM ab_test_data
    WHERE experiment_id IS NOT NULL AND test_group IN ('a', 'b') AND conversion IN (0, 1)
),
numbered AS (
    SELECT *, date_sub('hour', min(timestamp) OVER (PARTITION BY experiment_id), timestamp) // 168
               + 1 AS week_no
    FROM observations
    WHERE timestamp IS NOT NULL
),
weeks AS (
    SELECT experiment_id, week_no,
           count(*) FILTER (test_group = 'a' AND conversion = 0) AS a0,
           count(*) FILTER (test_group = 'a' AND conversion = 1) AS a1,
           count(*) FILTER (test_group = 'b' AND conversion = 0) AS b0,
           count(*) FILTER (test_group = 'b' AND conversion = 1) AS b1
    FROM numbered
    GROUP BY ALL
)
SELECT experiment_id, week_no, a0 + a1 AS n_a, b0 + b1 AS n_b,
       100 * b1 / nullif(n_b, 0) - 100 * a1 / nullif(n_a, 0) AS lift_points,
       100 * sum(b1) OVER so_far / nullif(sum(b0 + b1) OVER so_far, 0)
           - 100 * sum(a1) OVER so_far / nullif(sum(a0 + a1) OVER so_far, 0)
           AS cumulative_lift_points
FROM weeks
WINDOW so_far AS (PARTITION BY experiment_id ORDER BY week_no)
