WITH
sample_values AS (
    SELECT experiment_id, test_group, conversion::DOUBLE AS v
    FROM ab_test_data
    WHERE experiment_id IS NOT NULL AND test_group IN ('a', 'b') AND conversion IS NOT NULL
),
grids AS (
    SELECT experiment_id, test_group, min(v) AS low, max(v) AS high,
           stddev_samp(v) * pow(count(*), -0.2) AS h
    FROM sample_values
    GROUP BY ALL
    HAVING low < high
),
points AS (SELECT *, unnest(range(200)) AS point FROM grids),
curve AS (
    SELECT experiment_id, test_group, point, low + point * (high - low) / 199 AS x,
           avg(exp(-pow((low + point * (high - low) / 199 - v) / h, 2) / 2) / (h * sqrt(2 * pi())))
               AS estimate
    FROM points JOIN sample_values USING (experiment_id, test_group)
    GROUP BY ALL
)
SELECT experiment_id, test_group, point, x, IF(estimate < 1e-12, 0, estimate) AS density FROM curve
