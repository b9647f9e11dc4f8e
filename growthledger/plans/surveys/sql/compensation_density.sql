WITH
sample_values AS (
    SELECT remote_work = 'Remote' AS is_remote, log10(converted_comp_yearly) AS v
    FROM survey_results_public
    WHERE remote_work IS NOT NULL AND isfinite(converted_comp_yearly) AND converted_comp_yearly > 0
),
grids AS (
    SELECT is_remote, min(v) AS low, max(v) AS high, stddev_samp(v) * pow(count(*), -0.2) AS h
    FROM sample_values
    GROUP BY ALL
    HAVING low < high
),
points AS (SELECT *, unnest(range(200)) AS point FROM grids),
curve AS (
    SELECT is_remote, point, low + point * (high - low) / 199 AS x,
           avg(exp(-pow((low + point * (high - low) / 199 - v) / h, 2) / 2) / (h * sqrt(2 * pi())))
               AS estimate
    FROM points JOIN sample_values USING (is_remote)
    GROUP BY ALL
)
SELECT is_remote, point, x, IF(estimate < 1e-12, 0, estimate) AS density FROM curve
