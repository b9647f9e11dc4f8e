WITH
sample_values AS (
    SELECT experiment_id, test_group, conversion::DOUBLE AS v
    FROM ab_test_data
    WHERE experiment_id IS NOT NULL AND test_group IN ('a', 'b') AND conversion IS NOT NULL
),
axes AS (
    SELECT experiment_id, test_group,
           min(v) - IF(min(v) = max(v), 0.5, 0) AS low,
           max(v) + IF(min(v) = max(v), 0.5, 0) AS high,
           IF(min(v) = max(v), 1, ceil(greatest(log2(count(*)) + 1, least(
               2 * sqrt(count(*)),
               (max(v) - min(v)) * pow(count(*), 1 / 3)
                   / nullif(2 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)), 0)
           )) - 1e-9))::INT AS k
    FROM sample_values
    GROUP BY ALL
),
bins AS (SELECT *, unnest(range(k)) AS bin FROM axes)
SELECT experiment_id, test_group, bin,
       low + bin * (high - low) / k AS bin_low, low + (bin + 1) * (high - low) / k AS bin_high,
       count(*) FILTER (least(floor((v - low) * k / (high - low)), k - 1) = bin) AS n
FROM bins JOIN sample_values USING (experiment_id, test_group)
GROUP BY ALL
