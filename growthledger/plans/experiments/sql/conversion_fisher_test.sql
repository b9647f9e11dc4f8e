WITH
observations AS (
    SELECT * FROM ab_test_data
    WHERE experiment_id IS NOT NULL AND test_group IN ('a', 'b') AND conversion IN (0, 1)
),
counts AS (
    SELECT experiment_id,
           count(*) FILTER (test_group = 'a' AND conversion = 0) AS a0,
           count(*) FILTER (test_group = 'a' AND conversion = 1) AS a1,
           count(*) FILTER (test_group = 'b' AND conversion = 0) AS b0,
           count(*) FILTER (test_group = 'b' AND conversion = 1) AS b1
    FROM observations
    GROUP BY ALL
),
-- Every table with the same margins, weighed by log-factorials.
same_margins AS (
    SELECT *,
           lgamma(a0 + 1) + lgamma(a1 + 1) + lgamma(b0 + 1) + lgamma(b1 + 1) AS observed_cost,
           lgamma(a0 + shift + 1) + lgamma(a1 - shift + 1)
               + lgamma(b0 - shift + 1) + lgamma(b1 + shift + 1) AS cost,
           lgamma(a0 + a1 + 1) + lgamma(b0 + b1 + 1) + lgamma(a0 + b0 + 1) + lgamma(a1 + b1 + 1)
               - lgamma(a0 + a1 + b0 + b1 + 1) AS scale
    FROM (SELECT *, unnest(generate_series(-least(a0, b1), least(a1, b0))) AS shift FROM counts)
),
fisher AS (
    SELECT * EXCLUDE (tail), a0 * b1 / nullif(a1 * b0, 0) AS odds_ratio,
           IF(tail < 1e-12, 0, least(tail, 1)) AS p_value
    FROM (
        SELECT * EXCLUDE (shift, observed_cost, cost, scale),
               sum(exp(scale - cost)) FILTER (observed_cost - cost <= ln(1 + 1e-7)) AS tail
        FROM same_margins
        GROUP BY ALL
    )
)
SELECT * FROM fisher
