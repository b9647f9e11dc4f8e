WITH
observations AS (
    SELECT * FROM ab_test_data
    WHERE experiment_id IS NOT NULL AND test_group IN ('a', 'b') AND conversion IN (0, 1)
),
samples AS (
    SELECT experiment_id, IF(test_group = 'a', conversion, NULL) AS a,
           IF(test_group = 'b', conversion, NULL) AS b
    FROM observations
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
),
labelled AS (SELECT experiment_id, test_group AS r, conversion AS c FROM observations),
row_totals AS (SELECT experiment_id, r, count(*) AS row_total FROM labelled GROUP BY ALL),
column_totals AS (
    SELECT experiment_id, c, count(*) AS column_total,
           sum(count(*)) OVER (PARTITION BY experiment_id) AS n
    FROM labelled
    GROUP BY experiment_id, c
),
cells AS (
    SELECT experiment_id, r, c, coalesce(observed, 0) AS observed,
           row_total * column_total / n AS expected
    FROM row_totals
    JOIN column_totals USING (experiment_id)
    LEFT JOIN (SELECT *, count(*) AS observed FROM labelled GROUP BY ALL)
        USING (experiment_id, r, c)
),
chi_squares AS (
    SELECT experiment_id, sum(observed) AS n,
           (count(DISTINCT r) - 1) * (count(DISTINCT c) - 1) AS dof,
           IF(dof = 1, sum(pow(greatest(abs(observed - expected) - 0.5, 0), 2) / expected),
              sum(pow(observed - expected, 2) / expected)) AS chi2
    FROM cells
    GROUP BY experiment_id
),
-- The upper tail by Simpson's rule, over the square root of the statistic.
pearson AS (
    SELECT * EXCLUDE (root, width, tail),
           CASE WHEN dof = 0 THEN 1 WHEN tail < 1e-12 THEN 0 ELSE tail END
               AS p_value
    FROM (
        SELECT *, sqrt(chi2) + 1e-300 AS root, (greatest(sqrt(dof) - root, 0) + 12) / 4000 AS width,
               2 * width / 3 * list_sum([IF(i % 4000 = 0, 1, 2 + i % 2 * 2) * exp(
                   (dof - 1) * ln(root + i * width) - pow(root + i * width, 2) / 2
                   - dof / 2 * ln(2) - lgamma(greatest(dof, 1) / 2)) FOR i IN range(4001)]) AS tail
        FROM chi_squares
    )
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
SELECT *, p_value < 0.05 AS significant
FROM (
    SELECT experiment_id, 't' AS test, t AS statistic, dof, p_value FROM student
    UNION ALL
    SELECT experiment_id, 'chi_square', chi2, dof, p_value FROM pearson
    UNION ALL
    SELECT experiment_id, 'fisher', odds_ratio, NULL, p_value FROM fisher
)
