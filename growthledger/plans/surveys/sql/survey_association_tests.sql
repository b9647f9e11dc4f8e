WITH
labelled AS (
    SELECT * FROM (
        SELECT unnest([1, 2, 3]) AS pair, unnest([country, country, ed_level]) AS r,
               unnest([ed_level, remote_work, remote_work]) AS c
        FROM survey_results_public
    )
    WHERE r IS NOT NULL AND c IS NOT NULL
),
row_totals AS (SELECT pair, r, count(*) AS row_total FROM labelled GROUP BY ALL),
column_totals AS (
    SELECT pair, c, count(*) AS column_total, sum(count(*)) OVER (PARTITION BY pair) AS n
    FROM labelled
    GROUP BY pair, c
),
cells AS (
    SELECT pair, r, c, coalesce(observed, 0) AS observed, row_total * column_total / n AS expected
    FROM row_totals
    JOIN column_totals USING (pair)
    LEFT JOIN (SELECT *, count(*) AS observed FROM labelled GROUP BY ALL) USING (pair, r, c)
),
chi_squares AS (
    SELECT pair, sum(observed) AS n, (count(DISTINCT r) - 1) * (count(DISTINCT c) - 1) AS dof,
           IF(dof = 1, sum(pow(greatest(abs(observed - expected) - 0.5, 0), 2) / expected),
              sum(pow(observed - expected, 2) / expected)) AS chi2
    FROM cells
    GROUP BY pair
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
pairs (pair, column_a, column_b) AS (
    VALUES (1, 'country', 'ed_level'), (2, 'country', 'remote_work'), (3, 'ed_level', 'remote_work')
)
SELECT column_a, column_b, coalesce(n, 0) AS n, coalesce(dof, 0) AS dof, coalesce(chi2, 0) AS chi2,
       coalesce(p_value, 1) AS p_value, coalesce(p_value, 1) < 0.05 AS significant
FROM pairs LEFT JOIN pearson USING (pair)
