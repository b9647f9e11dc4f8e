WITH
labelled AS (
    SELECT experiment_id, test_group AS r, conversion AS c
    FROM ab_test_data
    WHERE experiment_id IS NOT NULL AND r IS NOT NULL AND c IS NOT NULL
),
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
)
SELECT experiment_id, r AS test_group, c AS conversion, observed, expected FROM cells
