WITH
days AS (
    SELECT experiment_id, test_group, timestamp::DATE AS test_date,
           count(*) AS observations, sum(conversion) AS conversions
    FROM (SELECT DISTINCT * FROM ab_test_data)
    WHERE experiment_id IS NOT NULL AND test_group IS NOT NULL AND timestamp IS NOT NULL
      AND conversion IN (0, 1)
    GROUP BY ALL
)
SELECT *, sum(conversions) OVER so_far / sum(observations) OVER so_far AS rate_so_far
FROM days
WINDOW so_far AS (PARTITION BY experiment_id, test_group ORDER BY test_date)
