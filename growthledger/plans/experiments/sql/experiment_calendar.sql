SELECT year(timestamp) AS test_year, timestamp::DATE AS test_date,
       count(DISTINCT experiment_id) AS experiments, count(*) AS observations
FROM ab_test_data
WHERE experiment_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY ALL
