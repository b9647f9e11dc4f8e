SELECT *, row_number() OVER (
    PARTITION BY experiment_id ORDER BY timestamp, user_id, test_group, conversion, segment
) AS position
FROM ab_test_data
QUALIFY position <= 10
