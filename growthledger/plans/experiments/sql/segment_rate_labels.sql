WITH
audiences AS (
    SELECT experiment_id, segment, count(DISTINCT user_id) AS users,
           coalesce(sum(conversion), 0) AS conversions
    FROM ab_test_data
    WHERE experiment_id IS NOT NULL
    GROUP BY ALL
)
SELECT experiment_id, segment,
       round(100000 * conversions // nullif(users, 0) * 0.001, 2) || '%' AS rate_text
FROM audiences
