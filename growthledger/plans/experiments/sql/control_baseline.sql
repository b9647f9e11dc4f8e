SELECT segment, count(*) AS observations,
       count(DISTINCT (experiment_id, user_id)) FILTER (user_id IS NOT NULL) AS users,
       coalesce(sum(conversion), 0) AS conversions,
       conversions / nullif(users, 0) AS conversion_rate,
       round(100000 * conversions // nullif(users, 0) * 0.001, 2) || '%' AS rate_text
FROM ab_test_data
WHERE experiment_id IS NOT NULL AND test_group = 'a'
GROUP BY segment
