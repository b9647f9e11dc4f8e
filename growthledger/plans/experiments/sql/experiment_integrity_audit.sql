WITH
observations AS (SELECT * FROM ab_test_data WHERE experiment_id IS NOT NULL),
sizes AS (
    SELECT experiment_id, count(*) AS observations,
           count(*) FILTER (user_id IS NULL OR test_group IS NULL OR conversion IS NULL
                            OR conversion NOT IN (0, 1)) AS unusable_rows
    FROM observations
    GROUP BY ALL
),
users AS (
    SELECT experiment_id, user_id, count(*) AS seen, list_distinct(list(test_group)) AS arms
    FROM observations
    WHERE user_id IS NOT NULL
    GROUP BY ALL
)
SELECT sizes.*, count(*) FILTER (seen > 1) AS repeated_users,
       count(*) FILTER (len(arms) > 1) AS crossover_users,
       count(*) FILTER (arms = ['a']) AS users_a, count(*) FILTER (arms = ['b']) AS users_b,
       pow(users_a - users_b, 2) / nullif(users_a + users_b, 0) AS split_chi2,
       split_chi2 > 3.841459 AS uneven_split
FROM sizes LEFT JOIN users USING (experiment_id)
GROUP BY sizes.experiment_id, sizes.observations, sizes.unusable_rows
