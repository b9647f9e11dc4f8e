WITH
days AS (
    SELECT experiment_id, timestamp::DATE AS test_date,
           count(*) FILTER (test_group = 'a') AS rows_a,
           count(*) FILTER (test_group = 'b') AS rows_b,
           count(*) FILTER (test_group = 'a' AND conversion = 1) AS won_a,
           count(*) FILTER (test_group = 'b' AND conversion = 1) AS won_b
    FROM ab_test_data
    WHERE experiment_id IS NOT NULL AND timestamp IS NOT NULL
      AND test_group IN ('a', 'b') AND conversion IN (0, 1)
    GROUP BY ALL
),
so_far AS (
    SELECT experiment_id, test_date,
           (sum(rows_a) OVER history)::BIGINT AS n_a, (sum(rows_b) OVER history)::BIGINT AS n_b,
           sum(won_a) OVER history AS wins_a, sum(won_b) OVER history AS wins_b
    FROM days
    WINDOW history AS (PARTITION BY experiment_id ORDER BY test_date)
),
-- The log of the lift's density without an effect, over that with effects spread by 0.03.
weighed AS (
    SELECT *, wins_b / nullif(n_b, 0) - wins_a / nullif(n_a, 0) AS lift,
           (wins_a + wins_b) / (n_a + n_b) AS rate,
           nullif(rate * (1 - rate) * (1 / nullif(n_a, 0) + 1 / nullif(n_b, 0)), 0) AS narrow,
           narrow + 0.0009 AS wide,
           (ln(wide / narrow) - lift * lift / narrow + lift * lift / wide) / 2 AS log_odds
    FROM so_far
),
lowest AS (
    SELECT *, exp(least(min(log_odds) OVER (PARTITION BY experiment_id ORDER BY test_date), 0)) AS p
    FROM weighed
)
SELECT experiment_id, test_date, n_a, n_b, 100 * lift AS lift_points,
       IF(p < 1e-12, 0, p) AS p_value, p < 0.05 AS can_stop
FROM lowest
