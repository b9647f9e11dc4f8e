SELECT experiment_id, test_group, count(*) AS n, avg(conversion) AS mean,
       mean - 1.959964 * stddev_samp(conversion) / sqrt(n) AS mean_low,
       mean + 1.959964 * stddev_samp(conversion) / sqrt(n) AS mean_high,
       round(quantile_cont(conversion, 0.025), 6) AS percentile_low,
       round(quantile_cont(conversion, 0.975), 6) AS percentile_high
FROM ab_test_data
WHERE experiment_id IS NOT NULL AND test_group IS NOT NULL AND conversion IS NOT NULL
GROUP BY experiment_id, test_group
