WITH
sample_values AS (SELECT romi AS v FROM facebook_ads_data WHERE isfinite(romi)),
axis AS (
    SELECT min(v) - IF(min(v) = max(v), 0.5, 0) AS low, max(v) + IF(min(v) = max(v), 0.5, 0) AS high
    FROM sample_values
)
SELECT bin, low + bin * (high - low) / 20 AS bin_low,
       low + (bin + 1) * (high - low) / 20 AS bin_high,
       (SELECT count(*) FROM sample_values
        WHERE least(floor((v - low) * 20 / (high - low)), 19) = bin) AS n
FROM (SELECT *, unnest(range(20)) AS bin FROM axis WHERE low IS NOT NULL)
