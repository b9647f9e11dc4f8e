WITH
points AS (
    SELECT total_spend AS x, total_value AS y
    FROM facebook_ads_data
    WHERE x IS NOT NULL AND y IS NOT NULL
),
fitted AS (
    SELECT *, regr_slope(y, x) OVER line AS slope, regr_intercept(y, x) OVER line AS intercept
    FROM points
    WINDOW line AS ()
),
lines AS (
    SELECT slope, intercept, count(*) AS n, min(x) AS low, max(x) AS high, avg(x) AS centre,
           regr_sxx(y, x) AS sxx, sum(pow(y - intercept - slope * x, 2)) AS squared_error
    FROM fitted
    GROUP BY ALL
    HAVING n >= 3 AND low < high
),
grid AS (
    SELECT point, low + point * (high - low) / 99 AS x, intercept + slope * x AS fit,
           1.959964 * sqrt(squared_error / (n - 2) * (1 / n + pow(x - centre, 2) / sxx)) AS margin
    FROM (SELECT *, unnest(range(100)) AS point FROM lines)
)
SELECT * EXCLUDE (margin), fit - margin AS band_low, fit + margin AS band_high FROM grid
