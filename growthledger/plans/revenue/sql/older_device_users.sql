SELECT language, count(*) AS users, count(*) FILTER (has_older_device_model) AS older_devices
FROM games_paid_users
GROUP BY ALL
