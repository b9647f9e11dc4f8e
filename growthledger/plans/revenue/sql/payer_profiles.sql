SELECT user_id, language, age, (10 * floor(age / 10))::INT AS age_band,
       has_older_device_model AS older_device
FROM games_paid_users
