SELECT user_id, game_name, payment_date, revenue_amount_usd, loaded_at FROM games_payments
