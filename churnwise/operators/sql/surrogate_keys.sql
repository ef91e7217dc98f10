SELECT user_id, plan, start_date, end_date, price, loaded_at FROM subscriptions
