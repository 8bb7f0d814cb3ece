SELECT user_id, item_id, category_id, behavior, ts, seq FROM user_behavior
