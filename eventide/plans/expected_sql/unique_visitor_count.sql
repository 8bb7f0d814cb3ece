SELECT count(DISTINCT user_id) AS visitors FROM user_behavior WHERE behavior = 'pv'
