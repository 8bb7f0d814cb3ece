SELECT count(*) AS views FROM user_behavior WHERE behavior = 'pv'
