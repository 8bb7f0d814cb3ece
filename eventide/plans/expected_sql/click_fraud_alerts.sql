WITH n AS (SELECT *, CAST(make_timestamp((ts + 28800) * 1000000) AS DATE) AS local_day,
                  row_number() OVER (PARTITION BY user_id, ad_id, CAST(make_timestamp((ts + 28800) * 1000000) AS DATE) ORDER BY seq) AS n
           FROM ad_clicks)
SELECT user_id, ad_id, local_day, seq AS alert_seq, make_timestamp(ts * 1000000) AS alert_ts FROM n WHERE n = 101
